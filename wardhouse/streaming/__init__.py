"""Structured Streaming jobs that incrementally update tables as files and rows arrive.

The loads accept arbitrarily late data, so the streams use no watermarks and never drop late rows.
"""
