"""Reusable, domain-agnostic DataFrame operators for dimensional loads."""
