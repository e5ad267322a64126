"""Data sources and sinks: extracts, drop folders, databases, stored tables and exports."""
