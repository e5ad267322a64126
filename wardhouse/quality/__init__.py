"""Data quality: pre-load validation and reconciliation of the warehouse with its sources."""
