"""Ingestion of site files into the operational patients and visits tables, and delivery audits."""
