"""Dimensional ETL on Spark for a chain of clinics: from site files to a star schema and reports."""

__version__ = "0.1.0"
