"""Earthquake catalogue analytics on PySpark: CSV ingestion into Bronze, Silver and Gold, plus downstream analyses."""

__version__ = "0.1.0"
