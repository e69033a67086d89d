"""Ingestion and validation of the raw files in the inbox."""
