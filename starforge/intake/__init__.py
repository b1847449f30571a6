"""Ingestion and validation of raw CSV files from energy data publishers."""
