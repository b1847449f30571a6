"""Readers that load tables, CSV files, landed CSV text, URLs and JSON into declared schemas."""
