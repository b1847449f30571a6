"""Spark jobs that turn messy CSV, JSON and database inputs into star-schema warehouses."""

__version__ = "0.1.0"
