"""Spark jobs that ingest, clean, warehouse, report on and model medical claims."""

__version__ = "0.1.0"
