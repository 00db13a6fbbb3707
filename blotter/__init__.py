"""Spark jobs that ingest police incident records and build warehouse tables, reports and models."""

__version__ = "0.1.0"
