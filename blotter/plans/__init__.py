"""Batch jobs that write to the warehouse: ingest, load, report, incremental updates and maintenance."""
