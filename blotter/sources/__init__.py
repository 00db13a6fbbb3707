"""Data sources and sinks: paginated APIs, JSON Lines, Parquet and catalog tables."""
