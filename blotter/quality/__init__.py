"""Data quality checks, and repairs for the issues they find."""
