"""Statistical models, fitted to incident counts aggregated in Spark."""
