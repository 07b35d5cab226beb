"""Read-only data quality checks, profiling and audits for source and lake tables."""
