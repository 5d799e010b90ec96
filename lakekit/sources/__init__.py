"""Data sources and sinks: file feeds, Parquet datasets and versioned tables."""
