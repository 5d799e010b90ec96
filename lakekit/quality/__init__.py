"""Data quality: expectations, SLAs, profiling, the schema registry and the quality gate."""
