"""Medallion architecture (bronze, silver, gold) data jobs on open-source Spark and Parquet."""

__version__ = "0.1.0"
