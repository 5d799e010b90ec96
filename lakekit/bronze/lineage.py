"""Lineage tracking for bronze records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.columns import (
    INGESTED_AT,
    INGESTION_DATE,
    RECORD_HASH,
    SOURCE_FILE,
    SOURCE_NAME,
)
from lakekit.functions.hashing import fingerprint
from lakekit.functions.times import time_literal


def with_ingestion_metadata(
    df: DataFrame, hash_columns: Sequence[str], source_name: str, ingested_at: datetime
) -> DataFrame:
    """Add the ingestion timestamp and date, source name, and a record hash of `hash_columns`."""
    return df.withColumns(
        {
            INGESTED_AT: time_literal(ingested_at),
            SOURCE_NAME: F.lit(source_name),
            INGESTION_DATE: F.lit(ingested_at.date()),
            RECORD_HASH: fingerprint(hash_columns),
        }
    )


def find_duplicate_deliveries(bronze_df: DataFrame) -> DataFrame:
    """Return counts, ingestion time range and first source file for each redelivered record."""
    return (
        bronze_df.groupBy(RECORD_HASH, SOURCE_FILE)
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min(INGESTED_AT).alias("first_ingested"),
            F.max(INGESTED_AT).alias("last_ingested"),
        )
        .groupBy(RECORD_HASH)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count(SOURCE_FILE).alias("file_count"),
            F.min("first_ingested").alias("first_ingested"),
            F.max("last_ingested").alias("last_ingested"),
            F.min(F.struct("first_ingested", SOURCE_FILE))[SOURCE_FILE].alias(
                "first_file"
            ),
        )
        .filter(F.col("deliveries") > 1)
    )
