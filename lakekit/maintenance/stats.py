"""Table, partition and file statistics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.columns import DATA_FILE, named
from lakekit.sources.table import VersionedTable
from lakekit.sources.versions import Content, list_files

STATS_SCHEMA = """
    table_name string, format string, location string, created_at timestamp_ntz,
    last_modified timestamp_ntz, row_count bigint, num_partitions bigint, num_files bigint,
    size_in_bytes bigint, size_gb double, properties map<string,string>
"""

# Spark's placeholder for null in partition folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def describe_tables(tables: Sequence[VersionedTable]) -> DataFrame:
    """Return the location, timestamps, size and properties of each table's latest version.

    Uses only the version history and a file listing; no table data is scanned.
    """
    return reduce(DataFrame.union, map(_describe_table, tables))


def table_stats(table: VersionedTable) -> dict:
    """Return the `describe_tables` row for one table as a dict."""
    return _describe_table(table).first().asDict()


def _describe_table(table: VersionedTable) -> DataFrame:
    content = table.version().content
    metadata = table.versions().unionByName(
        _partition_sizes(table, content), allowMissingColumns=True
    )
    total_bytes = F.coalesce(F.sum("size_in_bytes"), F.lit(0))
    return metadata.agg(
        F.lit(table.name).alias("table_name"),
        F.lit("parquet").alias("format"),
        F.lit(table.location).alias("location"),
        F.min("committed_at").alias("created_at"),
        F.max("committed_at").alias("last_modified"),
        F.max_by("row_count", "version").alias("row_count"),
        F.count_if(F.col("partition") != "").alias("num_partitions"),
        F.coalesce(F.sum("num_files"), F.lit(0)).alias("num_files"),
        total_bytes.alias("size_in_bytes"),
        F.round(total_bytes / 2**30, 2).alias("size_gb"),
        F.max_by("properties", "version").alias("properties"),
    )


def partition_stats(table: VersionedTable, version: int | None = None) -> DataFrame:
    """Return the partition columns, `num_files` and `size_in_bytes` per partition of a version."""
    content = table.version(version).content

    def parse_value(index: int, name: str) -> Column:
        escaped = F.substring_index(F.split("partition", "/")[index], "=", -1)
        decoded = F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
        return F.nullif(decoded, F.lit(_NULL_PARTITION)).cast(
            content.schema[name].dataType
        )

    values = [
        parse_value(i, name).alias(name) for i, name in enumerate(content.partition_by)
    ]
    return _partition_sizes(table, content).select(
        *values, "num_files", "size_in_bytes"
    )


def _partition_sizes(table: VersionedTable, content: Content) -> DataFrame:
    """Return file count and size per `partition` path (an empty string if unpartitioned)."""
    partition = F.substring_index("folder", "/", -len(content.partition_by)).alias(
        "partition"
    )
    totals = F.count("path").alias("num_files"), F.sum("size").alias("size_in_bytes")
    return list_files(table.spark, content.folders).groupBy(partition).agg(*totals)


def file_ranges(table: VersionedTable, columns: Sequence[str]) -> DataFrame:
    """Return each file's row count and min/max values for `columns`.

    Data skipping relies on these ranges, so they show how effective clustering has been.
    """
    min_max_exprs = [
        agg_func(named(column)).alias(f"{prefix}_{column}")
        for column in columns
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    by_file = table.read(with_file=True).groupBy(F.col(DATA_FILE).alias("file"))
    return by_file.agg(F.count(F.lit(1)).alias("row_count"), *min_max_exprs)
