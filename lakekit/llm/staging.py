"""Helpers for staging intermediate tables in shared storage and joining on skewed keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.joins import size_in_bytes
from lakekit.session import new_scratch_path
from lakekit.sources.storage import Storage, escape_glob

BROADCAST_LIMIT_BYTES = 32 * 1024**2

Store = Callable[[DataFrame], DataFrame]


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def stored(rows: DataFrame) -> DataFrame:
    """Materialise `rows` in shared storage, so they are computed once and survive executor loss."""
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "corpus"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `stored` that writes to a temporary directory, deleted on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    table_ids = count()
    try:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{scratch_dir}/{next(table_ids)}"
        )
    finally:
        Storage(spark, scratch_dir).delete(scratch_dir, with_content=True)


def skew_join_aggregates(
    rows: DataFrame, aggregates: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to aggregates grouped by the join key, allowing Spark to split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle, so the
    aggregates are rebalanced instead of reusing their existing partitioning.
    """
    return rows.join(aggregates.hint("rebalance"), on, how)


def broadcast_staged_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to staged `rows` if their measured size is within the limit."""
    size_bytes = rows.agg(size_in_bytes(rows.columns)).first()[0]
    return F.broadcast(rows) if size_bytes <= BROADCAST_LIMIT_BYTES else rows
