"""Join a batch to a much larger table, avoiding a shuffle of the table when the batch is small."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, StructField

from lakekit.columns import named
from lakekit.session import checkpoint_dataframe

BROADCAST_LIMIT_BYTES = 128 * 1024**2

# Per-row and per-value overhead in a join's hash table, on top of the values' string length.
_ROW_OVERHEAD_BYTES = 48
_VALUE_OVERHEAD_BYTES = 8


def size_in_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that estimates the in-memory broadcast size of `columns`."""
    value_bytes = F.octet_length(F.struct(*map(named, columns)).cast("string"))
    overhead = _ROW_OVERHEAD_BYTES + _VALUE_OVERHEAD_BYTES * len(columns)
    return F.coalesce(F.sum(value_bytes + overhead), F.lit(0))


def is_broadcastable(size_bytes: int) -> bool:
    """Return whether a `size_in_bytes` estimate is within the broadcast limit."""
    return size_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to `rows` if it is small enough; larger inputs use a shuffle join.

    If `size_bytes` is omitted, it is estimated with `size_in_bytes`, which costs an extra scan.
    """
    if size_bytes is None:
        size_bytes = rows.agg(size_in_bytes(rows.columns)).first()[0]
    return F.broadcast(rows) if is_broadcastable(size_bytes) else rows


def key_bounds(key: str) -> Column:
    """Return an aggregate expression for the min and max key, as expected by `in_key_range`."""
    # Cast to binary so that strings containing invalid UTF-8 round-trip unchanged.
    return F.array(
        *(agg_fn(named(key)).cast("string").cast("binary") for agg_fn in (F.min, F.max))
    )


def in_key_range(key: StructField, bounds: Sequence[bytes | None]) -> Column:
    """Return a condition that is true for keys within a batch's `key_bounds`, inclusive.

    When applied to the table before the join, the filter is pushed down to the Parquet scan. If
    keys increase over time, a batch of recent keys then skips most of the table.
    """
    if not isinstance(key.dataType, IntegralType | StringType | DateType):
        return F.lit(True)
    return named(key.name).between(
        *(F.lit(bound).cast("string").cast(key.dataType) for bound in bounds)
    )


@dataclass(frozen=True)
class KeySet:
    """The join keys of a batch, used to look up rows in a large table. Null keys never match."""

    keys: DataFrame
    in_range: Column

    @classmethod
    def of(cls, batch: DataFrame, columns: Sequence[str]) -> "KeySet":
        """Build a key set from `batch`. Each lookup rereads the batch, so cache it if expensive."""
        keys = batch.select(*map(named, columns))
        size_bytes, bounds = keys.agg(
            size_in_bytes(columns), key_bounds(columns[0])
        ).first()
        if not is_broadcastable(size_bytes):
            # Deduplicate, since a shuffle join can split hot keys in the table but not the batch.
            keys = checkpoint_dataframe(keys.distinct())
            size_bytes = None
        return cls(
            broadcast_if_small(keys, size_bytes), in_key_range(keys.schema[0], bounds)
        )

    def matching(self, table_df: DataFrame) -> DataFrame:
        """Return the rows of `table_df` whose key is in this set (semi join)."""
        return self._joined(table_df.filter(self.in_range), "left_semi")

    def others(self, table_df: DataFrame) -> DataFrame:
        """Return the rows of `table_df` whose key is not in this set (anti join)."""
        return self._joined(table_df, "left_anti")

    def _joined(self, table_df: DataFrame, how: str) -> DataFrame:
        return table_df.join(self.keys, self.keys.columns, how).select(
            *map(named, table_df.columns)
        )


def left_join_salting_nulls(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join, salting null keys to avoid skew: they never match but hash to one partition."""
    has_null_key = reduce(or_, (named(key).isNull() for key in keys))
    salt = F.when(has_null_key, F.spark_partition_id()).otherwise(0)
    left_df, right_df = (df.withColumn("_lane", salt) for df in (rows, other_df))
    return left_df.join(right_df, [*keys, "_lane"], "left").drop("_lane")
