"""Type 2 slowly changing dimensions: a change closes the current version and opens a new one."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.columns import (
    CHECKSUM,
    DATA_FILE,
    INGESTION_ORDER,
    IS_CURRENT,
    VALID_FROM,
    VALID_TO,
    named,
)
from lakekit.functions.hashing import fingerprint
from lakekit.functions.times import time_literal

# Columns returned by `detect_changes`, in addition to the keys.
ACTION = "_action"
CLOSES = "_closes"
CLOSES_IN = "_closes_in"
SPARED = "_spared"

UPDATE = "update"
UNCHANGED = "unchanged"
STALE = "stale"


@dataclass(frozen=True)
class MergeSpec:
    """Configuration for an SCD Type 2 merge.

    keys: the business key columns.
    tracked: the columns whose changes create a new version.
    latest_by: the ordering used to deduplicate a batch with several records per key.
    stale_by: if set, a record is discarded when a current row has a greater value in this column.
    """

    keys: Sequence[str]
    tracked: Sequence[str]
    latest_by: Sequence[str] = INGESTION_ORDER
    stale_by: str | None = None

    def __post_init__(self) -> None:
        if not self.keys or not self.tracked:
            raise ValueError("name at least one key column and one tracked column")

    @property
    def compared(self) -> list[str]:
        """The columns used to compare an incoming record with the target rows."""
        return [*self.keys, *self.tracked, *([self.stale_by] if self.stale_by else [])]

    def tracked_values(self) -> Column:
        """Return the tracked columns as a struct for null-safe comparison.

        Change detection uses this rather than the checksum, which drops microseconds.
        """
        return F.struct(*map(named, self.tracked))


def with_checksum(df: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    """Add a checksum of the tracked columns so that consumers can detect changed versions."""
    return df.withColumn(CHECKSUM, fingerprint(tracked_cols))


def as_current_versions(
    df: DataFrame, spec: MergeSpec, run_time: datetime
) -> DataFrame:
    """Mark the rows as current versions valid from `run_time`."""
    validity_cols = {
        VALID_FROM: time_literal(run_time),
        VALID_TO: time_literal(None),
        IS_CURRENT: F.lit(True),
    }
    return with_checksum(df.withColumns(validity_cols), spec.tracked)


def apply_changes(
    target_df: DataFrame, source_df: DataFrame, spec: MergeSpec, run_time: datetime
) -> DataFrame:
    """Merge `source_df`, which must have one row per key, into `target_df`; return all versions.

    For a stored table use `lakekit.silver.merge.merge_into`, which rewrites only what changes.
    """
    changes_df = detect_changes(target_df, source_df, spec)
    existing_versions_df = with_checksum(
        close_superseded_versions(target_df, changes_df, spec, run_time), spec.tracked
    )
    new_versions_df = build_new_versions(source_df, changes_df, spec, run_time)
    return existing_versions_df.unionByName(new_versions_df, allowMissingColumns=True)


def detect_changes(
    target_df: DataFrame, source_df: DataFrame, spec: MergeSpec
) -> DataFrame:
    """Return one change summary row for each source key that has current rows in the target.

    `_action` is update, unchanged or stale. `_closes` counts the current rows that the source
    record closes, and `_closes_in` lists their `_data_file` if the target has that column.
    `_spared` holds the record's tracked values if it closes some current rows but equals others.

    The target may have any number of current rows per key: each joins to one source row, and the
    results are partially aggregated before the shuffle.
    """
    keys = list(spec.keys)
    recency = F.struct(
        (named(spec.stale_by) if spec.stale_by else F.lit(0)).alias("at")
    )
    source_values_df = source_df.select(
        *keys, spec.tracked_values().alias("_offered"), recency.alias("_age")
    )
    is_changed = spec.tracked_values() != F.col("_offered")
    is_stale = F.bool_or(recency > F.col("_age"))
    data_file = (
        F.col(DATA_FILE)
        if DATA_FILE in target_df.columns
        else F.lit(None).cast("string")
    )
    return (
        target_df.filter(IS_CURRENT)
        .join(source_values_df, keys)
        .groupBy(*keys)
        .agg(
            F.when(is_stale, STALE)
            .when(F.bool_and(is_changed), UPDATE)
            .otherwise(UNCHANGED)
            .alias(ACTION),
            F.when(is_stale, 0).otherwise(F.count_if(is_changed)).alias(CLOSES),
            F.when(~is_stale, F.collect_set(F.when(is_changed, data_file))).alias(
                CLOSES_IN
            ),
            F.first(F.when(~is_changed, F.col("_offered")), ignorenulls=True).alias(
                SPARED
            ),
        )
        .withColumn(SPARED, F.when(F.col(CLOSES) > 0, F.col(SPARED)))
    )


def close_superseded_versions(
    target_df: DataFrame, changes_df: DataFrame, spec: MergeSpec, run_time: datetime
) -> DataFrame:
    """Return all target rows, with the versions superseded by `changes_df` closed at `run_time`."""
    keys_to_close_df = changes_df.filter(F.col(CLOSES) > 0).select(
        *spec.keys, CLOSES, SPARED
    )
    is_unchanged = spec.tracked_values().eqNullSafe(F.col(SPARED))
    is_superseded = F.col(IS_CURRENT) & F.col(CLOSES).isNotNull() & ~is_unchanged
    validity_cols = {
        VALID_TO: F.when(is_superseded, time_literal(run_time)).otherwise(
            F.col(VALID_TO)
        ),
        IS_CURRENT: F.when(is_superseded, False).otherwise(F.col(IS_CURRENT)),
    }
    joined_df = target_df.join(keys_to_close_df, list(spec.keys), "left")
    return joined_df.withColumns(validity_cols).select(*map(named, target_df.columns))


def build_new_versions(
    source_df: DataFrame, changes_df: DataFrame, spec: MergeSpec, run_time: datetime
) -> DataFrame:
    """Build the versions to insert for the new, reopened and changed keys in `source_df`."""
    skipped_keys_df = changes_df.filter(F.col(ACTION) != UPDATE)
    inserts_df = source_df.join(skipped_keys_df, list(spec.keys), "left_anti")
    return as_current_versions(
        inserts_df.select(*map(named, source_df.columns)), spec, run_time
    )
