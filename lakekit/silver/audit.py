"""Integrity checks for the version history in SCD2 tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.columns import IS_CURRENT, VALID_FROM, VALID_TO
from lakekit.operators.history import build_state_periods

VIOLATION_COLUMNS = ("bad_flags", "bad_periods", "overlap_count", "gap_count")


def find_invalid_histories(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that lack exactly one current row or have any of these violations.

    bad_flags: rows that are current but have an end time, or are not current but open-ended.
    bad_periods: rows that end at or before their start.
    overlap_count, gap_count: rows that end after (overlap) or before (gap) the next row starts,
    with rows ordered by start time, then end time.

    Rows with the same start time are pre-aggregated, so only distinct start times are sorted.
    """
    start, end = F.col(VALID_FROM), F.col(VALID_TO)
    stats_by_start = (
        versions.dropna(subset=list(keys))
        .groupBy(*keys, VALID_FROM)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(IS_CURRENT).alias("current_rows"),
            F.count_if(F.col(IS_CURRENT) != end.isNull()).alias("bad_flags"),
            F.count_if(end <= start).alias("bad_periods"),
            F.count_if(_overlaps(end, start)).alias("overlap_count"),
            F.count_if(_has_gap(end, start)).alias("gap_count"),
            F.when(F.bool_and(end.isNotNull()), F.max(end)).alias("last_end"),
        )
    )

    # Each row was compared with its own start above; for a group's last row, use the next instead.
    last_end = F.col("last_end")
    next_start = F.col("next_start")
    adjusted_counts = [
        F.sum(name)
        - F.count_if(check(last_end, start))
        + F.count_if(check(last_end, next_start))
        for name, check in (("overlap_count", _overlaps), ("gap_count", _has_gap))
    ]
    count_columns = ("versions", "current_rows", "bad_flags", "bad_periods")
    return (
        build_state_periods(stats_by_start, keys, start, end_as="next_start")
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            adjusted_counts[0].alias("overlap_count"),
            adjusted_counts[1].alias("gap_count"),
        )
        .filter((F.col("current_rows") != 1) | (F.greatest(*VIOLATION_COLUMNS) > 0))
    )


def _overlaps(end: Column, next_start: Column) -> Column:
    return next_start.isNotNull() & (end.isNull() | (end > next_start))


def _has_gap(end: Column, next_start: Column) -> Column:
    return end < next_start
