"""Data quality SLA checks: completeness, uniqueness, freshness, and type and pattern conformity.

Each report is a single lazy aggregation over the table, regardless of the number of columns.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from lakekit.columns import named
from lakekit.functions.parsing import is_full_match, parse_money, parse_time
from lakekit.functions.sketches import estimate_distinct_count, build_hll_sketch
from lakekit.functions.times import minutes_between, time_literal, utc_now, to_utc_ntz

EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
DEFAULT_MAX_LAG_MINUTES = 60

# String parsers by expected type. These are the same conversions that cleansing applies.
CONVERSIONS = {"time": parse_time, "money": parse_money}

# 2^19 HLL registers give a standard error of 0.14% with a 512 kB sketch.
_SKETCH_BITS = 19


def completeness(
    df: DataFrame, columns: Sequence[str], min_ratio: float = 0.99
) -> DataFrame:
    """Check that each column's non-null ratio is at least `min_ratio`. An empty table passes."""
    threshold = Fraction(str(min_ratio))
    total = F.count(F.lit(1))

    def build_report(column: str) -> Column:
        non_null_count = F.count(named(column))
        return F.struct(
            F.lit(column).alias("column_name"),
            total.alias("row_count"),
            (total - non_null_count).alias("null_count"),
            F.try_divide(non_null_count, total).alias("filled_share"),
            (
                non_null_count * threshold.denominator >= total * threshold.numerator
            ).alias("success"),
        )

    return _aggregate_to_rows(df, [build_report(column) for column in columns])


def duplicate_key_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize duplicate keys in one row. Rows with a null key column are counted separately."""
    occurrences = F.col("_copies")
    key_cols = [named(column) for column in keys]
    has_null_key = F.array_contains(
        F.array(*(key_col.isNull() for key_col in key_cols)), True
    )
    is_duplicate = ~has_null_key & (occurrences > 1)
    return (
        df.groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .agg(
            F.coalesce(F.sum(F.when(has_null_key, occurrences)), F.lit(0)).alias(
                "null_key_rows"
            ),
            F.count_if(~has_null_key).alias("key_count"),
            F.count_if(is_duplicate).alias("duplicate_keys"),
            F.coalesce(F.sum(F.when(is_duplicate, occurrences)), F.lit(0)).alias(
                "duplicate_rows"
            ),
            F.coalesce(F.max(F.when(~has_null_key, occurrences)), F.lit(0)).alias(
                "max_copies"
            ),
            (F.count_if(is_duplicate) == 0).alias("success"),
        )
    )


def rows_with_duplicate_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, ignoring keys that contain a null."""
    key_counts = df.groupBy(*map(named, keys)).agg(F.count(F.lit(1)).alias("_copies"))
    # Rebalance, because Spark only splits a skewed key if both join sides come from a shuffle.
    duplicate_keys = key_counts.filter(F.col("_copies") > 1).hint("rebalance")
    return df.join(duplicate_keys, list(keys), "left_semi").select(
        *map(named, df.columns)
    )


def estimated_distinct(value: Column) -> Column:
    """Estimate the non-null distinct count to well within 1%, without shuffling the values."""
    return F.least(
        estimate_distinct_count(build_hll_sketch(value, _SKETCH_BITS)), F.count(value)
    )


def estimate_unique_ratio(
    df: DataFrame, column: str, min_ratio: float = 0.99
) -> DataFrame:
    """Return a one-row check that the HLL-estimated distinct ratio is at least `min_ratio`."""
    value_count = F.count(named(column))
    distinct_count = estimated_distinct(named(column))
    unique_ratio = F.try_divide(distinct_count, value_count)
    return df.agg(
        value_count.alias("value_count"),
        distinct_count.alias("distinct_estimate"),
        unique_ratio.alias("unique_share"),
        (unique_ratio >= min_ratio).eqNullSafe(True).alias("success"),
    )


def freshness(
    df: DataFrame,
    column: str,
    max_lag_minutes: int = DEFAULT_MAX_LAG_MINUTES,
    at: datetime | None = None,
) -> DataFrame:
    """Return a one-row check of the latest timestamp's lag. An empty or all-null column fails."""
    latest_ts = F.max(named(column))
    has_timezone = df.select(named(column)).schema[0].dataType == TimestampType()
    latest_ts = (
        to_utc_ntz(latest_ts) if has_timezone else latest_ts.cast("timestamp_ntz")
    )
    lag = minutes_between(latest_ts, time_literal(at or utc_now()))
    return df.agg(
        F.lit(column).alias("column_name"),
        F.lit(max_lag_minutes).alias("limit_minutes"),
        latest_ts.alias("newest"),
        lag.alias("lag_minutes"),
        (lag <= max_lag_minutes).eqNullSafe(True).alias("is_fresh"),
    )


def type_conformity(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Count the values in each string column that fail to parse as its type ('time' or 'money')."""
    checks = {
        c: CONVERSIONS[kind](named(c)).isNotNull() for c, kind in expected_types.items()
    }
    return _count_invalid_values(df, checks)


def pattern_conformity(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Count the values in each column that do not fully match its regular expression."""
    checks = {c: is_full_match(named(c), pattern) for c, pattern in patterns.items()}
    return _count_invalid_values(df, checks)


def nonconforming_values(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return each distinct value that fails `pattern_conformity`, with its row count."""
    value_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.when(~is_full_match(named(column), pattern), named(column)).alias(
                "bad_value"
            ),
        )
        for column, pattern in patterns.items()
    ]
    return (
        df.select(F.inline(F.array(*value_structs)))
        .filter(F.col("bad_value").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def _count_invalid_values(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    def build_report(column: str) -> Column:
        value_count = F.count(named(column))
        invalid_count = F.count_if(named(column).isNotNull() & ~checks[column])
        return F.struct(
            F.lit(column).alias("column_name"),
            value_count.alias("value_count"),
            invalid_count.alias("bad_count"),
            F.try_divide(invalid_count, value_count).alias("bad_share"),
            (invalid_count == 0).alias("success"),
        )

    return _aggregate_to_rows(df, [build_report(column) for column in checks])


def _aggregate_to_rows(df: DataFrame, reports: Sequence[Column]) -> DataFrame:
    """Compute structs of aggregates in a single pass and return one row per struct."""
    return df.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))
