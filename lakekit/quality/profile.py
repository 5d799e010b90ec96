"""Statistical profiles of numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lakekit.columns import named
from lakekit.functions.parsing import MONEY, finite
from lakekit.functions.times import year_month
from lakekit.sources.datasets import create_summary_df

PROFILE_SCHEMA = """
    column_name string, value_count bigint, null_count bigint, min_value double, max_value double,
    mean_value double, stddev_value double, p50 double, p95 double
"""
PERCENTILES = {"p50": 0.5, "p95": 0.95}

# A KLL sketch of this size has a normalized rank error below 0.04% at 99% confidence.
_SKETCH_SIZE = 8192


def profile_numeric(df: DataFrame) -> DataFrame:
    """Return one row of summary statistics per numeric column, computed in a single scan.

    NaN and infinite values are treated as null. Percentiles are actual column values with
    approximate ranks; all other statistics are exact.
    """
    columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if not columns:
        return create_summary_df(df.sparkSession, [], PROFILE_SCHEMA)

    finite_df = df.select(*(finite(named(column)).alias(column) for column in columns))
    # Shift each column by its first value so stddev keeps its precision for large values like IDs.
    offsets = dict(zip(columns, finite_df.first() or ()))

    def build_stats_struct(column: str) -> Column:
        value = named(column)
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count(value).alias("value_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value - (offsets.get(column) or 0.0)).alias("stddev_value"),
            F.kll_sketch_agg_double(value, _SKETCH_SIZE).alias("sketch"),
        )

    profile_df = finite_df.agg(
        F.array(*map(build_stats_struct, columns)).alias("profiles")
    )
    has_values = F.col("value_count") > 0
    percentiles = {
        name: F.when(
            has_values, F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
        )
        for name, rank in PERCENTILES.items()
    }
    return (
        profile_df.select(F.inline("profiles")).withColumns(percentiles).drop("sketch")
    )


def wide_profile(df: DataFrame) -> DataFrame:
    """Pivot `profile_numeric` into a single row, with columns such as `amount_mean_value`."""
    columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    profile_df = profile_numeric(df)
    aggregates = [F.first(name).alias(name) for name in profile_df.columns[1:]]
    return profile_df.groupBy().pivot("column_name", columns).agg(*aggregates)


def monthly_amount_profile(
    sales_df: DataFrame, dimensions: Sequence[str] = ("channel",)
) -> DataFrame:
    """Profile the distribution of amounts by month and `dimensions` for drift monitoring.

    Percentiles are computed on integer cents, so each is an actual amount from its group.
    """
    amount = F.col("amount")
    value_count = F.count("amount")
    month = F.trunc("transaction_date", "month").alias("year_month")
    profile_df = sales_df.groupBy(month, *dimensions).agg(
        value_count.alias("value_count"),
        F.count_if(amount.isNull()).alias("null_count"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        F.try_divide(F.sum(amount).cast("double"), value_count).alias("mean_amount"),
        F.kll_sketch_agg_bigint((amount * 100).cast("bigint"), _SKETCH_SIZE).alias(
            "sketch"
        ),
    )

    def get_percentile(rank: float) -> Column:
        cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast(
            "decimal(18,0)"
        )
        return F.when(F.col("value_count") > 0, (cents / 100).cast(MONEY))

    return (
        profile_df.withColumns(
            {name: get_percentile(rank) for name, rank in PERCENTILES.items()}
        )
        .withColumn("year_month", year_month(F.col("year_month")))
        .drop("sketch")
    )
