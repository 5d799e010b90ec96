"""Executive KPIs over a rolling window. `sales` contains current transaction rows.

The lookback window runs from 30 days before the snapshot date to the snapshot date, inclusive.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.functions.sketches import estimate_distinct_count, build_hll_sketch
from lakekit.gold import measures

LOOKBACK_DAYS = 30

# 2^14 registers per sketch give a standard error of 0.8%.
SKETCH_BITS = 14

_DAY = "transaction_date"


def filter_to_lookback_window(
    sales: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return sales in the lookback window of any snapshot from `start_date` to `end_date`."""
    return sales.filter(
        F.col(_DAY).between(start_date - timedelta(days=LOOKBACK_DAYS), end_date)
    )


def sales_totals() -> list[Column]:
    """Return the additive KPI aggregates, which can be rolled up across days or batches."""
    return [
        measures.revenue().alias("revenue"),
        measures.count_orders().alias("orders"),
        F.count("amount").alias("amounts"),
        measures.sum_revenue_for_status(measures.COMPLETED).alias("net_revenue"),
    ]


def rollup_sales_totals() -> list[Column]:
    """Return aggregates that sum the `sales_totals` columns and the `customers` count."""
    revenue_sums = [
        F.sum(name).cast(measures.TOTAL_TYPE).alias(name)
        for name in ("revenue", "net_revenue")
    ]
    count_columns = ("orders", "amounts", "customers")
    return revenue_sums + [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns
    ]


def figures() -> list[Column]:
    """Derive the published KPI columns from `sales_totals` and the `customers` count."""
    return [
        F.col("revenue").alias("revenue_30d"),
        F.col("orders").alias("orders_30d"),
        F.col("customers").alias("active_customers_30d"),
        measures.mean(F.col("revenue"), F.col("amounts")).alias("aov_30d"),
        F.col("net_revenue").alias("net_revenue_30d"),
    ]


def operational_kpis(sales: DataFrame, snapshot_date: date) -> DataFrame:
    """Compute the KPIs for one snapshot. Always returns one row, even if there are no sales."""
    recent_sales = filter_to_lookback_window(sales, snapshot_date, snapshot_date)
    totals = recent_sales.agg(
        *sales_totals(), measures.count_distinct_customers().alias("customers")
    )
    return totals.select(
        F.lit(snapshot_date.isoformat()).alias("snapshot_date"), *figures()
    )


def _explode_by_snapshot(
    daily_totals: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Explode each daily row into one row per snapshot whose lookback window includes its date."""
    first_snapshot = F.greatest(F.col(_DAY), F.lit(start_date))
    last_snapshot = F.least(F.date_add(_DAY, LOOKBACK_DAYS), F.lit(end_date))
    return daily_totals.withColumn(
        "snapshot_date", F.explode(F.sequence(first_snapshot, last_snapshot))
    )


def kpi_backfill(sales: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Backfill KPI snapshots from `start_date` to `end_date` with exact active customer counts.

    Individual sales are never exploded per snapshot. Each purchase starts an active interval that
    ends when it leaves the lookback window or the customer buys again. A customer's intervals do
    not overlap, so the distinct count becomes additive, like the other measures, and is summed
    from aggregates whose size is bounded by the date range.
    """
    if start_date > end_date:
        raise ValueError("the first snapshot date must not lie after the last")
    recent_sales = filter_to_lookback_window(sales, start_date, end_date)
    daily_totals = recent_sales.groupBy(_DAY).agg(*sales_totals())
    next_purchase = F.lead(_DAY).over(Window.partitionBy("customer_id").orderBy(_DAY))
    active_intervals = (
        recent_sales.filter(F.col("customer_id").isNotNull())
        .select("customer_id", _DAY)
        .distinct()
        .withColumn(
            "span_end", F.least(next_purchase, F.date_add(_DAY, LOOKBACK_DAYS + 1))
        )
        .groupBy(_DAY, "span_end")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    date_spine = sales.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("snapshot_date")
    )
    active_counts = _explode_by_snapshot(active_intervals, start_date, end_date).filter(
        F.col("snapshot_date") < F.col("span_end")
    )
    return (
        date_spine.unionByName(
            _explode_by_snapshot(daily_totals, start_date, end_date),
            allowMissingColumns=True,
        )
        .unionByName(active_counts, allowMissingColumns=True)
        .groupBy("snapshot_date")
        .agg(*rollup_sales_totals())
        .select("snapshot_date", *figures())
    )


def estimated_active_customers(
    sales: DataFrame,
    start_date: date,
    end_date: date,
    dimensions: Sequence[str] = ("region",),
) -> DataFrame:
    """Compute exact order counts and approximate customer counts by snapshot and dimension.

    Shuffles one HyperLogLog sketch per day and dimension instead of customer IDs, which keeps the
    query cheap enough for dashboards.
    """
    daily_totals = (
        filter_to_lookback_window(sales, start_date, end_date)
        .groupBy(_DAY, *dimensions)
        .agg(
            measures.count_orders().alias("orders"),
            build_hll_sketch(F.col("customer_id"), SKETCH_BITS).alias("customers"),
        )
    )
    return (
        _explode_by_snapshot(daily_totals, start_date, end_date)
        .groupBy("snapshot_date", *dimensions)
        .agg(
            F.sum("orders").alias("orders_30d"),
            estimate_distinct_count(F.hll_union_agg("customers")).alias(
                "active_customers_30d"
            ),
        )
    )
