"""Revenue by day, dimension and customer tier. `sales` contains current transaction rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions.times import year_month
from lakekit.gold import measures
from lakekit.operators.history import join_version_as_of_day

DAY = "transaction_date"
PRODUCT_DIMENSIONS = ("product_id", "region", "channel")
OUTLET_DIMENSIONS = ("region", "channel")


def daily_revenue(
    sales: DataFrame, dimensions: Sequence[str] = PRODUCT_DIMENSIONS
) -> DataFrame:
    """Aggregate revenue, refunds, unique customers and completion rate by date and `dimensions`."""
    revenue = measures.revenue()
    order_count = measures.count_orders()
    refunds = measures.sum_revenue_for_status(measures.REFUNDED)
    completed_count = F.count_if(F.col("status") == measures.COMPLETED)
    return sales.groupBy(DAY, *dimensions).agg(
        revenue.alias("total_revenue"),
        order_count.alias("transaction_count"),
        measures.mean(revenue, F.count("amount")).alias("avg_transaction_value"),
        measures.count_distinct_customers().alias("unique_customers"),
        refunds.alias("refund_amount"),
        completed_count.alias("completed_count"),
        F.try_divide(completed_count, order_count).alias("completion_rate"),
        (revenue - refunds).alias("net_revenue"),
    )


def daily_metrics(
    sales: DataFrame, dimensions: Sequence[str] = OUTLET_DIMENSIONS
) -> DataFrame:
    """Return daily metrics in long format: one row per metric, with non-null dimensions in a map."""
    aggregates = {
        "total_revenue": measures.revenue(),
        "transaction_count": measures.count_orders(),
        "unique_customers": measures.count_distinct_customers(),
    }
    wide_metrics = sales.groupBy(F.col(DAY).alias("date"), *dimensions).agg(
        *(expr.cast("double").alias(name) for name, expr in aggregates.items())
    )
    dimension_values = F.array(*(F.col(name).cast("string") for name in dimensions))
    dimension_map = F.map_from_arrays(F.lit(list(dimensions)), dimension_values)
    metrics = wide_metrics.unpivot(
        ["date", *dimensions], list(aggregates), "metric_name", "metric_value"
    )
    return metrics.withColumn(
        "dimensions", F.map_filter(dimension_map, lambda _, v: v.isNotNull())
    )


def monthly_revenue_by_tier(
    sales: DataFrame, customer_versions: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue by customer tier as of the end of the transaction date.

    `matched` is false for sales with no date, no customer or no customer version valid on that
    date. Sales are pre-aggregated so the as-of join does only one lookup per customer and day.
    """
    daily_totals = sales.groupBy("customer_id", DAY).agg(
        F.count(F.lit(1)).alias("row_count"), measures.revenue().alias("revenue")
    )
    totals_with_tier = join_version_as_of_day(
        daily_totals, customer_versions, "customer_id", DAY, ["tier"], name="buyer"
    )
    return totals_with_tier.groupBy(
        year_month(F.col(DAY)).alias("year_month"),
        F.col("buyer").isNotNull().alias("matched"),
        F.col("buyer.tier").alias("tier"),
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("revenue").cast(measures.TOTAL_TYPE).alias("revenue"),
    )


def event_revenue(events: DataFrame) -> DataFrame:
    """Aggregate current payment events into counts, revenue and customers by date and status."""
    return events.groupBy(F.to_date("event_time").alias("event_date"), "status").agg(
        F.count(F.lit(1)).alias("event_count"),
        measures.revenue().alias("total_revenue"),
        measures.count_distinct_customers().alias("unique_customers"),
    )
