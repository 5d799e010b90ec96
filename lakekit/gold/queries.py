"""Run the gold jobs against the retail datasets in a data directory.

Source datasets are read-only. Output tables are written to a scratch warehouse and read back.
"""

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.columns import GOLD_UPDATED_AT, VALID_FROM
from lakekit.functions.times import time_literal
from lakekit.gold import (
    customers,
    dashboards,
    features,
    job,
    kpis,
    products,
    refresh,
    revenue,
)
from lakekit.operators.history import current_rows
from lakekit.quality.registry import validate_schema
from lakekit.retail import FIRST_DATE, RUN_TIME, SNAPSHOT_DATE
from lakekit.session import cached
from lakekit.sources.datasets import read_dataset
from lakekit.sources.warehouse import Warehouse


def _read_current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(read_dataset(spark, data_dir, "transactions_silver"))


def _publish_and_read(df: DataFrame, table_name: str) -> DataFrame:
    """Publish `df` to a new gold table and read it back without the refresh timestamp."""
    table = Warehouse.scratch(df.sparkSession, "gold").table(table_name)
    job.publish(df, table, RUN_TIME)
    return table.read().drop(GOLD_UPDATED_AT)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, refunds and completion rate by product, region and channel."""
    return _publish_and_read(
        revenue.daily_revenue(_read_current_sales(spark, data_dir)),
        "daily_revenue_summary",
    )


def customer_360(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each current customer's recency, frequency and monetary (RFM) scores and segment."""
    current_customers = current_rows(read_dataset(spark, data_dir, "customers_silver"))
    profiles = customers.customer_360(
        _read_current_sales(spark, data_dir), current_customers, snapshot_date
    )
    metric_columns = [
        name for name in profiles.columns if name not in current_customers.columns
    ]
    attribute_columns = ("customer_id", "full_name", "email", "region", "tier")
    return _publish_and_read(profiles, "customer_360").select(
        *attribute_columns, *metric_columns
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly product revenue, orders, buyers and growth over the last month with sales."""
    return _publish_and_read(
        products.product_performance(_read_current_sales(spark, data_dir)),
        "product_performance",
    )


def operational_kpis(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return a single row of executive KPIs for the last 30 days."""
    summary = kpis.operational_kpis(_read_current_sales(spark, data_dir), snapshot_date)
    return _publish_and_read(summary, "operational_kpis")


def totals_after_rebuild(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Build all four gold tables twice in the same warehouse and return their control totals."""
    transactions = read_dataset(spark, data_dir, "transactions_silver")
    customer_versions = read_dataset(spark, data_dir, "customers_silver")
    warehouse = Warehouse.scratch(spark, "gold")
    for refreshed_at in (RUN_TIME, RUN_TIME + timedelta(hours=1)):
        job.build_gold(
            transactions, customer_versions, warehouse, snapshot_date, refreshed_at
        )
    return job.control_totals(warehouse)


def refreshed_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply bronze corrections to the previous day's revenue table and flag the refreshed dates."""
    sales = _read_current_sales(spark, data_dir)
    table = Warehouse.scratch(spark, "gold").table("daily_revenue_summary")
    job.publish(
        revenue.daily_revenue(sales), table, RUN_TIME - timedelta(days=1), [revenue.DAY]
    )
    bronze = read_dataset(spark, data_dir, "transactions_bronze")
    with cached(refresh.get_latest_corrections(bronze)) as corrections:
        refresh.refresh_daily_revenue(table, sales, corrections, refreshed_at=RUN_TIME)
    return table.read().select(
        revenue.DAY,
        *revenue.PRODUCT_DIMENSIONS,
        "total_revenue",
        "transaction_count",
        "unique_customers",
        (F.col(GOLD_UPDATED_AT) == time_literal(RUN_TIME)).alias("refreshed"),
    )


def calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue growth over the previous calendar month."""
    return products.calendar_growth(_read_current_sales(spark, data_dir))


def kpi_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DATE,
    last: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Backfill the executive KPIs for every snapshot date from `first` to `last`."""
    return kpis.kpi_backfill(_read_current_sales(spark, data_dir), first, last)


def estimated_regional_customers(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DATE,
    last: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Return order counts and approximate active customer counts by region and snapshot date."""
    return kpis.estimated_active_customers(
        _read_current_sales(spark, data_dir), first, last
    )


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily metrics by region and channel, validated against the registered gold schema."""
    metrics = revenue.daily_metrics(_read_current_sales(spark, data_dir))
    validate_schema(metrics.schema, "gold_aggregated")
    return _publish_and_read(metrics, "daily_metrics")


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    earlier: date = date(2025, 3, 31),
    later: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Count customers per segment transition between two dates (the last quarter by default)."""
    return customers.segment_migration(
        _read_current_sales(spark, data_dir), earlier, later
    )


def revenue_by_tier_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by customer tier as of the transaction date."""
    customer_versions = read_dataset(spark, data_dir, "customers_silver")
    return revenue.monthly_revenue_by_tier(
        _read_current_sales(spark, data_dir), customer_versions
    )


def dashboard_after_rebuild(
    spark: SparkSession,
    data_dir: str,
    earlier: date = date(2025, 5, 31),
    later: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Run the dashboard query on the published views after a rebuild replaces an earlier build."""
    transactions = read_dataset(spark, data_dir, "transactions_silver")
    customer_versions = read_dataset(spark, data_dir, "customers_silver")
    earlier_transactions = transactions.filter(
        F.col(VALID_FROM).cast("date") <= earlier
    )
    warehouse = Warehouse.scratch(spark, "gold")
    schema = f"gold_{uuid.uuid4().hex[:12]}"
    for snapshot, snapshot_date in (
        (earlier_transactions, earlier),
        (transactions, later),
    ):
        dashboards.publish_gold(
            snapshot, customer_versions, warehouse, schema, snapshot_date, RUN_TIME
        )
    return dashboards.monthly_region_summary(spark, schema)
