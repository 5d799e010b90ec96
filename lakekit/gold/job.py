"""Build the gold business tables and write them idempotently."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.columns import GOLD_UPDATED_AT
from lakekit.functions.times import time_literal, utc_now
from lakekit.gold.customers import customer_360
from lakekit.gold.kpis import operational_kpis
from lakekit.gold.products import product_performance
from lakekit.gold.revenue import DAY, daily_revenue
from lakekit.maintenance.layout import auto_compact
from lakekit.operators.history import current_rows
from lakekit.session import (
    SKEW_JOIN_SETTINGS,
    PARALLEL_WRITE_SETTINGS,
    default_settings,
    run_concurrently,
)
from lakekit.sources.table import VersionedTable
from lakekit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each gold table to its (revenue column, order count column).
GOLD_TABLES = {
    "daily_revenue_summary": ("total_revenue", "transaction_count"),
    "customer_360": ("monetary_value", "frequency"),
    "product_performance": ("monthly_revenue", "monthly_orders"),
    "operational_kpis": ("revenue_30d", "orders_30d"),
}

# Partition daily revenue by date so that a refresh rewrites only the affected partitions.
_PARTITION_COLUMNS = {"daily_revenue_summary": [DAY]}

# Set a minimum partition size to avoid small files that compaction would have to rewrite.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "6m"}


def with_refresh_timestamp(df: DataFrame, refreshed_at: datetime) -> DataFrame:
    """Add the refresh timestamp column."""
    return df.withColumn(GOLD_UPDATED_AT, time_literal(refreshed_at))


def publish(
    df: DataFrame,
    table: VersionedTable,
    refreshed_at: datetime | None = None,
    partition_by: Sequence[str] = (),
) -> int:
    """Add a refresh timestamp, overwrite and compact the gold table, and return its row count."""
    refreshed_at = refreshed_at or utc_now()
    df = with_refresh_timestamp(df, refreshed_at)
    write_settings = _WRITE_SETTINGS
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        write_settings = PARALLEL_WRITE_SETTINGS
    with default_settings(table.spark, {**write_settings, **SKEW_JOIN_SETTINGS}):
        version = table.overwrite(df, partition_by=partition_by, at=refreshed_at)
    auto_compact(table, refreshed_at)
    log.info("%s now holds %d rows", table.name, version.content.row_count)
    return version.content.row_count


def build_gold(
    transactions: DataFrame,
    customers: DataFrame,
    target: Warehouse,
    snapshot_date: date | None = None,
    refreshed_at: datetime | None = None,
) -> dict[str, int]:
    """Build the four gold tables from two silver tables and return row counts by table name."""
    refreshed_at = refreshed_at or utc_now()
    snapshot_date = snapshot_date or refreshed_at.date()
    sales = current_rows(transactions)
    builders = {
        "daily_revenue_summary": lambda: daily_revenue(sales),
        "customer_360": lambda: customer_360(
            sales, current_rows(customers), snapshot_date
        ),
        "product_performance": lambda: product_performance(sales),
        "operational_kpis": lambda: operational_kpis(sales, snapshot_date),
    }

    def build_table(name: str) -> int:
        partition_by = _PARTITION_COLUMNS.get(name, ())
        return publish(builders[name](), target.table(name), refreshed_at, partition_by)

    # Concurrent builds share session settings. Partitioned tables need their own, so run first.
    row_counts = {name: build_table(name) for name in _PARTITION_COLUMNS}
    unpartitioned = [name for name in builders if name not in row_counts]
    with default_settings(target.spark, {**_WRITE_SETTINGS, **SKEW_JOIN_SETTINGS}):
        return row_counts | dict(
            zip(
                unpartitioned,
                run_concurrently(target.spark, build_table, unpartitioned),
            )
        )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, revenue and order count of each gold table for reconciliation."""
    totals = [
        warehouse.table(name)
        .read()
        .select(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(revenue_column), F.lit(0))
            .cast("decimal(38,2)")
            .alias("revenue"),
            F.coalesce(F.sum(orders_column), F.lit(0)).alias("order_count"),
        )
        for name, (revenue_column, orders_column) in GOLD_TABLES.items()
    ]
    return reduce(DataFrame.union, totals)
