"""Tests for the gold-layer business tables."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakekit.gold import queries, sql
from lakekit.gold.features import transaction_features
from lakekit.gold.job import build_gold, control_totals, publish
from lakekit.gold.kpis import estimated_active_customers
from lakekit.gold.refresh import refresh_daily_revenue
from lakekit.gold.revenue import daily_revenue
from lakekit.operators.history import current_rows
from lakekit.sources.datasets import read_dataset
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    connect_duckdb,
    parametrize_queries,
    create_df,
    get_data_file_paths,
)

NOON = at("2025-06-30 12:00")


@parametrize_queries(
    {
        queries.daily_revenue: sql.DAILY_REVENUE,
        queries.customer_360: sql.CUSTOMER_360,
        queries.product_performance: sql.PRODUCT_PERFORMANCE,
        queries.operational_kpis: sql.OPERATIONAL_KPIS,
        queries.totals_after_rebuild: sql.TOTALS_AFTER_REBUILD,
        queries.refreshed_daily_revenue: sql.REFRESHED_DAILY_REVENUE,
        queries.calendar_growth: sql.CALENDAR_GROWTH,
        queries.kpi_backfill: sql.KPI_BACKFILL,
        queries.daily_metrics: sql.DAILY_METRICS,
        queries.segment_migration: sql.SEGMENT_MIGRATION,
        queries.revenue_by_tier_at_sale: sql.REVENUE_BY_TIER_AT_SALE,
        queries.dashboard_after_rebuild: sql.DASHBOARD_AFTER_REBUILD,
    }
)
def test_queries_match_reference_sql(spark, any_dir, query, statement):
    assert_matches_sql(query(spark, any_dir), statement, any_dir)


def test_estimated_customer_counts_are_within_tolerance(spark, any_dir):
    exact_result = connect_duckdb(any_dir).sql(sql.EXACT_REGIONAL_CUSTOMERS)
    exact_counts = {row[:2]: row[2:] for row in exact_result.fetchall()}
    estimates = queries.estimated_regional_customers(spark, any_dir).collect()
    assert len(estimates) == len(exact_counts)
    for day, region, orders, estimate in estimates:
        exact_orders, exact_customers = exact_counts[day, region]
        assert orders == exact_orders and abs(estimate - exact_customers) <= max(
            2, exact_customers / 20
        )


@pytest.mark.parametrize("customers", [9_000, 200_000])
def test_high_cardinality_estimates_are_accurate_and_ignore_order_and_duplicates(
    spark, customers
):
    end_date = NOON.date()

    def make_sales_df(num_days):
        transaction_date = F.date_sub(
            F.lit(end_date), (F.col("id") % num_days).cast("int")
        )
        df = spark.range(customers).select("id", "id", transaction_date)
        return df.toDF("transaction_id", "customer_id", "transaction_date")

    estimates = {
        estimated_active_customers(df, end_date, end_date, dimensions=())
        .first()
        .active_customers_30d
        for df in (
            make_sales_df(1),
            make_sales_df(31),
            make_sales_df(17).union(make_sales_df(31)),
        )
    }
    assert list(estimates) == [pytest.approx(customers, rel=0.03)]


def test_publish_overwrites_rows_without_leaving_small_files(spark, warehouse):
    table = warehouse.table("report")
    publish(spark.range(5), table, NOON - timedelta(days=1))
    assert publish(spark.range(12, numPartitions=6).toDF("n"), table, NOON) == 12
    assert_rows_equal(table.read(), [(n, NOON) for n in range(12)])
    assert len(get_data_file_paths(table)) == 1


def test_operational_kpis_has_one_row_for_empty_input(spark, data_dir, warehouse):
    empty_sales_df, empty_customers_df = (
        read_dataset(spark, data_dir, name).filter("_valid_from IS NULL")
        for name in ("transactions_silver", "customers_silver")
    )
    build_gold(empty_sales_df, empty_customers_df, warehouse, NOON.date())
    kpis_df = warehouse.table("operational_kpis").read().drop("_gold_updated_at")
    assert_rows_equal(kpis_df, [("2025-06-30", None, 0, 0, None, None)])
    assert_rows_equal(
        control_totals(warehouse).drop("table_name"), [(0, 0, 0)] * 3 + [(1, 0, 0)]
    )


def test_refresh_rewrites_only_partitions_affected_by_corrections(
    spark, warehouse, either_join
):
    def make_sales_df(*rows):
        typed_rows = [
            (key, day and date(2025, 6, day), Decimal(amount))
            for key, day, amount in rows
        ]
        schema = "transaction_id bigint, transaction_date date, amount decimal(18,2)"
        constant_cols = ("product_id", "customer_id", "region", "channel", "status")
        return create_df(spark, schema, typed_rows).withColumns(
            dict.fromkeys(constant_cols, F.lit("same"))
        )

    original_df = make_sales_df(
        (1, 1, 10), (None, 1, 5), (2, 2, 20), (2, 2, 20), (3, None, 30), (4, None, 1)
    )
    corrections_df = make_sales_df((2, 3, 25), (3, None, 31), (5, 3, 1))
    table = warehouse.table("revenue")
    publish(daily_revenue(original_df), table, NOON, partition_by=["transaction_date"])
    initial_files = get_data_file_paths(table)
    expected_df = daily_revenue(
        make_sales_df((1, 1, 10), (None, 1, 5), (4, None, 1)).union(corrections_df)
    )
    for _ in range(2):
        assert refresh_daily_revenue(table, original_df, corrections_df) == 3
        assert_rows_equal(table.read().drop("_gold_updated_at"), expected_df)
    (unchanged_file,) = initial_files & get_data_file_paths(table)
    assert "=2025-06-01/" in unchanged_file and table.row_count() == 3


def test_transaction_features_do_not_leak_future_data(spark, data_dir):
    sales_df = current_rows(read_dataset(spark, data_dir, "transactions_silver"))
    unique_ids_df = sales_df.groupBy("transaction_id").count().filter("count = 1")
    sales_df = sales_df.join(unique_ids_df, "transaction_id", "left_semi")
    customers_df = read_dataset(spark, data_dir, "customers_silver")
    before_cutoff = "transaction_date < '2025-01-01'"
    customers_before_cutoff_df = customers_df.filter("_valid_from < '2025-01-01'")
    assert_rows_equal(
        transaction_features(
            sales_df.filter(before_cutoff), customers_before_cutoff_df
        ),
        transaction_features(sales_df, customers_df).filter(before_cutoff),
    )
