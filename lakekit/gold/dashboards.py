"""Publish gold tables and quality reports as catalog views for SQL dashboards."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lakekit.columns import quoted
from lakekit.gold.job import GOLD_TABLES, build_gold
from lakekit.operators.history import current_rows
from lakekit.quality.expectations import Expectation, expect
from lakekit.quality.job import REPORTS_TABLE, QualityJob
from lakekit.sources.catalog import publish_view
from lakekit.sources.warehouse import Warehouse

# Columns that the gold tables group by or aggregate should rarely be null.
SALES_SUITE = tuple(
    expect("column_values_to_not_be_null", column=column, mostly=0.99)
    for column in ("transaction_id", "transaction_date", "amount")
)

_MONTHLY_REGION_SUMMARY_SQL = """
WITH regions AS (
    SELECT date_format(transaction_date, 'yyyy-MM') AS year_month, region,
           sum(total_revenue) AS revenue, sum(transaction_count) AS order_count
    FROM {schema}.daily_revenue_summary
    GROUP BY ALL
), months AS (
    SELECT year_month, sum(monthly_revenue) AS month_revenue
    FROM {schema}.product_performance
    GROUP BY ALL
), customers AS (
    SELECT region, count(*) AS customers FROM {schema}.customer_360 GROUP BY ALL
)
SELECT regions.*, month_revenue, coalesce(customers, 0) AS region_customers,
       (SELECT snapshot_date FROM {schema}.operational_kpis) AS snapshot_date,
       (SELECT count(*) FROM {schema}.data_quality_runs) AS quality_runs
FROM regions
LEFT JOIN months ON regions.year_month <=> months.year_month
LEFT JOIN customers ON regions.region <=> customers.region
"""


def publish_gold(
    transactions: DataFrame,
    customers: DataFrame,
    target: Warehouse,
    schema: str,
    snapshot_date: date | None = None,
    refreshed_at: datetime | None = None,
    suite: Iterable[Expectation] = SALES_SUITE,
) -> None:
    """Build the gold tables, append a sales quality report, and publish their views in `schema`.

    The views are updated only after all writes succeed. A rebuild overwrites the gold tables and
    retains previous reports.
    """
    build_gold(transactions, customers, target, snapshot_date, refreshed_at)
    quality_job = QualityJob(target.table(REPORTS_TABLE))
    quality_job.validate(
        current_rows(transactions), "transactions", suite, refreshed_at
    )
    for name in (*GOLD_TABLES, REPORTS_TABLE):
        publish_view(target.table(name), schema)


def monthly_region_summary(spark: SparkSession, schema: str) -> DataFrame:
    """Query the published views for monthly sales by region, monthly totals and customer counts."""
    return spark.sql(_MONTHLY_REGION_SUMMARY_SQL.format(schema=quoted(schema)))
