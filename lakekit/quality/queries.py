"""Data quality jobs and reports for the retail datasets in a data directory.

Source datasets are read-only. Output tables are written to and read back from a scratch warehouse.
"""

from collections.abc import Callable, Mapping
from datetime import datetime, time, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.columns import (
    INGESTED_AT,
    INGESTION_DATE,
    IS_CURRENT,
    RECORD_HASH,
    SOURCE_FILE,
    VALID_FROM,
)
from lakekit.operators.history import current_rows
from lakekit.quality import profile, targets
from lakekit.quality.expectations import expect
from lakekit.quality.job import REPORTS_TABLE, GatedLoader, QualityJob
from lakekit.quality.registry import ColumnStatus, compare_schema
from lakekit.retail import RUN_TIME, SNAPSHOT_DATE, STATUSES
from lakekit.sources.datasets import read_dataset, create_summary_df
from lakekit.sources.warehouse import Warehouse

BUSINESS_KEYS = {
    "events_silver": "id",
    "transactions_silver": "transaction_id",
    "customers_silver": "customer_id",
}
KEY_FIELDS = {
    "events_silver": ("id", "event_time", "customer_id"),
    "transactions_silver": (
        "transaction_id",
        "transaction_date",
        "product_id",
        "customer_id",
    ),
    "customers_silver": ("customer_id", "email"),
}
FRESHNESS_LIMITS = {
    "events_bronze": (INGESTED_AT, 60),
    "transactions_bronze": (INGESTED_AT, 60),
    "events_silver": ("event_time", 30),
    "transactions_silver": (VALID_FROM, 60),
    "transactions_features": (VALID_FROM, 360),
}
TYPED_TEXT = {
    "events_bronze": {"transaction_date": "time", "discount_value": "money"},
    "customers_bronze": {"signup_date": "time", "credit_amount": "money"},
}
PATTERNS = {
    "customers_silver": {"email": targets.EMAIL_PATTERN},
    "events_silver": {"customer_email": targets.EMAIL_PATTERN, "id": "EV-[0-9]{13}"},
}
LAYER_TABLES = {
    "bronze_raw": "landing_events",
    "silver_cleansed": "events_silver",
    "gold_aggregated": "transactions_features",
}
DAILY_LOAD_SUITE = (
    expect("column_values_to_not_be_null", column="id", mostly=0.99),
    expect("column_values_to_not_be_null", column="event_time", mostly=0.99),
    expect(
        "column_values_to_be_between",
        column="amount",
        min_value=0,
        max_value=10**6,
        mostly=0.99,
    ),
)
TRANSACTION_SUITE = (
    expect("column_values_to_not_be_null", column="transaction_id", mostly=0.99),
    expect("column_values_to_be_unique", column="transaction_id"),
    expect("compound_columns_to_be_unique", column_list=["transaction_id", VALID_FROM]),
    expect(
        "column_values_to_be_in_set", column="status", value_set=STATUSES, mostly=0.99
    ),
    expect(
        "column_values_to_match_regex", column="channel", regex="[a-z_]+", whole=True
    ),
    expect(
        "column_values_to_be_between", column="amount", min_value=0, max_value=10**6
    ),
    expect(
        "column_values_to_be_between",
        column="transaction_date",
        max_value=SNAPSHOT_DATE,
    ),
)


def _read_current_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset, filtering to current rows if it is versioned."""
    df = read_dataset(spark, data_dir, name)
    return current_rows(df) if IS_CURRENT in df.columns else df


def _union_table_reports(
    table_configs: Mapping[str, Any], build_report: Callable[[str, Any], DataFrame]
) -> DataFrame:
    """Build a report from each table's name and config, add `table_name`, and union the results."""
    report_dfs = [
        build_report(name, config).select(F.lit(name).alias("table_name"), "*")
        for name, config in table_configs.items()
    ]
    return reduce(DataFrame.union, report_dfs)


def _job(spark: SparkSession) -> QualityJob:
    return QualityJob(Warehouse.scratch(spark, "quality").table(REPORTS_TABLE))


def event_checks(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2025, 6, 1, 0, 15)
) -> DataFrame:
    """Return default suite and freshness results for all event versions, with the gate status."""
    events_df = read_dataset(spark, data_dir, "events_silver")
    column, max_lag = FRESHNESS_LIMITS["events_silver"]
    result, freshness_row = _job(spark).inspect(
        events_df, "events_silver", column, max_lag_minutes=max_lag, at=at
    )
    outcomes = [(check.observed, check.success) for check in result.checks]
    outcomes.append((freshness_row.lag_minutes, freshness_row.is_fresh))
    rows = [
        {
            "check_no": check_no,
            "observed": observed,
            "success": success,
            "gate_passed": result.passed,
        }
        for check_no, (observed, success) in enumerate(outcomes, start=1)
    ]
    schema = "check_no int, observed double, success boolean, gate_passed boolean"
    return create_summary_df(spark, rows, schema)


def transaction_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate current transactions for the gold layer and report failing row counts per check."""
    name = "transactions_silver"
    transactions_df = _read_current_rows(spark, data_dir, name)
    result = _job(spark).validate(transactions_df, name, TRANSACTION_SUITE, RUN_TIME)
    rows = [
        {
            "check_no": check_no,
            **check._asdict(),
            "expectation": check.expectation["expectation"],
        }
        for check_no, check in enumerate(result.checks, start=1)
    ]
    schema = "check_no int, expectation string, observed double, success boolean"
    return create_summary_df(spark, rows, schema)


def suite_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default suite on three tables and return the monitoring table."""
    job = _job(spark)
    for name in ("events_bronze", "events_silver", "transactions_silver"):
        job.validate(_read_current_rows(spark, data_dir, name), name, at=RUN_TIME)
    return job.reports.read()


def failing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze and silver events that fail the default suite, with each check's metrics."""
    job = _job(spark)

    def get_failing_rows(name: str, events_df: DataFrame) -> DataFrame:
        failing_df = job.validate(events_df, name, at=RUN_TIME).failing_rows(events_df)
        return failing_df.selectExpr(
            "_check_no AS check_no",
            "id",
            "event_time",
            "double(amount) AS amount",
            SOURCE_FILE,
            RECORD_HASH,
            "_failing_rows AS failing_rows",
            "_failing_share AS failing_share",
        )

    names = "events_bronze", "events_silver"
    return _union_table_reports(
        {name: read_dataset(spark, data_dir, name) for name in names}, get_failing_rows
    )


def gated_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze events in daily batches, rolling back a batch if the table fails validation."""
    warehouse = Warehouse.scratch(spark, "quality")
    # Stage the source by date in one scan so each load reads only its own partition.
    staging_table = warehouse.table("arrivals")
    staging_table.append(
        read_dataset(spark, data_dir, "events_bronze"), partition_by=[INGESTION_DATE]
    )
    events_df = staging_table.read()
    job = QualityJob(warehouse.table(REPORTS_TABLE))
    loader = GatedLoader(warehouse.table("events"), DAILY_LOAD_SUITE, job)
    load_summaries = []
    for day, row_count in sorted(events_df.groupBy(INGESTION_DATE).count().collect()):
        day_end = datetime.combine(day, time()) + timedelta(hours=23, minutes=59)
        result = loader.load(events_df.filter(F.col(INGESTION_DATE) == day), at=day_end)
        load_summaries.append(
            {
                "load_date": day,
                "load_rows": row_count,
                "checks_failed": len(result.failures),
                "rolled_back": not result.passed,
                "table_rows": loader.table.row_count(),
            }
        )
    schema = """
        load_date date, load_rows bigint, checks_failed int, rolled_back boolean, table_rows bigint
    """
    return create_summary_df(spark, load_summaries, schema)


def layer_freshness(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2025, 7, 1, 0, 45)
) -> DataFrame:
    """Check each table's latest timestamp against its freshness threshold."""
    return _union_table_reports(
        FRESHNESS_LIMITS,
        lambda name, config: targets.freshness(
            read_dataset(spark, data_dir, name), *config, at
        ),
    )


def key_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that key fields in the current silver rows are at least 99% non-null."""
    return _union_table_reports(
        KEY_FIELDS,
        lambda name, fields: targets.completeness(
            _read_current_rows(spark, data_dir, name), fields
        ),
    )


def duplicate_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate business keys in each silver table.

    Current rows must be unique by key, and versions by key and valid-from timestamp.
    """

    def build_report(name: str, key: str) -> DataFrame:
        versions_df = read_dataset(spark, data_dir, name)
        stats_by_scope = {
            "current": targets.duplicate_key_stats(current_rows(versions_df), [key]),
            "versions": targets.duplicate_key_stats(versions_df, [key, VALID_FROM]),
        }
        labelled_dfs = (
            df.select(F.lit(scope).alias("scope"), "*")
            for scope, df in stats_by_scope.items()
        )
        return reduce(DataFrame.union, labelled_dfs)

    return _union_table_reports(BUSINESS_KEYS, build_report)


def estimated_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct ID ratio of the three largest tables without shuffling their rows."""
    return _union_table_reports(
        {
            "events_bronze": "id",
            "events_silver": "id",
            "transactions_silver": "transaction_id",
        },
        lambda name, key: targets.estimate_unique_ratio(
            _read_current_rows(spark, data_dir, name), key
        ),
    )


def unconvertible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable bronze date and money strings that cleansing would convert to null."""
    return _union_table_reports(
        TYPED_TEXT,
        lambda name, target_types: targets.type_conformity(
            read_dataset(spark, data_dir, name), target_types
        ),
    )


def malformed_emails_and_ids(
    spark: SparkSession,
    data_dir: str,
    patterns: Mapping[str, Mapping[str, str]] = PATTERNS,
) -> DataFrame:
    """Return current values that fail their column's regex, and persist pass/fail per column."""
    job = _job(spark)

    def build_report(name: str, column_patterns: Mapping[str, str]) -> DataFrame:
        df = _read_current_rows(spark, data_dir, name)
        suite = [
            expect(
                "column_values_to_match_regex", column=column, regex=pattern, whole=True
            )
            for column, pattern in column_patterns.items()
        ]
        job.validate(df, name, suite, at=RUN_TIME)
        return targets.nonconforming_values(df, column_patterns)

    return _union_table_reports(patterns, build_report)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column of the feature table."""
    return profile.profile_numeric(
        read_dataset(spark, data_dir, "transactions_features")
    )


def monthly_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile current transaction amounts by month and channel."""
    return profile.monthly_amount_profile(
        _read_current_rows(spark, data_dir, "transactions_silver")
    )


def layout_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one table from each layer against that layer's registered schema."""
    column_statuses = [
        column._asdict()
        for layer, name in LAYER_TABLES.items()
        for column in compare_schema(read_dataset(spark, data_dir, name).schema, layer)
    ]
    return create_summary_df(
        spark,
        column_statuses,
        ", ".join(f"{field} string" for field in ColumnStatus._fields),
    )
