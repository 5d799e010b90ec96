"""Queries that run the silver jobs on the retail datasets in a data directory.

The datasets are read-only. Output tables are written to a scratch warehouse and read back from it.
"""

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import datetime, timedelta
from itertools import count
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from lakekit.columns import (
    CHECKSUM,
    INGESTED_AT,
    INGESTION_DATE,
    INGESTION_ORDER,
    IS_CURRENT,
    RECORD_HASH,
    SOURCE_FILE,
    VALID_FROM,
    VALID_TO,
)
from lakekit.functions.parsing import STANDARD_TIME_FORMAT
from lakekit.functions.times import time_literal
from lakekit.operators.cleanse import standardize_types, with_parsed_time
from lakekit.operators.dedup import latest_per_key
from lakekit.operators.history import state_as_of
from lakekit.operators.scd2 import MergeSpec, with_checksum
from lakekit.retail import (
    CUSTOMER_MERGE_SPEC,
    EVENT_MERGE_SPEC,
    RUN_TIME,
    TRANSACTION_COLUMNS,
    TRANSACTION_MERGE_SPEC,
)
from lakekit.silver.audit import find_invalid_histories
from lakekit.silver.job import DEFAULT_BATCH_SIZE, SilverJob
from lakekit.silver.merge import merge_into
from lakekit.sources.datasets import read_dataset, create_summary_df
from lakekit.sources.warehouse import Warehouse

SIGNUP_FORMATS = (
    STANDARD_TIME_FORMAT,
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
    "dd/MM/yyyy",
)

_EVENT_COLUMNS = ("id", "event_time", "updated_at", "status", "amount", "customer_id")
_VALIDITY_COLUMNS = (VALID_FROM, VALID_TO, IS_CURRENT)


def _job(
    spark: SparkSession,
    data_dir: str,
    source: str,
    spec: MergeSpec,
    target: str | None = None,
) -> SilverJob:
    """Build a job with no batch limit that loads the `source` dataset into `target` or a new table."""
    warehouse = Warehouse.scratch(spark, "silver")
    silver = (
        warehouse.adopt(data_dir, target, RUN_TIME)
        if target
        else warehouse.table("versions")
    )
    return SilverJob(
        warehouse.adopt(data_dir, source, RUN_TIME), silver, spec, batch_size=None
    )


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested bronze record for each event id."""
    events = read_dataset(spark, data_dir, "events_bronze")
    projected_df = events.select(
        *_EVENT_COLUMNS, "note", INGESTED_AT, SOURCE_FILE, RECORD_HASH
    )
    return latest_per_key(projected_df, ["id"])


def standardized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze events with standardized date, money and email columns."""
    events = standardize_types(read_dataset(spark, data_dir, "events_bronze"))
    standardized_columns = (
        "transaction_date",
        "amount",
        "discount_value",
        "customer_email",
    )
    return events.select(
        "id", RECORD_HASH, *standardized_columns, "updated_at", INGESTION_DATE
    )


def parsed_signup_dates(
    spark: SparkSession, data_dir: str, time_formats: Sequence[str] = SIGNUP_FORMATS
) -> DataFrame:
    """Parse each customer record's signup date and report the number of the matching format."""
    customers = read_dataset(spark, data_dir, "customers_bronze")
    raw_dates = customers.selectExpr("customer_id", "signup_date AS signup_text")
    return with_parsed_time(
        raw_dates, "signup_text", time_formats, "signup_date", "format_no"
    )


def event_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checksum of the tracked columns for each event version."""
    events = read_dataset(spark, data_dir, "events_silver")
    return with_checksum(events, EVENT_MERGE_SPEC.tracked).select(
        "id", VALID_FROM, CHECKSUM
    )


def transactions_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of the transactions as of `moment`."""
    transactions = read_dataset(spark, data_dir, "transactions_silver")
    return state_as_of(transactions, moment).select(
        *TRANSACTION_COLUMNS, *_VALIDITY_COLUMNS
    )


def broken_customer_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose SCD2 history has overlaps, gaps, or invalid periods or current flags."""
    return find_invalid_histories(
        read_dataset(spark, data_dir, "customers_silver"), ["customer_id"]
    )


def next_event_batch(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return the next bounded batch of bronze events, with the new watermark stored after it."""
    job = _job(spark, data_dir, "events_bronze", EVENT_MERGE_SPEC, "events_silver")
    job.batch_size = batch_size
    job.resume_from_target()
    batch, cutoff = job.next_batch()
    if cutoff:
        job.mark.store(cutoff)
    new_watermark = time_literal(cutoff).alias("new_mark")
    return batch.select("id", RECORD_HASH, SOURCE_FILE, INGESTED_AT, new_watermark)


def first_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event versions created by an initial load of all bronze rows."""
    job = _job(spark, data_dir, "events_bronze", EVENT_MERGE_SPEC)
    job.run(RUN_TIME)
    cleansed_columns = ("customer_email", "transaction_date")
    return job.versions().select(
        *_EVENT_COLUMNS, *cleansed_columns, INGESTED_AT, *_VALIDITY_COLUMNS
    )


def merged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event versions after merging the bronze rows ingested since the watermark."""
    job = _job(spark, data_dir, "events_bronze", EVENT_MERGE_SPEC, "events_silver")
    job.resume_from_target()
    job.run(RUN_TIME)
    return job.versions().select(
        *_EVENT_COLUMNS, "customer_email", INGESTED_AT, *_VALIDITY_COLUMNS
    )


def merged_events_in_sender_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event versions after a merge by `updated_at` that ignores stale late arrivals."""
    order_by = ("updated_at", *INGESTION_ORDER)
    spec = replace(EVENT_MERGE_SPEC, latest_by=order_by, stale_by="updated_at")
    job = _job(spark, data_dir, "events_bronze", spec, "events_silver")
    job.run(RUN_TIME)
    return job.versions().select(*_EVENT_COLUMNS, INGESTED_AT, *_VALIDITY_COLUMNS)


def rebuilt_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event versions rebuilt from bronze alone, as if the job had run nightly."""
    job = _job(spark, data_dir, "events_bronze", EVENT_MERGE_SPEC)
    job.rebuild(RUN_TIME)
    return job.versions().select(*_EVENT_COLUMNS, INGESTED_AT, *_VALIDITY_COLUMNS)


def customer_product_versions(
    spark: SparkSession, data_dir: str, first_night: datetime = datetime(2025, 6, 8)
) -> DataFrame:
    """Return the status and channel history of each customer-product pair after two loads."""
    spec = MergeSpec(keys=("customer_id", "product_id"), tracked=("status", "channel"))
    job = _job(spark, data_dir, "events_bronze", spec)
    job.run(first_night + timedelta(hours=2), before=first_night)
    job.run(RUN_TIME)
    return job.versions().select(*spec.keys, "id", *spec.tracked, *_VALIDITY_COLUMNS)


def merged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer versions after merging a feed that adds a `newsletter` column."""
    job = _job(
        spark, data_dir, "customers_bronze", CUSTOMER_MERGE_SPEC, "customers_silver"
    )
    merge_into(job.target, standardize_types(job.source.read()), job.spec, RUN_TIME)
    attributes = (*CUSTOMER_MERGE_SPEC.tracked, "updated_at", "newsletter")
    return job.versions().select("customer_id", *attributes, *_VALIDITY_COLUMNS)


def _transaction_job(spark: SparkSession, data_dir: str) -> SilverJob:
    return _job(
        spark,
        data_dir,
        "transactions_bronze",
        TRANSACTION_MERGE_SPEC,
        "transactions_silver",
    )


def merged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction versions after merging new and corrected transactions."""
    job = _transaction_job(spark, data_dir)
    job.run(RUN_TIME)
    return job.versions().select(*TRANSACTION_COLUMNS, *_VALIDITY_COLUMNS)


def transaction_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of metrics that accounts for every source row of the transaction merge."""
    job = _transaction_job(spark, data_dir)
    counts = asdict(merge_into(job.target, job.source.read(), job.spec, RUN_TIME))
    schema = ", ".join(f"{name} bigint" for name in counts)
    return create_summary_df(spark, [counts], schema).drop("stale")


def caught_up_transactions(
    spark: SparkSession, data_dir: str, batches: int = 4
) -> DataFrame:
    """Return the transaction versions after merging the backlog in equal batches a minute apart."""
    job = _transaction_job(spark, data_dir)
    job.batch_size = max(1, ceil(job.source.row_count() / batches))
    run_times = (
        RUN_TIME + timedelta(minutes=batch_number) for batch_number in count(1)
    )
    job.catch_up(lambda: next(run_times))
    return job.versions().select(*TRANSACTION_COLUMNS, *_VALIDITY_COLUMNS)


def reloaded_transactions(
    spark: SparkSession, data_dir: str, first_night: datetime = datetime(2025, 6, 28)
) -> DataFrame:
    """Return the transaction versions after rolling back the second run and reloading its rows."""
    job = _job(spark, data_dir, "transactions_bronze", TRANSACTION_MERGE_SPEC)
    job.run(first_night + timedelta(hours=2), before=first_night)
    # If the first run found no rows, create an empty table version to roll back to.
    restore_point = job.target.create(job.versions().schema, at=first_night)
    job.run(RUN_TIME)
    job.target.restore(restore_point.number, at=RUN_TIME)
    for hours in (1, 2):
        job.run(RUN_TIME + timedelta(hours=hours))
    return job.versions().select(*TRANSACTION_COLUMNS, *_VALIDITY_COLUMNS)
