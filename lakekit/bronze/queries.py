"""Queries that run the bronze jobs on the retail datasets in a data directory.

Input datasets are never modified. Tables are written to a scratch warehouse and read back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.bronze.decoders import HeaderCsvDecoder, JsonDecoder, RowDecoder
from lakekit.bronze.job import BronzeJob
from lakekit.bronze.lineage import find_duplicate_deliveries, with_ingestion_metadata
from lakekit.bronze.replay import replay_quarantine
from lakekit.bronze.schema import SchemaStore, describe_json_fields, infer_json_columns
from lakekit.columns import (
    FAILED_RULES,
    QUARANTINE_REASON,
    RAW_PAYLOAD,
    RECORD_HASH,
    RELEASED_AT,
    SOURCE_FILE,
    SOURCE_NAME,
    named,
)
from lakekit.functions.json_values import JSON_SETTINGS
from lakekit.operators.rules import split_by_rules
from lakekit.retail import EVENT_FIELDS, EVENT_RULES, RUN_TIME, TRANSACTION_COLUMNS
from lakekit.session import checkpoint_dataframe, default_settings, rebalance_if_needed
from lakekit.sources.datasets import dataset_path, read_dataset
from lakekit.sources.feeds import LineArchive, RecordFiles
from lakekit.sources.warehouse import Warehouse


def _run_events_ingestion(spark: SparkSession, data_dir: str) -> BronzeJob:
    feed = LineArchive(dataset_path(data_dir, "landing_events"))
    warehouse = Warehouse.scratch(spark, "bronze")
    job = BronzeJob(feed, JsonDecoder(EVENT_FIELDS), warehouse, "events", EVENT_RULES)
    job.drain()
    return job


def quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event lines rejected during ingestion, with their raw payload and failed rules."""
    rejected_df = _run_events_ingestion(spark, data_dir).quarantine.read()
    return rejected_df.select(SOURCE_FILE, RAW_PAYLOAD, FAILED_RULES, QUARANTINE_REASON)


def replayed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's outcome after replaying the quarantine twice without the amount rule."""
    job = _run_events_ingestion(spark, data_dir)
    relaxed_rules = [rule for rule in EVENT_RULES if rule.name != "amount"]
    for _ in range(2):
        replay_quarantine(job.quarantine, job.bronze, relaxed_rules)
    bronze_df = job.bronze.read()
    is_released = (
        F.col(RELEASED_AT).isNotNull()
        if RELEASED_AT in bronze_df.columns
        else F.lit(False)
    )
    outcome = F.when(is_released, "released").otherwise("ingested").alias("outcome")
    accepted_df = bronze_df.select(outcome, SOURCE_FILE, "id", "event_time", "amount")
    rejected_df = job.quarantine.read().select(
        F.lit("quarantined").alias("outcome"), SOURCE_FILE
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def inferred_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event field with its inferred type, and persist the schema for later runs."""
    lines_df = LineArchive.unpack(read_dataset(spark, data_dir, "landing_events"))
    with default_settings(spark, JSON_SETTINGS):
        fields_df = checkpoint_dataframe(
            describe_json_fields(rebalance_if_needed(lines_df))
        )
    bronze = Warehouse.scratch(spark, "bronze").table("events_bronze")
    SchemaStore(bronze).grow(infer_json_columns(fields_df))
    return fields_df.select("field_name", "data_type", "value_count", "first_seen")


def inferred_customer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV feed without a schema; return each column's name, type and non-null count."""
    feed = LineArchive(dataset_path(data_dir, "landing_customers"))
    job = BronzeJob(
        feed, HeaderCsvDecoder(), Warehouse.scratch(spark, "bronze"), "customers"
    )
    job.drain()
    column_stats = [
        F.struct(
            F.lit(f.name), F.lit(f.dataType.simpleString()), F.count(named(f.name))
        )
        for f in job.schemas.load()
    ]
    stats_ddl = (
        "array<struct<column_name: string, data_type: string, value_count: bigint>>"
    )
    stats_df = job.bronze.read().agg(
        F.array(*column_stats).cast(stats_ddl).alias("columns")
    )
    return stats_df.select(F.inline("columns"))


def ingested_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a typed Parquet feed without rules and return all rows from bronze unchanged."""
    feed = RecordFiles(dataset_path(data_dir, "events"), "parquet")
    job = BronzeJob(feed, RowDecoder(), Warehouse.scratch(spark, "bronze"), "activity")
    job.drain()
    return job.bronze.read().select(*job.schemas.load().names, SOURCE_NAME)


def transaction_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record hash assigned to each transaction on ingestion."""
    transactions_df = read_dataset(spark, data_dir, "transactions_silver")
    enriched_df = with_ingestion_metadata(
        transactions_df, TRANSACTION_COLUMNS, "transactions", RUN_TIME
    )
    return enriched_df.select("transaction_id", RECORD_HASH)


def invalid_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that were loaded into bronze without validation and would fail the rules."""
    events_df = read_dataset(spark, data_dir, "events_bronze")
    rejected_df = split_by_rules(events_df, EVENT_RULES, RUN_TIME).rejected
    return rejected_df.select(
        "id", "event_time", "amount", SOURCE_FILE, RECORD_HASH, FAILED_RULES
    )


def redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze events delivered more than once, with their first source file."""
    return find_duplicate_deliveries(read_dataset(spark, data_dir, "events_bronze"))
