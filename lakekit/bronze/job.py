"""Bronze job: stream incoming files into bronze and quarantine tables exactly once."""

import logging
from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakekit import columns
from lakekit.bronze import decoders
from lakekit.bronze.lineage import with_ingestion_metadata
from lakekit.bronze.schema import READABLE, SchemaStore
from lakekit.columns import FAILED_RULES, RECORD_HASH, RESCUED, named
from lakekit.functions.json_values import JSON_SETTINGS
from lakekit.functions.times import MICROSECOND, utc_now
from lakekit.operators.rules import ValidationSplit, failed_rules, split_by_failed_rules
from lakekit.session import (
    CONCURRENT_WRITER_SETTINGS,
    cached,
    default_settings,
    get_listing_config,
)
from lakekit.sources.datasets import create_empty_df
from lakekit.sources.feeds import (
    LINE,
    MAX_FILES_PER_BATCH,
    PROVENANCE_COLUMNS,
    Feed,
    LineFiles,
    RecordFiles,
)
from lakekit.sources.versions import Batch
from lakekit.sources.warehouse import Warehouse
from lakekit.streaming.batches import DEFAULT_TRIGGER_INTERVAL, start_foreach_batch

log = logging.getLogger(__name__)

# Reported as the only failed rule when a record is malformed or violates a declared type.
SCHEMA_RULE = "schema"

BATCH_SETTINGS = {
    **JSON_SETTINGS,
    **CONCURRENT_WRITER_SETTINGS,
    # An invalid cast in a rule must fail that rule, not the whole stream.
    "spark.sql.ansi.enabled": "false",
    # Lines compress well and are expensive to decode, so small shuffle partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


class BronzeJob:
    """Ingests a feed into the tables `<source_name>_bronze` and `<source_name>_quarantine`.

    A single stream writes both tables, so files are read once and each record lands in exactly one
    table. New fields are merged into the stored schema before their batch is written.

    If a rule references a field that has been neither declared nor seen, the job fails before
    writing, since a misspelt name would otherwise quarantine the whole feed.
    """

    def __init__(
        self,
        feed: Feed,
        decoder: decoders.Decoder,
        target: Warehouse,
        source_name: str,
        rules: Iterable[tuple[str, str]] = (),
        clock: Callable[[], datetime] = utc_now,
    ):
        self.feed = feed
        self.decoder = decoder
        self.source_name = source_name
        self.rules = list(rules)
        self.clock = clock
        self.bronze = target.table(f"{source_name}_bronze")
        self.quarantine = target.table(f"{source_name}_quarantine")
        self.checkpoint = target.checkpoint(f"{source_name}_bronze")
        self.schemas = SchemaStore(self.bronze)

    def start(
        self, trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Create both tables if needed and start the stream, resuming from its checkpoint."""
        spark = self.bronze.spark
        schema = self.schemas.grow(self.decoder.declared)
        if self.bronze.latest() is None:
            self._create_tables(schema)
        stream = self.feed.stream(spark)
        return start_foreach_batch(
            stream, self._ingest, self.bronze, self.checkpoint, trigger_interval
        )

    def drain(self) -> None:
        """Ingest all currently available files, blocking until done."""
        with default_settings(self.bronze.spark, get_listing_config(self.bronze.spark)):
            self.start(trigger_interval=None).awaitTermination()

    def _create_tables(self, schema: StructType) -> None:
        metadata_ddl = (
            f"{RESCUED} string, {self.feed.columns}, {FAILED_RULES} array<string>"
        )
        empty_df = create_empty_df(
            self.bronze.spark, StructType([*schema, *StructType.fromDDL(metadata_ddl)])
        )
        now = self.clock()
        valid_df, rejected_df = self._split(empty_df, schema, now)
        for table, df in ((self.quarantine, rejected_df), (self.bronze, valid_df)):
            table.create(df.schema, partition_by=[columns.INGESTION_DATE], at=now)

    def _ingest(self, batch_df: DataFrame, batch: Batch) -> None:
        # Batch timestamps strictly increase, so a high-water mark cannot skip a batch.
        latest = self.bronze.version()
        now = (
            max(self.clock(), latest.committed_at + MICROSECOND)
            if latest.batches
            else self.clock()
        )
        known_schema = self.schemas.load()
        with default_settings(
            batch_df.sparkSession, BATCH_SETTINGS
        ), ExitStack() as stack:
            parsed_df = self.decoder.parse(self.feed.unpack(batch_df), known_schema)
            # Cache line-based input so it is parsed only once; typed files are cheaper to reread.
            if LINE in parsed_df.columns:
                stack.enter_context(cached(parsed_df))
            schema = self.schemas.grow(self.decoder.discover(parsed_df, known_schema))
            validated_df = self._judged(self.decoder.records(parsed_df, schema), schema)
            valid_df, rejected_df = self._split(validated_df, schema, now)
            quarantined_count = self.quarantine.append(
                rejected_df, at=now, batch=batch
            ).rows_added
            accepted_count = self.bronze.append(
                valid_df, at=now, batch=batch
            ).rows_added
        log.info(
            "%s: %d accepted, %d quarantined",
            self.source_name,
            accepted_count,
            quarantined_count,
        )

    def _judged(self, records_df: DataFrame, schema: StructType) -> DataFrame:
        """Validate records and select their output columns, raw line and failed rules."""
        failures = F.when(F.col(READABLE), failed_rules(self.rules)).otherwise(
            F.lit([SCHEMA_RULE])
        )
        source_columns = [
            name for name in (*PROVENANCE_COLUMNS, LINE) if name in records_df.columns
        ]
        fields = map(named, schema.names)
        # A generator blocks predicate pushdown, so Spark does not repeat the decoding in filters.
        failed_rules_col = F.explode_outer(F.array(failures)).alias(FAILED_RULES)
        return records_df.select(*fields, RESCUED, *source_columns, failed_rules_col)

    def _split(
        self, validated_df: DataFrame, schema: StructType, now: datetime
    ) -> ValidationSplit:
        """Add ingestion metadata and split the records into bronze and quarantine rows."""
        enriched_df = with_ingestion_metadata(
            validated_df, [*schema.names, RESCUED], self.source_name, now
        )
        valid_df, rejected_df = split_by_failed_rules(enriched_df, now)
        if LINE in validated_df.columns:
            # Malformed lines have no fields to distinguish them, so hash the raw text instead.
            line_hash = F.when(
                F.array_contains(FAILED_RULES, SCHEMA_RULE), F.sha2(LINE, 256)
            )
            rejected_df = rejected_df.withColumn(
                RECORD_HASH, F.coalesce(line_hash, RECORD_HASH)
            )
        # Rebalance so that each task does not write its few rejected rows as a small file.
        rejected_df = rejected_df.withColumnRenamed(LINE, columns.RAW_PAYLOAD).hint(
            "rebalance"
        )
        return ValidationSplit(valid_df.drop(LINE), rejected_df)


def ingest(
    source_path: str,
    target: Warehouse,
    source_name: str,
    file_format: str = "json",
    rules: Iterable[tuple[str, str]] = (),
    schema: StructType | str | None = None,
    trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    options: Mapping[str, str] | None = None,
    max_files: int = MAX_FILES_PER_BATCH,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Start the bronze job on a directory of json, csv, text, parquet, orc or xml files.

    `rules` are (name, SQL condition) pairs. `schema` declares field types: all columns in order for
    CSV, or any subset for other formats. `options` are passed to the parquet, orc or xml reader.
    If `trigger_interval` is None, the query stops after ingesting the available files. Line-based
    batches are cached on the executors while being written; for large files, set `max_bytes` to
    limit those batches by size instead of by `max_files`.
    """
    line_decoders = {
        "json": decoders.JsonDecoder,
        "csv": decoders.CsvDecoder if schema else decoders.HeaderCsvDecoder,
        "text": decoders.TextDecoder,
    }
    if file_format not in line_decoders:
        feed = RecordFiles(source_path, file_format, options or {}, max_files)
    elif options:
        raise ValueError(
            f"{file_format} files are read line by line, and take no reader options"
        )
    else:
        feed = LineFiles(source_path, max_files, max_bytes)
    decoder = line_decoders.get(file_format, decoders.RowDecoder)(schema)
    return BronzeJob(feed, decoder, target, source_name, rules).start(trigger_interval)
