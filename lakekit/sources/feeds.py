"""Streaming file sources. Each file is ingested once, including from nested and older directories.

A feed's `stream` method opens the source, and `unpack` converts each micro-batch into rows that
include at least the feed's `columns`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakekit.columns import ARRIVED_AT, SOURCE_FILE, SOURCE_LINE, SOURCE_SYSTEM
from lakekit.functions.times import to_utc_ntz
from lakekit.operators.joins import broadcast_if_small
from lakekit.session import checkpoint_dataframe
from lakekit.sources.datasets import create_empty_df
from lakekit.sources.storage import Storage, escape_glob

MAX_FILES_PER_BATCH = 10_000

# By default, Spark silently skips files that are more than a week older than the newest file.
_ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Column holding the raw text of an input line.
LINE = "_line"

# Columns that identify a record's origin. Each feed populates those available to it.
PROVENANCE_COLUMNS = (SOURCE_FILE, SOURCE_LINE, SOURCE_SYSTEM, ARRIVED_AT)

_FILE_COLUMNS = f"{SOURCE_FILE} string, {ARRIVED_AT} timestamp_ntz"
_LINE_COLUMNS = f"{_FILE_COLUMNS}, {SOURCE_LINE} bigint, {LINE} string"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_files: int = MAX_FILES_PER_BATCH,
    max_bytes: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream the files at or below `path`, oldest first, using the given reader `options`.

    If `max_bytes` is set, it limits the size of each micro-batch, though at least one file is
    always read. Otherwise, each micro-batch reads at most `max_files` files.
    """
    if Storage(spark, path).is_file(path):
        # Spark only streams directories and globs, so express a single file as a glob.
        path = f"{escape_glob(path[:-1])}[{escape_glob(path[-1])}]"
    reader = spark.readStream.format(file_format).schema(schema)
    rate_limit = (
        {"maxBytesPerTrigger": max_bytes}
        if max_bytes
        else {"maxFilesPerTrigger": max_files}
    )
    return reader.options(**rate_limit, **_ALL_FILES_OPTIONS, **options).load(path)


def read_parquet_stream(
    spark: SparkSession, path: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files with `read_file_stream`, inferring the schema from existing files."""
    schema = spark.read.option("recursiveFileLookup", True).parquet(path).schema
    return read_file_stream(spark, path, schema, "parquet", max_files)


def _file_provenance() -> dict[str, Column]:
    return {
        SOURCE_FILE: F.col("_metadata.file_path"),
        ARRIVED_AT: to_utc_ntz(F.col("_metadata.file_modification_time")),
    }


@dataclass(frozen=True)
class LineFiles:
    """A feed of text files with one record per line, such as JSON Lines or CSV.

    Lines are split on LF only. A trailing CR is stripped; any other CR is preserved.
    """

    path: str
    max_files: int = MAX_FILES_PER_BATCH
    max_bytes: int | None = None

    columns: ClassVar[str] = _LINE_COLUMNS

    def stream(self, spark: SparkSession) -> DataFrame:
        rate_limits = self.max_files, self.max_bytes
        lines_df = read_file_stream(
            spark, self.path, f"{LINE} string", "text", *rate_limits, lineSep="\n"
        )
        line = F.col(LINE)
        split_start = F.col("_metadata.file_block_start")
        stripped_line = F.when(
            line.endswith("\r"), F.left(line, F.length(line) - 1)
        ).otherwise(line)
        return lines_df.withColumns(
            {**_file_provenance(), "_split": split_start, LINE: stripped_line}
        )

    def unpack(self, batch_df: DataFrame) -> DataFrame:
        """Add 1-based line numbers within each file, without shuffling the lines.

        Spark reads a large file in splits and preserves the order within each. A line's number
        is its position in its split plus the line count of all preceding splits.
        """
        lines_df = batch_df.withColumn("_serial", F.monotonically_increasing_id())
        running_count = F.sum("_lines").over(
            Window.partitionBy(SOURCE_FILE).orderBy("_split")
        )
        offsets_df = checkpoint_dataframe(
            lines_df.groupBy(SOURCE_FILE, "_split")
            .agg(F.count(F.lit(1)).alias("_lines"), F.max("_serial").alias("_last"))
            .select(
                SOURCE_FILE, "_split", (running_count - F.col("_last")).alias("_offset")
            )
        )
        return (
            lines_df.join(broadcast_if_small(offsets_df), [SOURCE_FILE, "_split"])
            .withColumn(SOURCE_LINE, F.col("_serial") + F.col("_offset"))
            .drop("_split", "_serial", "_offset")
        )


@dataclass(frozen=True)
class LineArchive:
    """A feed of Parquet files holding raw lines and their provenance from a landing service.

    The columns are raw_payload, source_file, line_no, source_system and ingestion_date.
    """

    path: str
    max_files: int = MAX_FILES_PER_BATCH

    columns: ClassVar[str] = f"{_LINE_COLUMNS}, {SOURCE_SYSTEM} string"

    def stream(self, spark: SparkSession) -> DataFrame:
        return read_parquet_stream(spark, self.path, self.max_files)

    @staticmethod
    def unpack(batch_df: DataFrame) -> DataFrame:
        """Map the archive columns to the line format that `LineFiles` produces."""
        return batch_df.select(
            F.col("raw_payload").alias(LINE),
            F.col("source_file").alias(SOURCE_FILE),
            F.col("line_no").cast("bigint").alias(SOURCE_LINE),
            F.col("source_system").alias(SOURCE_SYSTEM),
            F.col("ingestion_date").cast("timestamp_ntz").alias(ARRIVED_AT),
        )


@dataclass(frozen=True)
class RecordFiles:
    """A feed of files that Spark reads as typed rows: Parquet, ORC or XML.

    Only the file paths are streamed. Each micro-batch infers its schema from its own files, so
    new columns are picked up without restarting the stream.
    """

    path: str
    file_format: str
    options: Mapping[str, str] = field(default_factory=dict)
    max_files: int = MAX_FILES_PER_BATCH

    columns: ClassVar[str] = _FILE_COLUMNS

    def stream(self, spark: SparkSession) -> DataFrame:
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return read_file_stream(
            spark, self.path, schema, "binaryFile", self.max_files
        ).select("path")

    def unpack(self, batch_df: DataFrame) -> DataFrame:
        """Read the files listed in the micro-batch, collecting at most `max_files` paths."""
        paths = [escape_glob(row.path) for row in batch_df.collect()]
        if not paths:
            return create_empty_df(
                batch_df.sparkSession, StructType.fromDDL(self.columns)
            )
        reader = batch_df.sparkSession.read.format(self.file_format)
        records_df = reader.options(**{"mergeSchema": "true", **self.options}).load(
            paths
        )
        return records_df.withColumns(_file_provenance())


Feed = LineFiles | LineArchive | RecordFiles
