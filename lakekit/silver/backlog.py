"""Track and incrementally read the bronze rows that the silver layer has not yet processed."""

from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.columns import INGESTED_AT, INGESTION_DATE
from lakekit.functions.times import EPOCH, MICROSECOND, epoch_micros, time_literal
from lakekit.operators.ranking import nth_smallest
from lakekit.session import checkpoint_dataframe
from lakekit.sources.table import VersionedTable

# An externally created table may be partitioned by local date rather than UTC date.
_TIMEZONE_MARGIN = timedelta(days=1)


class HighWaterMark:
    """The ingestion time up to which a table's source rows have been processed.

    The watermark is stored rather than derived from the table, because unchanged rows are never
    written to it and would be reprocessed on every run. Each watermark is stored with the table
    version, so restoring the table also rolls back its watermark.
    """

    def __init__(self, table: VersionedTable):
        self._table = table
        self._marks = table.records("marks", "version bigint, mark timestamp_ntz")

    def read(self) -> datetime | None:
        return self._of_version(self._newest_version())

    def store(self, watermark: datetime) -> None:
        self._marks.append({"version": self._newest_version(), "mark": watermark})

    def _newest_version(self) -> int:
        latest = self._table.latest()
        return latest.number if latest else -1

    def _of_version(self, version_number: int) -> datetime | None:
        """Return the watermark as of a version, following any restore since it was last stored."""
        entries = self._marks
        count = bisect_right(
            range(len(entries)),
            version_number,
            key=lambda i: entries.read(i)["version"],
        )
        if not count:
            return None
        last_entry = entries.read(count - 1)
        for version in map(
            self._table.version, range(version_number, last_entry["version"], -1)
        ):
            if version.operation == "restore":
                return self._of_version(int(version.details["restored_version"]))
        return last_entry["mark"]


def read_incremental_rows(
    bronze: VersionedTable, watermark: datetime | None, cutoff: datetime | None = None
) -> DataFrame:
    """Read the rows ingested after `watermark` and up to `cutoff`, using partition pruning."""
    content = bronze.version().content
    df = filter_by_ingestion_time(content.read(bronze.spark), watermark, cutoff)
    if INGESTION_DATE in content.partition_by and watermark:
        df = df.filter(F.col(INGESTION_DATE) >= watermark.date() - _TIMEZONE_MARGIN)
    if INGESTION_DATE in content.partition_by and cutoff:
        df = df.filter(F.col(INGESTION_DATE) <= cutoff.date() + _TIMEZONE_MARGIN)
    return df


def filter_by_ingestion_time(
    df: DataFrame, watermark: datetime | None, cutoff: datetime | None = None
) -> DataFrame:
    """Keep rows ingested strictly after `watermark` and at or before `cutoff` (None: unbounded)."""
    if watermark:
        df = df.filter(F.col(INGESTED_AT) > time_literal(watermark))
    if cutoff:
        df = df.filter(F.col(INGESTED_AT) <= time_literal(cutoff))
    return df


def get_max_ingestion_time(df: DataFrame) -> datetime | None:
    """Return the latest ingestion time, or None if there is none."""
    return df.agg(F.max(INGESTED_AT).cast("timestamp_ntz")).first()[0]


def iter_batch_cutoffs(
    backlog: DataFrame, batch_size: int | None
) -> Iterator[datetime]:
    """Yield each batch's cutoff time in ascending order. A `batch_size` of None gives one batch.

    A batch ends at the ingestion time of its `batch_size`-th row and includes all ties, so the next
    watermark skips no rows. The backlog is scanned once, regardless of the number of batches.
    """
    if batch_size is None:
        if max_ingested_at := get_max_ingestion_time(backlog):
            yield max_ingested_at
        return
    if batch_size < 1:
        raise ValueError("the batch size must be at least 1")
    counts_by_time = checkpoint_dataframe(backlog.groupBy(INGESTED_AT).count())
    remaining = counts_by_time
    ingested_micros = epoch_micros(F.col(INGESTED_AT))
    while cutoff_micros := nth_smallest(
        remaining, ingested_micros, lambda _: batch_size, copies=F.col("count")
    ):
        cutoff = EPOCH + cutoff_micros[None] * MICROSECOND
        yield cutoff
        remaining = filter_by_ingestion_time(counts_by_time, cutoff)
