"""The silver job: read new bronze rows, cleanse them and merge them into an SCD2 table."""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.columns import INGESTED_AT, INGESTION_DATE, VALID_FROM
from lakekit.functions.times import time_literal, utc_now
from lakekit.operators.cleanse import has_key, standardize_types
from lakekit.operators.dedup import latest_per_key
from lakekit.operators.history import build_versions_from_observations
from lakekit.operators.scd2 import MergeSpec
from lakekit.silver.backlog import (
    HighWaterMark,
    iter_batch_cutoffs,
    get_max_ingestion_time,
    read_incremental_rows,
)
from lakekit.silver.merge import (
    VERSION_PARTITIONS,
    MergeCounts,
    checksum_property,
    merge_into,
)
from lakekit.sources.table import VersionedTable

log = logging.getLogger(__name__)

DEFAULT_BATCH_SIZE = 100_000

# The nightly run processes each day's rows at 02:00 the following day.
NIGHTLY_DELAY = timedelta(days=1, hours=2)


class SilverJob:
    """Incrementally loads the bronze table `source` into `target`.

    The table is committed before the watermark. After a crash between the two, the next run
    replays the same batch, which is idempotent. A `batch_size` of None loads the whole backlog.
    """

    def __init__(
        self,
        source: VersionedTable,
        target: VersionedTable,
        spec: MergeSpec,
        batch_size: int | None = DEFAULT_BATCH_SIZE,
        cleanse: Callable[[DataFrame], DataFrame] = standardize_types,
    ):
        self.source = source
        self.target = target
        self.spec = spec
        self.batch_size = batch_size
        self.cleanse = cleanse
        self.mark = HighWaterMark(target)

    def resume_from_target(self) -> None:
        """Initialize an externally loaded target's watermark from its latest ingestion time."""
        if self.mark.read() is None and (
            max_ingested_at := get_max_ingestion_time(self.target.read())
        ):
            self.mark.store(max_ingested_at)

    def next_batch(
        self, before: datetime | None = None
    ) -> tuple[DataFrame, datetime | None]:
        """Return the next unprocessed batch and its new watermark (None if the batch is empty).

        Rows ingested at or after `before` are left for a later run.
        """
        watermark = self.mark.read()
        backlog = read_incremental_rows(self.source, watermark)
        if before:
            backlog = backlog.filter(F.col(INGESTED_AT) < time_literal(before))
        cutoff = next(iter_batch_cutoffs(backlog, self.batch_size), None)
        return (
            read_incremental_rows(self.source, watermark, cutoff)
            if cutoff
            else backlog.limit(0)
        ), cutoff

    def run(
        self, run_time: datetime | None = None, before: datetime | None = None
    ) -> MergeCounts | None:
        """Merge one batch. If there are no new rows, write nothing and return None."""
        batch, cutoff = self.next_batch(before)
        return self._merge(batch, cutoff, run_time or utc_now()) if cutoff else None

    def catch_up(self, clock: Callable[[], datetime] = utc_now) -> list[MergeCounts]:
        """Merge the whole backlog in batches, calling `clock` for each batch's run time."""
        merge_counts = []
        for cutoff in iter_batch_cutoffs(
            read_incremental_rows(self.source, self.mark.read()), self.batch_size
        ):
            batch = read_incremental_rows(self.source, self.mark.read(), cutoff)
            merge_counts.append(self._merge(batch, cutoff, clock()))
        return merge_counts

    def rebuild(
        self, run_time: datetime | None = None, delay: timedelta = NIGHTLY_DELAY
    ) -> None:
        """Overwrite the target with the history that one run per ingestion date would produce.

        Each date's run is assumed to happen `delay` after the start of that date. All dates are
        processed in one pass, and the watermark is set so that incremental runs can resume.
        """
        bronze = self.source.read()
        self.target.overwrite(
            self._nightly_history(bronze, delay),
            partition_by=VERSION_PARTITIONS,
            sort_by=self.spec.keys,
            at=run_time,
            properties=checksum_property(self.spec),
        )
        if max_ingested_at := get_max_ingestion_time(bronze):
            self.mark.store(max_ingested_at)

    def versions(self) -> DataFrame:
        """Read the target, or return an empty DataFrame with its schema if not yet created."""
        if self.target.latest():
            return self.target.read()
        return self._nightly_history(self.source.read().limit(0), NIGHTLY_DELAY)

    def _merge(
        self, batch: DataFrame, cutoff: datetime, run_time: datetime
    ) -> MergeCounts:
        counts = merge_into(self.target, self.cleanse(batch), self.spec, run_time)
        self.mark.store(cutoff)
        log.info("%s has taken rows up to %s: %s", self.target.name, cutoff, counts)
        return counts

    def _nightly_history(self, bronze: DataFrame, delay: timedelta) -> DataFrame:
        cleansed_df = self.cleanse(bronze)
        valid_df = cleansed_df.filter(has_key(cleansed_df, self.spec.keys))
        daily_df = latest_per_key(
            valid_df, [*self.spec.keys, INGESTION_DATE], self.spec.latest_by
        )
        run_time = F.col(INGESTION_DATE).cast("timestamp_ntz") + F.lit(delay)
        observations = daily_df.withColumn(VALID_FROM, run_time)
        return build_versions_from_observations(observations, self.spec, split=False)
