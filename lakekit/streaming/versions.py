"""Incrementally maintain an SCD Type 2 table from a bronze stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakekit.columns import INGESTED_AT, VALID_FROM
from lakekit.operators.cleanse import has_key
from lakekit.operators.dedup import latest_per_key
from lakekit.operators.history import build_versions_from_observations
from lakekit.operators.joins import KeySet
from lakekit.operators.scd2 import MergeSpec
from lakekit.sources.table import VersionedTable
from lakekit.sources.updates import replace_keys
from lakekit.sources.versions import Batch
from lakekit.streaming.batches import DEFAULT_TRIGGER_INTERVAL, start_foreach_batch


def maintain_versions(
    bronze: DataFrame,
    target: VersionedTable,
    checkpoint: str,
    spec: MergeSpec,
    trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Merge every batch into `target` as SCD2 versions valid from each row's ingestion time.

    The result is independent of arrival order. A late row can split a version, causing a row that
    was previously a no-op to start a new one. All rows are therefore stored as observations in a
    companion table, and each batch rebuilds the history of only the keys it contains. Both tables
    are range-partitioned by key, so ranges far from the batch's keys are neither read nor written.
    """
    keyed_df = bronze.filter(has_key(bronze, spec.keys)).withColumn(
        VALID_FROM, F.col(INGESTED_AT)
    )
    observations = target.companion("sightings")
    observations.create(keyed_df.schema, sort_by=spec.keys)
    history_df = build_versions_from_observations(
        observations.read(), spec, split=False
    )
    target.create(history_df.schema, sort_by=spec.keys)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        observations.append(batch_df, batch=batch)
        keys = KeySet.of(batch_df, spec.keys)
        matched_df = keys.matching(observations.read())
        deduped_df = latest_per_key(
            matched_df, [*spec.keys, VALID_FROM], spec.latest_by
        )
        replace_keys(
            target,
            keys,
            build_versions_from_observations(deduped_df, spec),
            batch=batch,
        )

    return start_foreach_batch(
        keyed_df, write_batch, target, checkpoint, trigger_interval
    )
