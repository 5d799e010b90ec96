"""Deduplicate redelivered records so that each is written exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakekit.columns import INGESTED_AT, RECORD_HASH, SOURCE_FILE
from lakekit.session import default_settings
from lakekit.sources.table import VersionedTable
from lakekit.sources.versions import Batch
from lakekit.streaming.batches import (
    DEFAULT_TRIGGER_INTERVAL,
    LARGE_STATE_CONFIG,
    deduplicate_stream_keys,
    start_foreach_batch,
)


def drop_redeliveries(
    bronze: DataFrame,
    target: VersionedTable,
    checkpoint: str,
    identity: Sequence[str] = (RECORD_HASH,),
    trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append the first delivery of each record in a bronze stream to `target`.

    Rows are deduplicated on the `identity` columns with null-safe equality. There is no watermark,
    so duplicates are dropped however late they arrive. The state store holds only the keys, and the
    cost of a batch is independent of the target's size.
    """
    target.create(bronze.schema)
    new_keys_df = deduplicate_stream_keys(bronze, identity).withColumn(
        "_is_new", F.lit(True)
    )
    records_df = bronze.select(*identity, F.struct("*").alias("_record"))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        record = F.col("_record")
        sort_key = F.when(
            record.isNotNull(), F.struct(record[INGESTED_AT], record[SOURCE_FILE])
        )
        earliest_df = batch_df.groupBy(*identity).agg(
            F.min_by(record, sort_key).alias("_record"),
            F.bool_or("_is_new").alias("_is_new"),
        )
        target.append(earliest_df.filter("_is_new").select("_record.*"), batch=batch)

    combined_df = records_df.unionByName(new_keys_df, allowMissingColumns=True)
    with default_settings(bronze.sparkSession, LARGE_STATE_CONFIG):
        return start_foreach_batch(
            combined_df, write_batch, target, checkpoint, trigger_interval, "update"
        )
