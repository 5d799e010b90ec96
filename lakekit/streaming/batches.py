"""Write streaming micro-batches to versioned tables."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakekit.sources.records import RecordTable
from lakekit.sources.table import VersionedTable
from lakekit.sources.versions import Batch

DEFAULT_TRIGGER_INTERVAL = "5 minutes"

# Use RocksDB for per-record or per-customer state, which outgrows the executor heap.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Batch], object],
    last_target: VersionedTable,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` for each micro-batch, checkpointing to `checkpoint`.

    Spark replays the last batch after a crash. `write_batch` must pass its `Batch` to every table
    it updates, so each can skip batches it has already committed, and must write `last_target`
    last. If `trigger_interval` is None, the query processes the available data and then stops.
    """
    spark = stream_df.sparkSession
    # Batch IDs restart with a new checkpoint, so the stream ID is stored in the checkpoint.
    stream_id_table = RecordTable(spark, f"{checkpoint}/identity", "stream string")
    if stream_id_table.last() is None:
        stream_id_table.append({"stream": uuid.uuid4().hex})
    stream_id = stream_id_table.read(0)["stream"]

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(stream_id, batch_id)
        if not last_target.holds(batch):
            write_batch(batch_df, batch)
        elif output_mode != "append":
            # Spark commits a batch's state only when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint).start()


def append_stream(
    stream_df: DataFrame,
    target: VersionedTable,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each row of a stream to `target` exactly once, creating the table up front."""
    target.create(stream_df.schema, partition_by=partition_by)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        target.append(batch_df, batch=batch)

    return start_foreach_batch(
        stream_df, write_batch, target, checkpoint, trigger_interval
    )


def deduplicate_stream_keys(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """In update mode, emit each key only in the micro-batch where it first appears, however late.

    `dropDuplicates` would shuffle all duplicates of a hot key to one task, whereas an aggregation
    combines them map-side. In a stream, `current_timestamp` is the batch timestamp, even on replay.
    """
    keys_df = stream_df.select(*keys, F.current_timestamp().alias("_batch_time"))
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        keys_df.groupBy(*keys)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .select(*keys)
    )
