"""Incrementally maintain daily revenue from a stream where later records correct earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakekit.gold.refresh import get_latest_corrections, refresh_daily_revenue
from lakekit.gold.revenue import DAY, OUTLET_DIMENSIONS, daily_revenue
from lakekit.operators.joins import KeySet
from lakekit.session import cached
from lakekit.sources.table import VersionedTable
from lakekit.sources.updates import replace_keys
from lakekit.sources.versions import Batch
from lakekit.streaming.batches import DEFAULT_TRIGGER_INTERVAL, start_foreach_batch


def _aggregate_outlet_revenue(sales: DataFrame) -> DataFrame:
    revenue_df = daily_revenue(sales, OUTLET_DIMENSIONS)
    return revenue_df.withColumn("refund_amount", F.coalesce("refund_amount", F.lit(0)))


def maintain_daily_revenue(
    bronze: DataFrame,
    target: VersionedTable,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain revenue by day, region and channel in `target` from each transaction's latest row.

    The latest rows are stored in a companion table. Each batch recomputes the old and new dates of
    its transactions, which retracts superseded rows and keeps distinct customer counts exact. The
    target is written first, so a replay after a crash can still find the old dates. The target is
    partitioned by date and the companion table by ID range, so other partitions are not rewritten.
    """
    latest_table = target.companion("latest")
    latest_table.create(bronze.schema, sort_by=["transaction_id"])
    target.create(
        _aggregate_outlet_revenue(latest_table.read()).schema, partition_by=[DAY]
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        existing_df = latest_table.read()
        ids = KeySet.of(batch_df, ["transaction_id"])
        # Cache the matched rows because the refresh looks up the same IDs again.
        with (
            cached(ids.matching(existing_df)) as matched_df,
            cached(
                get_latest_corrections(matched_df.unionByName(batch_df))
            ) as upserts_df,
        ):
            refresh_daily_revenue(
                target,
                existing_df,
                upserts_df,
                _aggregate_outlet_revenue,
                ids=ids,
                batch=batch,
            )
            replace_keys(latest_table, ids, upserts_df, batch=batch)

    return start_foreach_batch(
        bronze, write_batch, latest_table, checkpoint, trigger_interval
    )
