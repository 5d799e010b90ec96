"""Monitor hourly data quality metrics for incoming records."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakekit.columns import INGESTED_AT
from lakekit.functions.times import start_of_hour
from lakekit.operators.rules import Rule, failed_rules
from lakekit.sources.table import VersionedTable
from lakekit.sources.versions import Batch
from lakekit.streaming.batches import DEFAULT_TRIGGER_INTERVAL, start_foreach_batch

DEFAULT_MAX_LAG = timedelta(minutes=30)


def compute_hourly_quality(
    bronze: DataFrame,
    rules: Sequence[Rule],
    event_time: str,
    max_lag: timedelta = DEFAULT_MAX_LAG,
) -> DataFrame:
    """Count total, valid and late rows, and violations of each rule, per ingestion hour."""
    is_late = F.col(INGESTED_AT) - F.col(event_time) > F.lit(max_lag)
    return bronze.groupBy(start_of_hour(F.col(INGESTED_AT)).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("row_count"),
        *(F.count_if(rule.broken()).alias(f"bad_{rule.name}") for rule in rules),
        F.count_if(F.size(failed_rules(rules)) == 0).alias("valid_rows"),
        F.count_if(is_late).alias("late_rows"),
    )


def monitor_quality(
    bronze: DataFrame,
    target: VersionedTable,
    checkpoint: str,
    rules: Sequence[Rule],
    event_time: str = "event_time",
    max_lag: timedelta = DEFAULT_MAX_LAG,
    trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain the `compute_hourly_quality` metrics of a bronze stream in `target`.

    There is no watermark, so late rows are still counted; state grows by one small row per hour.
    """
    hourly_df = compute_hourly_quality(bronze, rules, event_time, max_lag)
    target.create(hourly_df.schema)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        target.overwrite(batch_df.repartition(1), batch=batch)

    return start_foreach_batch(
        hourly_df, write_batch, target, checkpoint, trigger_interval, "complete"
    )
