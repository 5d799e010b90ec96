"""Incrementally maintain the executive KPI summary from a stream of silver transactions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakekit.functions.times import utc_now
from lakekit.gold import kpis
from lakekit.gold.job import with_refresh_timestamp
from lakekit.gold.revenue import DAY
from lakekit.operators.history import current_rows
from lakekit.operators.joins import KeySet
from lakekit.session import cached
from lakekit.sources.datasets import create_empty_df
from lakekit.sources.table import VersionedTable
from lakekit.sources.versions import Batch
from lakekit.streaming.batches import DEFAULT_TRIGGER_INTERVAL, start_foreach_batch

# Running totals used to derive the KPIs, stored in the same row so that both update atomically.
TOTALS = "_totals"

_CUSTOMER_KEY = "customer_id"


def maintain_kpis(
    transactions: DataFrame,
    target: VersionedTable,
    checkpoint: str,
    snapshot_date: date,
    trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Overwrite `target` with the one-row KPI summary for `snapshot_date` after every batch.

    Totals per day and customer are stored in a companion table. Each batch adds its totals to the
    running totals, and looks up only its own customers to find those new to the lookback window.
    Starting with a different snapshot date first recomputes the summary over that date's window.
    """
    sales_df = current_rows(transactions).filter(F.col(DAY).isNotNull())
    activity = target.companion("activity")
    empty_df = _aggregate_by_day_and_customer(
        create_empty_df(target.spark, sales_df.schema)
    )
    activity.create(empty_df.schema, sort_by=[DAY, _CUSTOMER_KEY])

    def filter_to_window(daily_df: DataFrame) -> DataFrame:
        return kpis.filter_to_lookback_window(daily_df, snapshot_date, snapshot_date)

    def get_lineage() -> dict[str, str]:
        return {
            "snapshot_date": str(snapshot_date),
            "activity": str(activity.version().number),
        }

    def write_summary(totals_df: DataFrame, batch: Batch | None = None) -> None:
        summary_df = totals_df.agg(*kpis.rollup_sales_totals()).select(
            F.lit(snapshot_date.isoformat()).alias("snapshot_date"),
            *kpis.figures(),
            F.struct("*").alias(TOTALS),
        )
        target.overwrite(
            with_refresh_timestamp(summary_df, utc_now()),
            batch=batch,
            properties=get_lineage(),
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        existing_df = filter_to_window(activity.read())
        with cached(_aggregate_by_day_and_customer(batch_df)) as daily_df:
            activity.append(daily_df, batch=batch)
            seen_df = KeySet.of(filter_to_window(daily_df), [_CUSTOMER_KEY]).matching(
                existing_df
            )
            increment_df = _add_new_customer_counts(filter_to_window(daily_df), seen_df)
            write_summary(
                increment_df.unionByName(target.read().select(f"{TOTALS}.*")), batch
            )

    # This also recovers a batch committed to the activity table just before a crash.
    if target.latest() is None or target.version().properties != get_lineage():
        write_summary(
            _add_new_customer_counts(filter_to_window(activity.read()), empty_df)
        )
    return start_foreach_batch(
        sales_df, write_batch, activity, checkpoint, trigger_interval
    )


def _aggregate_by_day_and_customer(sales_df: DataFrame) -> DataFrame:
    return sales_df.groupBy(DAY, _CUSTOMER_KEY).agg(*kpis.sales_totals())


def _add_new_customer_counts(daily_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the daily totals plus a `customers` = 1 row for each customer not in `seen_df`."""
    ids_df = daily_df.select(_CUSTOMER_KEY).dropna().distinct()
    new_df = ids_df.join(seen_df, _CUSTOMER_KEY, "left_anti").select(
        F.lit(1).alias("customers")
    )
    return daily_df.drop(DAY, _CUSTOMER_KEY).unionByName(
        new_df, allowMissingColumns=True
    )
