"""Incrementally refresh the daily revenue table by recomputing only the affected dates."""

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.functions.times import utc_now
from lakekit.gold.job import with_refresh_timestamp
from lakekit.gold.revenue import DAY, daily_revenue
from lakekit.operators.dedup import latest_per_key
from lakekit.operators.joins import KeySet
from lakekit.session import SKEW_JOIN_SETTINGS, default_settings
from lakekit.sources.table import VersionedTable
from lakekit.sources.updates import replace_where
from lakekit.sources.versions import Batch

_ID = "transaction_id"


def get_latest_corrections(bronze: DataFrame) -> DataFrame:
    """Return the most recently ingested record for each non-null transaction ID."""
    return latest_per_key(bronze.filter(F.col(_ID).isNotNull()), [_ID])


def refresh_daily_revenue(
    table: VersionedTable,
    sales: DataFrame,
    corrections: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame] = daily_revenue,
    *,
    ids: KeySet | None = None,
    refreshed_at: datetime | None = None,
    batch: Batch | None = None,
) -> int:
    """Refresh a table built from `aggregate(sales)` and return the number of recomputed dates.

    `corrections` has one row per transaction ID and is upserted into `sales` before aggregation.
    It is read several times, so cache it, and pass `ids` if its key set is already computed.

    A correction affects both the old and the new transaction date. Groups with no remaining sales
    are deleted. If the table is partitioned by date, all other partitions are left untouched.
    """
    refreshed_at = refreshed_at or utc_now()
    ids = ids or KeySet.of(corrections, [_ID])
    affected_dates = corrections.select(DAY).union(ids.matching(sales).select(DAY))
    with default_settings(table.spark, SKEW_JOIN_SETTINGS):
        epoch_days = [
            day
            for (day,) in affected_dates.select(F.unix_date(DAY)).distinct().collect()
        ]
        date_filter = _build_date_filter(epoch_days)
        unchanged_sales = ids.others(sales.filter(date_filter))
        corrected_sales = unchanged_sales.unionByName(
            corrections, allowMissingColumns=True
        )
        summary = with_refresh_timestamp(aggregate(corrected_sales), refreshed_at)
        replace_where(table, date_filter, summary, at=refreshed_at, batch=batch)
    return len(epoch_days)


def _build_date_filter(epoch_days: Collection[int | None]) -> Column:
    """Build a predicate matching `epoch_days`. Literals enable partition and row group pruning."""
    date_literals = ", ".join(
        f"date_from_unix_date({day})" for day in epoch_days if day is not None
    )
    predicate = F.expr(f"{DAY} IN ({date_literals})") if date_literals else F.lit(False)
    return predicate | F.col(DAY).isNull() if None in epoch_days else predicate
