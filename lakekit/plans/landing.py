"""Process the payment event feed through bronze, silver and gold, and reconcile its line counts."""

from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.bronze.decoders import JsonDecoder, is_blank_line
from lakekit.bronze.job import BronzeJob
from lakekit.columns import ARRIVED_AT, SOURCE_FILE, SOURCE_LINE, SOURCE_SYSTEM
from lakekit.gold.job import publish
from lakekit.gold.revenue import event_revenue
from lakekit.operators.history import current_rows
from lakekit.retail import EVENT_FIELDS, EVENT_RULES, EVENT_MERGE_SPEC
from lakekit.silver.job import SilverJob
from lakekit.sources.feeds import LINE, Feed
from lakekit.sources.warehouse import Warehouse

# Files in the same run share an ingestion time, so arrival order determines an id's latest record.
ARRIVAL_ORDER = (ARRIVED_AT, SOURCE_FILE, SOURCE_LINE)


class EventFlow:
    """The event feed's pipeline. Its jobs exchange data only through stored warehouse tables."""

    def __init__(self, feed: Feed, warehouse: Warehouse, run_time: datetime):
        self.run_time = run_time
        self.ingestion = BronzeJob(
            feed,
            JsonDecoder(EVENT_FIELDS),
            warehouse,
            "events",
            EVENT_RULES,
            lambda: run_time,
        )
        spec = replace(EVENT_MERGE_SPEC, latest_by=ARRIVAL_ORDER)
        self.merging = SilverJob(
            self.ingestion.bronze,
            warehouse.table("events_silver"),
            spec,
            batch_size=None,
        )
        self.revenue = warehouse.table("event_revenue")

    def to_bronze(self) -> int:
        """Ingest all landed data and return the bronze table's row count."""
        self.ingestion.drain()
        return self.ingestion.bronze.row_count()

    def to_silver(self) -> int:
        """Merge the new bronze rows and return the silver table's row count."""
        self.merging.run(self.run_time)
        return self.merging.target.row_count()

    def to_gold(self) -> int:
        """Overwrite the table of daily revenue by status and return its row count."""
        events_df = current_rows(self.merging.versions())
        return publish(event_revenue(events_df), self.revenue, self.run_time)


def reconcile(lines_df: DataFrame, flow: EventFlow) -> DataFrame:
    """Count a line archive's landed lines by outcome, per source system and arrival date.

    Each count comes from the layer that stores the rows. If blank, quarantined, superseded and
    loaded do not add up to landed, a layer has dropped or duplicated records.
    """

    def select_flags(df: DataFrame, **flags: Column) -> DataFrame:
        source_system = F.col(SOURCE_SYSTEM).alias("source_system")
        arrival_date = F.col(ARRIVED_AT).cast("date").alias("arrival_date")
        return df.select(
            source_system,
            arrival_date,
            *(flag.alias(name) for name, flag in flags.items()),
        )

    always_true = F.lit(True)
    layer_dfs = [
        select_flags(lines_df, landed=always_true, blank=is_blank_line(F.col(LINE))),
        select_flags(flow.ingestion.quarantine.read(), quarantined=always_true),
        select_flags(flow.ingestion.bronze.read(), valid=always_true),
        select_flags(current_rows(flow.merging.versions()), loaded=always_true),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), layer_dfs)
        .groupBy("source_system", "arrival_date")
        .agg(
            *(
                F.count_if(name).alias(name)
                for name in ("landed", "blank", "quarantined")
            ),
            (F.count_if("valid") - F.count_if("loaded")).alias("superseded"),
            F.count_if("loaded").alias("loaded"),
        )
    )
