"""Run the cross-layer pipelines on the retail datasets in a data directory.

The input datasets are never modified. Tables are written to a scratch warehouse and read back.
"""

from pyspark.sql import DataFrame, SparkSession

from lakekit.columns import GOLD_UPDATED_AT
from lakekit.fraud.search import DEFAULT_TRIALS
from lakekit.plans.landing import EventFlow, reconcile
from lakekit.retail import RUN_TIME
from lakekit.sources.datasets import dataset_path, read_dataset
from lakekit.sources.feeds import LineArchive
from lakekit.sources.warehouse import Warehouse


def event_feed(data_dir: str) -> LineArchive:
    """Return the feed of landed event lines in `data_dir`."""
    return LineArchive(dataset_path(data_dir, "landing_events"))


def _run_flow_to_silver(spark: SparkSession, data_dir: str) -> EventFlow:
    flow = EventFlow(
        event_feed(data_dir), Warehouse.scratch(spark, "landing"), RUN_TIME
    )
    flow.to_bronze()
    flow.to_silver()
    return flow


def landed_event_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue by status from raw JSON lines via bronze, silver and gold."""
    flow = _run_flow_to_silver(spark, data_dir)
    flow.to_gold()
    return flow.revenue.read().drop(GOLD_UPDATED_AT)


def landed_line_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, quarantined, superseded and loaded lines per source system and day."""
    lines_df = LineArchive.unpack(read_dataset(spark, data_dir, "landing_events"))
    return reconcile(lines_df, _run_flow_to_silver(spark, data_dir))
