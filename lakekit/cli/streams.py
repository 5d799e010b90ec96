"""Commands that incrementally update a table from a Parquet file stream."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql.streaming import StreamingQuery

from lakekit.cli.command import (
    MODEL_VERSION_ARG,
    RULES_ARG,
    TRIGGER_ARGS,
    SCD2_COLUMN_ARGS,
    argument,
    command,
    get_trigger_interval,
)
from lakekit.columns import RECORD_HASH
from lakekit.fraud.tracking import ModelStore
from lakekit.operators.rules import Rule
from lakekit.operators.scd2 import MergeSpec
from lakekit.sources.feeds import read_parquet_stream
from lakekit.sources.warehouse import Warehouse
from lakekit.streaming.kpis import maintain_kpis
from lakekit.streaming.monitor import monitor_quality
from lakekit.streaming.redeliveries import drop_redeliveries
from lakekit.streaming.revenue import maintain_daily_revenue
from lakekit.streaming.scoring import score_stream
from lakekit.streaming.versions import maintain_versions

_STREAM_ARGS = (
    argument(
        "path", help="the folder in which the files arrive; one must be there already"
    ),
    argument("target"),
    *TRIGGER_ARGS,
)


def _run_streaming_job(
    job: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    options: Namespace,
    **kwargs: Any
) -> None:
    job(
        read_parquet_stream(warehouse.spark, options.path),
        warehouse.table(options.target),
        warehouse.checkpoint(options.target),
        trigger_interval=get_trigger_interval(options),
        **kwargs,
    ).awaitTermination()


@command("stream-merge", *_STREAM_ARGS, *SCD2_COLUMN_ARGS)
def _merge(warehouse: Warehouse, options: Namespace) -> None:
    """Maintain an SCD Type 2 table from bronze rows that may arrive out of order."""
    _run_streaming_job(
        maintain_versions,
        warehouse,
        options,
        spec=MergeSpec(options.keys, options.tracked),
    )


@command(
    "stream-dedup",
    *_STREAM_ARGS,
    argument("--identity", nargs="+", default=[RECORD_HASH]),
)
def _dedup(warehouse: Warehouse, options: Namespace) -> None:
    """Deduplicate bronze records, keeping the first occurrence of each."""
    _run_streaming_job(drop_redeliveries, warehouse, options, identity=options.identity)


@command("stream-revenue", *_STREAM_ARGS)
def _revenue(warehouse: Warehouse, options: Namespace) -> None:
    """Maintain daily revenue from bronze transactions, applying corrections to earlier records."""
    _run_streaming_job(maintain_daily_revenue, warehouse, options)


@command(
    "stream-kpis",
    *_STREAM_ARGS,
    argument("--snapshot-date", type=date.fromisoformat, required=True),
)
def _kpis(warehouse: Warehouse, options: Namespace) -> None:
    """Maintain the 30-day executive summary from silver transactions."""
    _run_streaming_job(
        maintain_kpis, warehouse, options, snapshot_date=options.snapshot_date
    )


@command(
    "stream-monitor",
    *_STREAM_ARGS,
    RULES_ARG,
    argument("--time-column", default="event_time"),
)
def _monitor(warehouse: Warehouse, options: Namespace) -> None:
    """Compute hourly counts of bronze rows that violate a rule or arrive late."""
    rules = [Rule(*rule) for rule in options.rule]
    _run_streaming_job(
        monitor_quality, warehouse, options, rules=rules, event_time=options.time_column
    )


@command("stream-score", *_STREAM_ARGS, MODEL_VERSION_ARG)
def _score(warehouse: Warehouse, options: Namespace) -> None:
    """Score a stream of feature rows with a saved model."""
    model = ModelStore(warehouse).load(options.model_version)
    _run_streaming_job(score_stream, warehouse, options, model=model)


COMMANDS = (_merge, _dedup, _revenue, _kpis, _monitor, _score)
