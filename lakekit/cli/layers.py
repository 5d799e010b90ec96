"""Commands that load and validate the bronze, silver and gold layers."""

import json
from argparse import Namespace
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from lakekit.bronze.job import ingest
from lakekit.bronze.replay import replay_quarantine
from lakekit.cli.command import (
    RULES_ARG,
    SILVER_TABLE_ARGS,
    TRIGGER_ARGS,
    SCD2_COLUMN_ARGS,
    argument,
    command,
    moment,
    pair,
    print_record,
    print_report,
    get_trigger_interval,
)
from lakekit.columns import INGESTED_AT, INGESTION_ORDER
from lakekit.fraud.search import DEFAULT_TRIALS
from lakekit.functions.parsing import STANDARD_TIME_FORMAT
from lakekit.gold.dashboards import publish_gold
from lakekit.gold.job import build_gold, control_totals
from lakekit.operators.cleanse import standardize_types
from lakekit.operators.history import current_rows
from lakekit.operators.scd2 import MergeSpec
from lakekit.plans.nightly import STAGES, NightlyRun
from lakekit.plans.stages import FAILED
from lakekit.quality.expectations import SILVER_SUITE
from lakekit.quality.job import REPORTS_TABLE, QualityJob
from lakekit.quality.targets import DEFAULT_MAX_LAG_MINUTES
from lakekit.silver.job import DEFAULT_BATCH_SIZE, SilverJob
from lakekit.sources.feeds import MAX_FILES_PER_BATCH, LineFiles
from lakekit.sources.warehouse import Warehouse


@command(
    "ingest",
    argument("path", help="the landing folder"),
    argument(
        "source", help="the feed's name, which starts the names of its two tables"
    ),
    argument(
        "--format",
        default="json",
        choices=("json", "csv", "text", "parquet", "orc", "xml"),
    ),
    argument("--schema", help="declared fields, such as 'id string, amount double'"),
    argument("--option", type=pair, action="append", default=[], metavar="NAME=VALUE"),
    argument("--max-files", type=int, default=MAX_FILES_PER_BATCH, help="per batch"),
    argument(
        "--max-bytes", type=int, help="per batch of lines, in place of --max-files"
    ),
    RULES_ARG,
    *TRIGGER_ARGS,
)
def _ingest(warehouse: Warehouse, options: Namespace) -> None:
    """Stream files from the landing directory into bronze and quarantine tables."""
    ingest(
        options.path,
        warehouse,
        options.source,
        file_format=options.format,
        rules=options.rule,
        schema=options.schema,
        trigger_interval=get_trigger_interval(options),
        options=dict(options.option),
        max_files=options.max_files,
        max_bytes=options.max_bytes,
    ).awaitTermination()


@command("replay", argument("source", help="the feed's name"), RULES_ARG)
def _replay(warehouse: Warehouse, options: Namespace) -> None:
    """Move the quarantined records that pass the given rules into bronze."""
    tables = (
        warehouse.table(f"{options.source}_{suffix}")
        for suffix in ("quarantine", "bronze")
    )
    print_record({"released": replay_quarantine(*tables, options.rule)})


@command(
    "merge",
    argument("source"),
    argument("target"),
    *SCD2_COLUMN_ARGS,
    argument(
        "--latest-by",
        nargs="+",
        default=INGESTION_ORDER,
        help="picks one record per key",
    ),
    argument(
        "--stale-by", help="discard records that are older than the stored row in this"
    ),
    argument(
        "--time-formats",
        nargs="+",
        default=[STANDARD_TIME_FORMAT],
        help="tried in order",
    ),
    argument(
        "--role",
        type=pair,
        action="append",
        default=[],
        metavar="COLUMN=ROLE",
        help="cleanse a column as time, money or email, or keep it, whatever its name suggests",
    ),
    argument(
        "--batch-size",
        type=int,
        default=DEFAULT_BATCH_SIZE,
        help="0 takes all rows at once",
    ),
    argument("--rebuild", action="store_true", help="derive the whole history anew"),
)
def _merge(warehouse: Warehouse, options: Namespace) -> None:
    """Cleanse new bronze rows and merge them into an SCD Type 2 table."""
    order_by = (
        (options.stale_by, *options.latest_by)
        if options.stale_by
        else options.latest_by
    )
    spec = MergeSpec(options.keys, options.tracked, order_by, options.stale_by)
    source = warehouse.table(options.source)
    target = warehouse.table(options.target)
    cleanse = partial(
        standardize_types, time_formats=options.time_formats, roles=dict(options.role)
    )
    job = SilverJob(source, target, spec, options.batch_size or None, cleanse)
    if options.rebuild:
        job.rebuild()
        return
    if target.latest() and INGESTED_AT in target.version().content.schema.names:
        job.resume_from_target()
    job.catch_up()


@command(
    "gold",
    *SILVER_TABLE_ARGS,
    argument("--snapshot-date", type=date.fromisoformat, help="default: today"),
    argument(
        "--schema", help="publish them and a quality report in this catalog schema"
    ),
)
def _gold(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the four gold tables and print their control totals."""
    silver_dfs = (
        warehouse.read(name) for name in (options.transactions, options.customers)
    )
    if options.schema:
        publish_gold(*silver_dfs, warehouse, options.schema, options.snapshot_date)
    else:
        build_gold(*silver_dfs, warehouse, options.snapshot_date)
    print_report(control_totals(warehouse))


_CHECK_ARGS = (
    argument("table"),
    argument(
        "--suite",
        type=Path,
        help="a JSON list of expectations; default: the silver suite",
    ),
    argument("--current-only", action="store_true", help="leave out closed versions"),
)


def _load_table_and_suite(
    warehouse: Warehouse, options: Namespace
) -> tuple[DataFrame, list]:
    df = warehouse.read(options.table)
    suite = (
        json.loads(options.suite.read_text()) if options.suite else list(SILVER_SUITE)
    )
    return current_rows(df) if options.current_only else df, suite


@command(
    "check",
    *_CHECK_ARGS,
    argument("--time-column", help="also check the freshness of this column"),
    argument("--max-lag-minutes", type=int, default=DEFAULT_MAX_LAG_MINUTES),
    argument("--at", type=moment, help="the time of the check; default: now"),
    argument("--fail-on-error", action="store_true"),
)
def _check(warehouse: Warehouse, options: Namespace) -> None:
    """Run a data quality suite on a table and save the report."""
    df, suite = _load_table_and_suite(warehouse, options)
    job = QualityJob(warehouse.table(REPORTS_TABLE))
    kwargs = {"suite": suite, "at": options.at, "fail_on_error": options.fail_on_error}
    if options.time_column:
        kwargs["max_lag_minutes"] = options.max_lag_minutes
        result, freshness = job.inspect(
            df, options.table, options.time_column, **kwargs
        )
        print_record({**result.report_row(), **freshness.asDict()})
    else:
        print_record(job.validate(df, options.table, **kwargs).report_row())


@command("failures", *_CHECK_ARGS, argument("target"))
def _failures(warehouse: Warehouse, options: Namespace) -> None:
    """Run a data quality suite on a table and overwrite the target with all failing rows."""
    df, suite = _load_table_and_suite(warehouse, options)
    result = QualityJob(warehouse.table(REPORTS_TABLE)).validate(
        df, options.table, suite
    )
    warehouse.table(options.target).overwrite(result.failing_rows(df))
    print_record(result.report_row())


@command(
    "nightly",
    argument("path", help="the landing folder of the payment events"),
    argument(
        "--run-time",
        type=moment,
        required=True,
        help="names the night; repeat it to repair",
    ),
    argument(
        "--stage", choices=[stage.name for stage in STAGES], help="run only this stage"
    ),
    argument("--trials", type=int, default=DEFAULT_TRIALS),
)
def _nightly(warehouse: Warehouse, options: Namespace) -> int:
    """Run the nightly pipeline, skipping stages that already succeeded for this run time."""
    pipeline = NightlyRun(
        LineFiles(options.path), warehouse, options.run_time, options.trials
    )
    if options.stage:
        print_record(
            {"stage": options.stage, "row_count": pipeline.run_stage(options.stage)}
        )
        return 0
    outcomes = pipeline.start()
    print_report(pipeline.outcomes())
    return int(any(outcome.status == FAILED for outcome in outcomes))


COMMANDS = (_ingest, _replay, _merge, _gold, _check, _failures, _nightly)
