"""Run dependent stages in order, resuming from where a previous run stopped."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.quality.job import QualityGateError
from lakekit.sources.datasets import create_summary_df
from lakekit.sources.storage import Storage, escape_glob

log = logging.getLogger(__name__)

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"
REUSED = "reused"

OUTCOME_SCHEMA = """
    start_no int, stage string, status string, attempts int, row_count bigint, error string
"""


@dataclass(frozen=True)
class Stage:
    """An idempotent pipeline step, with an optional upstream stage that must succeed first."""

    name: str
    needs: str | None = None
    retries: int = 0


@dataclass(frozen=True)
class Outcome:
    """The result of a stage in one pipeline run."""

    start_no: int
    stage: str
    status: str
    attempts: int = 0
    row_count: int | None = None
    error: str | None = None


class OutcomeTable:
    """An append-only log of stage outcomes, stored by Spark in a plain Parquet directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def rows(self) -> DataFrame:
        if not Storage(self._spark, self._folder).exists(self._folder):
            return create_summary_df(self._spark, [], OUTCOME_SCHEMA)
        return self._spark.read.schema(OUTCOME_SCHEMA).parquet(
            escape_glob(self._folder)
        )

    def append(self, outcome: Outcome) -> None:
        outcome_df = create_summary_df(self._spark, [asdict(outcome)], OUTCOME_SCHEMA)
        outcome_df.write.mode("append").parquet(self._folder)


def run_stages(
    stages: Iterable[Stage],
    run_stage: Callable[[str], int],
    outcome_table: OutcomeTable,
) -> list[Outcome]:
    """Run each stage that has not yet succeeded, provided its upstream stage has succeeded.

    `run_stage` takes a stage name and returns the number of rows processed. Each outcome is
    appended to `outcome_table` immediately, which is the only state a later run needs to resume.
    Scheduling is left to the caller.
    """
    history_df = outcome_table.rows()
    start_no = 1 + (history_df.agg(F.max("start_no")).first()[0] or 0)
    completed = dict(
        history_df.filter(F.col("status") == SUCCEEDED)
        .select("stage", "row_count")
        .collect()
    )
    outcomes = []
    for stage in stages:
        if stage.name in completed:
            outcome = Outcome(
                start_no, stage.name, REUSED, row_count=completed[stage.name]
            )
        elif stage.needs and stage.needs not in completed:
            outcome = Outcome(start_no, stage.name, SKIPPED)
        else:
            outcome = _run_with_retries(stage, run_stage, start_no)
        if outcome.status == SUCCEEDED:
            completed[stage.name] = outcome.row_count
        outcome_table.append(outcome)
        outcomes.append(outcome)
    return outcomes


def _run_with_retries(
    stage: Stage, run_stage: Callable[[str], int], start_no: int
) -> Outcome:
    """Run a stage with up to `stage.retries` retries. Quality gate failures are not retried."""
    for attempt in range(1, stage.retries + 2):
        make_outcome = partial(Outcome, start_no, stage.name, attempts=attempt)
        try:
            return make_outcome(SUCCEEDED, row_count=run_stage(stage.name))
        except QualityGateError as error:
            return make_outcome(
                FAILED, row_count=error.result.total_rows, error=str(error)
            )
        except Exception as error:
            log.exception("attempt %d of %s crashed", attempt, stage.name)
            last_failure = make_outcome(FAILED, error=repr(error))
    return last_failure
