"""Run a list of expectations on a table in as few passes as possible."""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakekit.quality.expectations import (
    Check,
    Expectation,
    Verdict,
    get_expectation_kwargs,
    build_check,
)
from lakekit.quality.targets import duplicate_key_stats
from lakekit.session import run_concurrently


class CheckResult(NamedTuple):
    """The outcome of one expectation."""

    expectation: Expectation
    success: bool
    observed: float | None
    failing_rows: int | None = None
    failing_share: float | None = None

    def as_json(self) -> dict[str, Any]:
        is_finite = self.observed is not None and math.isfinite(self.observed)
        return {
            "name": self.expectation["expectation"],
            "arguments": get_expectation_kwargs(self.expectation),
            "success": self.success,
            "result": {
                "observed": self.observed if is_finite else None,
                "failing_rows": self.failing_rows,
                "failing_share": self.failing_share,
            },
        }


@dataclass(frozen=True)
class SuiteResult:
    """The outcome of a single suite run on a table."""

    table_name: str
    run_timestamp: datetime
    total_rows: int
    checks: tuple[CheckResult, ...]

    @property
    def failures(self) -> list[CheckResult]:
        return [check for check in self.checks if not check.success]

    @property
    def passed(self) -> bool:
        return not self.failures

    def failing_rows(self, df: DataFrame) -> DataFrame:
        """Return the failing rows of the validated `df` with all columns, once per check they fail.

        `_check_no` is the check's 1-based position in the suite; `_failing_rows` and
        `_failing_share` are its metrics. Only checks with failing rows are re-evaluated.
        """

        def add_check_columns(
            failing_df: DataFrame, check_no: int, count: int, ratio: float
        ) -> DataFrame:
            metrics = {
                "_failing_rows": F.lit(count).cast("bigint"),
                "_failing_share": F.lit(ratio),
            }
            return failing_df.withColumns({"_check_no": F.lit(check_no), **metrics})

        failing_dfs = [
            add_check_columns(
                build_check(expectation).failing(df), check_no, count, ratio
            )
            for check_no, (expectation, _, _, count, ratio) in enumerate(
                self.checks, start=1
            )
            if count
        ]
        return reduce(
            DataFrame.union, failing_dfs, add_check_columns(df.limit(0), 0, 0, 0.0)
        )

    def report_row(self) -> dict[str, Any]:
        """Return this result as a row for the monitoring table."""
        passed_count = len(self.checks) - len(self.failures)
        return {
            "table_name": self.table_name,
            "run_timestamp": self.run_timestamp,
            "total_rows": self.total_rows,
            "checks_passed": passed_count,
            "checks_failed": len(self.failures),
            "pass_rate": passed_count / max(len(self.checks), 1),
            "details": json.dumps(
                [check.as_json() for check in self.checks], default=str
            ),
        }


@dataclass(frozen=True)
class Measurement:
    """A table's row count and per-check metrics (None for checks with a missing column)."""

    total_rows: int
    figures: tuple[dict[str, Any] | None, ...]

    def __add__(self, other: "Measurement") -> "Measurement":
        """Sum the metrics of two batches. Only valid for an additive suite."""
        metrics = tuple(
            (
                None
                if None in (left, right)
                else {name: left[name] + right[name] for name in left}
            )
            for left, right in zip(self.figures, other.figures)
        )
        return Measurement(self.total_rows + other.total_rows, metrics)


class Suite:
    """A list of expectations. Unknown ones are rejected at construction, before any check runs."""

    def __init__(self, expectations: Iterable[Expectation]):
        self.expectations = tuple(expectations)
        self._checks = [build_check(expectation) for expectation in self.expectations]

    @property
    def additive(self) -> bool:
        """Whether all metrics are row counts and can be computed incrementally per batch."""
        return not any(check.by_key or check.aggregates for check in self._checks)

    def measure(self, df: DataFrame) -> Measurement:
        """Compute all metrics in one scan, plus one aggregation per key that must be unique."""
        return self._measure(df, lambda aggregates: df.agg(*aggregates).first())

    def measure_in_passing(
        self, df: DataFrame, write: Callable[[DataFrame], object]
    ) -> Measurement:
        """Like `measure`, but collect metrics with an Observation during `write` to save a scan."""

        def write_and_observe(aggregates: list[Column]) -> list:
            observation = Observation()
            write(
                df.observe(
                    observation,
                    *(agg.alias(str(i)) for i, agg in enumerate(aggregates))
                )
            )
            metrics = observation.get
            return [metrics[str(i)] for i in range(len(aggregates))]

        return self._measure(df, write_and_observe)

    def _measure(
        self, df: DataFrame, compute: Callable[[list[Column]], Sequence]
    ) -> Measurement:
        columns = set(df.columns)
        runnable = {
            i: c for i, c in enumerate(self._checks) if columns.issuperset(c.columns)
        }
        aggregates = {
            (check_index, name): aggregate
            for check_index, check in runnable.items()
            for name, aggregate in _build_aggregates(check).items()
        }
        total_rows, *values = compute([F.count(F.lit(1)), *aggregates.values()])
        keys = list({check.columns for check in runnable.values() if check.by_key})
        duplicate_stats = run_concurrently(
            df.sparkSession, lambda key: duplicate_key_stats(df, key).first(), keys
        )
        stats_by_key = dict(zip(keys, duplicate_stats))

        metrics = {
            i: stats_by_key[c.columns].asDict() if c.by_key else {}
            for i, c in runnable.items()
        }
        for (check_index, name), value in zip(aggregates, values):
            metrics[check_index][name] = value
        return Measurement(
            total_rows, tuple(map(metrics.get, range(len(self._checks))))
        )

    def judge(
        self, measurement: Measurement, table_name: str, at: datetime
    ) -> SuiteResult:
        """Evaluate every check against its metrics, without stopping at the first failure."""
        results = tuple(
            CheckResult(expectation, *_evaluate_check(check, metrics))
            for expectation, check, metrics in zip(
                self.expectations, self._checks, measurement.figures
            )
        )
        return SuiteResult(table_name, at, measurement.total_rows, results)

    def run(self, df: DataFrame, table_name: str, at: datetime) -> SuiteResult:
        """Compute the metrics for `df` and evaluate every check."""
        return self.judge(self.measure(df), table_name, at)


def _build_aggregates(check: Check) -> dict:
    return {
        name: F.count_if(predicate) for name, predicate in check.counts.items()
    } | dict(check.aggregates)


def _evaluate_check(check: Check, metrics: dict[str, Any] | None) -> Verdict:
    if metrics is not None:
        return check.judge(metrics)
    is_schema_only = not (check.counts or check.aggregates or check.by_key)
    return Verdict(False, 0.0 if is_schema_only else None)
