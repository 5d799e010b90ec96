"""Data quality job: validate a table and persist the report before enforcing the quality gate."""

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row

from lakekit.functions.times import utc_now
from lakekit.quality.expectations import SILVER_SUITE, Expectation
from lakekit.quality.suite import Measurement, Suite, SuiteResult
from lakekit.quality.targets import DEFAULT_MAX_LAG_MINUTES, freshness
from lakekit.sources.datasets import create_summary_df
from lakekit.sources.table import VersionedTable
from lakekit.sources.versions import Content

log = logging.getLogger(__name__)

REPORTS_TABLE = "monitoring.data_quality_runs"
REPORT_SCHEMA = """
    table_name string, run_timestamp timestamp_ntz, total_rows bigint, checks_passed bigint,
    checks_failed bigint, pass_rate double, details string
"""


class QualityGateError(Exception):
    """Raised when a table fails a check, after the report has been persisted."""

    def __init__(self, result: SuiteResult):
        failure_details = "; ".join(str(check.as_json()) for check in result.failures)
        super().__init__(
            f"{result.table_name} failed its quality gate: {failure_details}"
        )
        self.result = result


class QualityJob:
    """Runs checks and appends one row per run to the monitoring table `reports`."""

    def __init__(self, reports: VersionedTable):
        self.reports = reports

    def validate(
        self,
        rows: DataFrame,
        table_name: str,
        suite: Iterable[Expectation] = SILVER_SUITE,
        at: datetime | None = None,
        fail_on_error: bool = False,
    ) -> SuiteResult:
        """Run all checks and persist the report, then raise on failure if `fail_on_error` is set."""
        result = Suite(suite).run(rows, table_name, at or utc_now())
        self.record(result)
        if fail_on_error and not result.passed:
            raise QualityGateError(result)
        return result

    def record(self, result: SuiteResult) -> None:
        """Append a suite result to the monitoring table and log any failed checks."""
        report_df = create_summary_df(
            self.reports.spark, [result.report_row()], REPORT_SCHEMA
        )
        self.reports.append(report_df, at=result.run_timestamp)
        for check in result.failures:
            log.info("%s failed %s", result.table_name, check.as_json())

    def inspect(
        self,
        rows: DataFrame,
        table_name: str,
        time_column: str,
        suite: Iterable[Expectation] = SILVER_SUITE,
        max_lag_minutes: int = DEFAULT_MAX_LAG_MINUTES,
        at: datetime | None = None,
        fail_on_error: bool = False,
    ) -> tuple[SuiteResult, Row]:
        """Run `validate`, then check freshness. Stale data is logged but does not fail the gate."""
        at = at or utc_now()
        result = self.validate(rows, table_name, suite, at, fail_on_error)
        freshness_row = freshness(rows, time_column, max_lag_minutes, at).first()
        if not freshness_row.is_fresh:
            log.warning(
                "%s is stale: its newest %s is %s",
                table_name,
                time_column,
                freshness_row.newest,
            )
        return result, freshness_row


class GatedLoader:
    """Appends batches to a table, rolling back any batch after which the table fails validation."""

    def __init__(
        self,
        table: VersionedTable,
        suite: Iterable[Expectation],
        job: QualityJob,
        partition_by: Sequence[str] = (),
    ):
        self.table = table
        self._suite = Suite(suite)
        self._job = job
        self._partition_by = partition_by
        self._accepted: tuple[Content, Measurement] | None = None

    def load(self, rows: DataFrame, at: datetime | None = None) -> SuiteResult:
        """Append `rows` as a new version, validate the full table, and roll back on failure."""
        at = at or utc_now()
        previous_version = self.table.create(
            rows.schema, partition_by=self._partition_by, at=at
        )
        measurement = self._append_and_measure(rows, previous_version.content, at)
        result = self._suite.judge(measurement, self.table.name, at)
        self._job.record(result)
        if result.passed:
            self._accepted = (self.table.version().content, measurement)
        else:
            self.table.restore(previous_version.number, at=at)
        return result

    def _append_and_measure(
        self, rows: DataFrame, previous_content: Content, at: datetime
    ) -> Measurement:
        """Append `rows` and return full-table metrics, computed incrementally when possible."""
        append = partial(self.table.append, at=at)
        cached_content, cached_measurement = self._accepted or (None, None)
        same_columns = set(rows.columns) == set(previous_content.schema.names)
        if self._suite.additive and cached_content == previous_content and same_columns:
            return cached_measurement + self._suite.measure_in_passing(rows, append)
        return self._suite.measure(append(rows).content.read(self.table.spark))
