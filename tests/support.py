"""Shared test helpers."""

import io
import json
import math
import random
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakekit.sources.datasets import create_summary_df
from lakekit.sources.table import VersionedTable
from lakekit.sources.versions import list_files

_SQL_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "MAP(VARCHAR, VARCHAR)": "map<string,string>",
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    names = StructType.fromDDL(schema).names
    return create_summary_df(
        spark, (dict(zip(names, row, strict=True)) for row in rows), schema
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: Iterable,
    ddl: str = "string",
) -> dict:
    """Apply a column function to each input and return a mapping of inputs to results."""
    df = create_df(spark, f"input {ddl}", ((value,) for value in inputs))
    return dict(df.select("input", function(F.col("input"))).collect())


def make_labelled_features(spark: SparkSession, row_count: int) -> DataFrame:
    """Build a synthetic feature table where `risk` predicts fraud and `noise` is uninformative."""
    rng = random.Random(row_count)
    risks = [rng.random() for _ in range(row_count)]
    rows = [
        (
            key,
            risk if key % 50 else None,
            rng.random(),
            int(rng.gauss(risk, 0.1) > 0.75),
        )
        for key, risk in enumerate(risks)
    ]
    features_df = create_df(
        spark, "transaction_id bigint, risk double, noise double, is_fraud int", rows
    )
    scd_exprs = "TIMESTAMP_NTZ '2025-01-01' AS _valid_from", "true AS _is_current"
    return features_df.selectExpr("*", *scd_exprs)


@contextmanager
def spark_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(group_id))


class Crash(Exception):
    """A simulated job failure."""


def crash(*_args: object, **_kwargs: object) -> None:
    """Raise `Crash`. Patch a method with this to inject a failure at that point in a job."""
    raise Crash


def _sort_key(value: object) -> str:
    if isinstance(value, float):
        return f"{value + 0.0:.6e}"
    return repr(sorted(value.items()) if isinstance(value, dict) else value)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows as tuples, by non-float values first so rounding errors do not affect the order."""

    def row_sort_key(row: tuple) -> tuple:
        non_float_keys = [
            "" if isinstance(value, float) else _sort_key(value) for value in row
        ]
        return non_float_keys, [
            _sort_key(value) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=row_sort_key)


def _same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sort_rows(actual.collect())
    expected_rows = sort_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(map(_same, row, expected_row)), (
            row,
            expected_row,
        )
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per dataset in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the SQL statement's result on `data_dir`."""
    expected = connect_duckdb(data_dir).sql(statement)
    types = [_SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types]
    assert actual.dtypes == list(zip(expected.columns, types)), (actual.dtypes, types)
    assert_rows_equal(actual, expected.fetchall())


def pairwise_auc(labelled_scores: Iterable[tuple[int, float]]) -> float | None:
    """Compute ROC AUC from (label, score) tuples by comparing every positive-negative pair."""
    labelled_scores = list(labelled_scores)
    positives = [score for label, score in labelled_scores if label == 1]
    negatives = [score for label, score in labelled_scores if label == 0]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        u_statistic / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the untruncated physical plan as text."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_data_file_paths(table: VersionedTable, version: int | None = None) -> set[str]:
    """Return the data file paths of a table version, defaulting to the latest."""
    files_df = list_files(table.spark, table.version(version).content.folders)
    return {file.path for file in files_df.collect()}


def write_landing_file(landing_dir: Path, name: str, *lines: str | dict) -> None:
    """Write lines to a text file, serializing dicts as JSON and creating parent directories."""
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized_lines = (
        line if isinstance(line, str) else json.dumps(line) for line in lines
    )
    path.write_text("".join(f"{text}\n" for text in serialized_lines), encoding="utf-8")


def is_within_rank_tolerance(
    value: object, sorted_values: Sequence, quantile: float
) -> bool:
    """Return whether `value` occurs within n / 1000 + 1 ranks of the quantile of the n values."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = quantile * len(sorted_values)
    tolerance = len(sorted_values) / 1000 + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def parametrize_queries(statements: Mapping[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test over each `query` and its reference SQL `statement`."""
    names = [query.__name__ for query in statements]
    return pytest.mark.parametrize(
        "query, statement", list(statements.items()), ids=names
    )
