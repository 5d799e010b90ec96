"""Tests for data quality checks, reports, quality gates and profiling."""

import json
import math
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lakekit.quality import queries, sql, targets
from lakekit.quality.expectations import expect
from lakekit.quality.job import REPORTS_TABLE, GatedLoader, QualityGateError, QualityJob
from lakekit.quality.profile import profile_numeric, wide_profile
from lakekit.quality.registry import (
    SchemaMismatchError,
    compare_schema,
    validate_schema,
)
from lakekit.quality.suite import Suite
from lakekit.sources.datasets import read_dataset
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    connect_duckdb,
    parametrize_queries,
    create_df,
    is_within_rank_tolerance,
)

NOON = at("2025-06-01 12:00")


@parametrize_queries(
    {
        queries.event_checks: sql.EVENT_CHECKS,
        queries.transaction_checks: sql.TRANSACTION_CHECKS,
        queries.failing_events: sql.FAILING_EVENTS,
        queries.gated_daily_loads: sql.GATED_DAILY_LOADS,
        queries.layer_freshness: sql.LAYER_FRESHNESS,
        queries.key_completeness: sql.KEY_COMPLETENESS,
        queries.duplicate_business_keys: sql.DUPLICATE_BUSINESS_KEYS,
        queries.unconvertible_text: sql.UNCONVERTIBLE_TEXT,
        queries.malformed_emails_and_ids: sql.MALFORMED_EMAILS_AND_IDS,
        queries.layout_differences: sql.SCHEMA_DIFFERENCES,
    }
)
def test_queries_match_reference_sql(spark, any_dir, query, statement):
    assert_matches_sql(query(spark, any_dir), statement, any_dir)


@pytest.fixture
def job(warehouse):
    return QualityJob(warehouse.table(REPORTS_TABLE))


def test_expectations_report_success_and_observed_value(spark):
    values = [("a", 1, 0.0), ("a", 2, math.nan), ("12", 3, None), (None, 6, 9.0)]
    base_df = create_df(spark, "id string, n int, x double", values)
    df = base_df.withColumn("nothing", F.lit(None).cast("int"))
    cases = [
        ("column_to_exist", {"column": "id"}, True, 1),
        ("column_to_exist", {"column": "ID"}, False, 0),
        ("column_values_to_not_be_null", {"column": "id"}, False, 1),
        ("column_values_to_not_be_null", {"column": "id", "mostly": 0.75}, True, 1),
        ("column_values_to_not_be_null", {"column": "absent"}, False, None),
        ("column_values_to_be_unique", {"column": "id"}, False, 2),
        ("column_values_to_be_unique", {"column": "nothing"}, True, 0),
        ("compound_columns_to_be_unique", {"column_list": ["id", "n"]}, True, 0),
        (
            "column_values_to_be_between",
            {"column": "n", "min_value": 1, "max_value": 6},
            True,
            0,
        ),
        ("column_values_to_be_between", {"column": "x", "min_value": 0}, False, 1),
        (
            "column_value_lengths_to_be_between",
            {"column": "id", "max_value": 1},
            False,
            1,
        ),
        (
            "column_values_to_be_in_set",
            {"column": "id", "value_set": ["a", None]},
            False,
            1,
        ),
        ("column_values_to_match_regex", {"column": "id", "regex": "[a1]"}, True, 0),
        (
            "column_values_to_match_regex",
            {"column": "id", "regex": ".", "whole": True},
            False,
            1,
        ),
        ("column_values_to_convert", {"column": "id", "to": "money"}, False, 2),
        (
            "column_proportion_of_unique_values_to_be_between",
            {"column": "id"},
            True,
            2 / 3,
        ),
        (
            "column_proportion_of_unique_values_to_be_between",
            {"column": "nothing"},
            False,
            None,
        ),
        (
            "column_proportion_of_unique_values_to_be_between",
            {"column": "id", "min_value": 0.99, "approximate": True},
            False,
            2 / 3,
        ),
        ("column_min_to_be_between", {"column": "n", "min_value": 2}, False, 1),
        ("column_max_to_be_between", {"column": "n", "max_value": 6}, True, 6),
        (
            "column_mean_to_be_between",
            {"column": "n", "min_value": 3, "max_value": 3},
            True,
            3,
        ),
        ("column_sum_to_be_between", {"column": "nothing"}, False, None),
        (
            "column_stdev_to_be_between",
            {"column": "n"},
            True,
            statistics.stdev([1, 2, 3, 6]),
        ),
        ("table_row_count_to_be_between", {"min_value": 5}, False, 4),
    ]
    result = Suite(expect(name, **kwargs) for name, kwargs, *_ in cases).run(
        df, "t", NOON
    )
    for check, (*_, success, observed) in zip(result.checks, cases, strict=True):
        assert (check.success, check.observed) == (
            success,
            pytest.approx(observed),
        ), check


@pytest.mark.parametrize(
    "misspelt",
    [expect("column_to_exsit", column="id"), expect("column_to_exist", colum="id")],
)
def test_misspelt_expectation_raises_before_checks_run(spark, job, misspelt):
    with pytest.raises(ValueError):
        job.validate(
            spark.range(1), "t", [expect("column_to_exist", column="id"), misspelt]
        )
    assert job.reports.latest() is None


def test_quality_gate_raises_after_persisting_all_check_results(spark, job):
    job.validate(spark.range(3), "unchecked", [], NOON, fail_on_error=True)
    with pytest.raises(QualityGateError, match="event_time"):
        job.validate(spark.range(3), "ids_only", at=NOON, fail_on_error=True)
    reports_df = job.reports.read()
    expected = [("unchecked", NOON, 3, 0, 0, 0.0), ("ids_only", NOON, 3, 5, 3, 5 / 8)]
    assert_rows_equal(reports_df.drop("details"), expected)
    details = json.loads(reports_df.filter("checks_failed > 0").first().details)
    assert [check["success"] for check in details] == [True] * 3 + [False] * 3 + [
        True
    ] * 2


def test_validation_reports_failure_metrics_and_failing_rows(spark, job):
    notes = [("a", "x"), ("a", "y"), (None, "z"), ("b", None)]
    df = create_df(spark, "id string, note string", notes)
    suite = [
        expect("column_values_to_not_be_null", column="id", mostly=0.5),
        expect("column_values_to_be_unique", column="id"),
        expect("column_values_to_be_unique", column="note"),
        expect("column_values_to_be_unique", column="absent"),
    ]
    result = job.validate(df, "notes", suite)
    stored_results = [
        check["result"] for check in json.loads(job.reports.read().first().details)
    ]
    metrics = [
        (check["failing_rows"], check["failing_share"]) for check in stored_results
    ]
    assert metrics == [(1, 1 / 4), (2, 2 / 3), (0, 0), (None, None)]
    expected = [
        (None, "z", 1, 1, 1 / 4),
        ("a", "x", 2, 2, 2 / 3),
        ("a", "y", 2, 2, 2 / 3),
    ]
    assert_rows_equal(result.failing_rows(df), expected)


def test_wide_profile_returns_statistics_in_single_row(spark):
    (profile,) = wide_profile(
        create_df(spark, "n int, x double", [(1, None), (3, 0.5)])
    ).collect()
    assert (profile.n_mean_value, profile.x_null_count, profile.x_p95) == (2, 1, 0.5)


def test_suite_reports_contain_standard_checks_for_each_table(spark, any_dir):
    def run_reference_checks(rows):
        ids, times, amounts = (
            [row.get(c) for row in rows] for c in ("id", "event_time", "amount")
        )
        non_null_ids = [value for value in ids if value is not None]
        return [
            "id" in rows[0],
            None not in ids,
            "id" in rows[0] and len(set(non_null_ids)) == len(non_null_ids),
            "event_time" in rows[0],
            None not in times,
            all(0 <= amount <= 1_000_000 for amount in amounts if amount is not None),
            True,
            bool(non_null_ids) and len(set(non_null_ids)) / len(non_null_ids) >= 0.99,
        ]

    reports = queries.suite_reports(spark, any_dir).collect()
    assert len(reports) == 3
    for report in reports:
        all_rows = (
            row.asDict()
            for row in read_dataset(spark, any_dir, report.table_name).collect()
        )
        current_rows = [row for row in all_rows if row.get("_is_current", True)]
        expected = run_reference_checks(current_rows)
        assert [check["success"] for check in json.loads(report.details)] == expected
        assert (report.total_rows, report.checks_passed) == (
            len(current_rows),
            sum(expected),
        )


@pytest.mark.parametrize(
    "check",
    ["column_values_to_not_be_null", "column_values_to_be_unique"],
    ids=["summed", "whole"],
)
def test_load_is_rolled_back_when_quality_gate_fails(spark, warehouse, job, check):
    loader = GatedLoader(
        warehouse.table("ids"), [expect(check, column="id", mostly=0.75)], job
    )
    batches = [[None, 1, 1], [1, 2, 3], [None, None, 1], [], [None]]
    passed = [
        loader.load(create_df(spark, "id int", zip(ids)), NOON).passed
        for ids in batches
    ]
    assert passed == [False, True, False, True, True]
    assert_rows_equal(loader.table.read(), [(1,), (2,), (3,), (None,)])
    assert loader.table.history().filter("operation = 'restore'").count() == 2
    assert job.reports.row_count() == len(batches)


def test_freshness_threshold_is_inclusive(spark):
    df = create_df(spark, "at timestamp_ntz", [(NOON,), (None,)])
    deadline = NOON + timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    assert targets.freshness(df, "at", 30, deadline).first().is_fresh
    assert not targets.freshness(df, "at", 30, deadline + epsilon).first().is_fresh
    assert_rows_equal(
        targets.freshness(df.limit(0), "at", 30, deadline),
        [("at", 30, None, None, False)],
    )


def test_freshness_lag_of_zoned_timestamp_ignores_session_time_zone(
    spark, other_time_zone
):
    df = spark.sql("SELECT TIMESTAMP '2025-06-01 13:30:00+02:00' AS at")
    assert targets.freshness(df, "at", at=NOON).first().lag_minutes == 30


def test_completeness_passes_at_99_percent_and_for_empty_table(spark):
    df = spark.range(100).selectExpr(
        "nullif(id, 0) AS one", "nullif(id % 50, 0) AS two"
    )
    report_df = targets.completeness(df, df.columns)
    assert_rows_equal(
        report_df, [("one", 100, 1, 0.99, True), ("two", 100, 2, 0.98, False)]
    )
    assert_rows_equal(
        targets.completeness(df.limit(0), ["one"]), [("one", 0, 0, None, True)]
    )


def test_pattern_conformity_requires_full_match(spark):
    df = create_df(spark, "code string", [("12",), ("12\n",), ("",), (None,)])
    report_df = targets.pattern_conformity(df, {"code": "[0-9]+"})
    assert_rows_equal(report_df, [("code", 3, 2, 2 / 3, False)])


def test_distinct_id_estimate_is_within_one_percent(spark, any_dir):
    expected = {
        name: counts
        for name, *counts in connect_duckdb(any_dir)
        .sql(sql.EXACT_UNIQUE_IDS)
        .fetchall()
    }
    for row in queries.estimated_unique_ids(spark, any_dir).collect():
        value_count, distinct_count = expected.pop(row.table_name)
        assert (
            row.value_count == value_count
            and row.unique_share == row.distinct_estimate / value_count
        )
        assert abs(row.distinct_estimate - distinct_count) <= max(
            1, distinct_count / 100
        )
    assert not expected


def test_distinct_estimate_is_accurate_when_cardinality_exceeds_sketch_size(spark):
    report = targets.estimate_unique_ratio(spark.range(3_000_000), "id").first()
    assert 2_985_000 <= report.distinct_estimate <= 3_000_000 and report.success


def test_numeric_profile_matches_python_reference(spark, any_dir):
    rows = read_dataset(spark, any_dir, "transactions_features").collect()
    profiles = queries.feature_profile(spark, any_dir).collect()
    assert len(profiles) == 13
    for column, *stats, p50, p95 in profiles:
        non_null_values = (
            float(row[column]) for row in rows if row[column] is not None
        )
        values = sorted(filter(math.isfinite, non_null_values))
        counts = len(values), len(rows) - len(values)
        moments = statistics.fmean(values), statistics.stdev(values)
        assert stats == pytest.approx(
            [*counts, values[0], values[-1], *moments], rel=1e-9
        )
        assert is_within_rank_tolerance(p50, values, 0.5) and is_within_rank_tolerance(
            p95, values, 0.95
        )


def test_percentiles_are_accurate_when_row_count_exceeds_sketch_size(spark):
    profile = profile_numeric(spark.range(2_000_000)).first()
    values = range(2_000_000)
    assert is_within_rank_tolerance(
        profile.p50, values, 0.5
    ) and is_within_rank_tolerance(profile.p95, values, 0.95)


def test_profile_returns_null_statistics_for_insufficient_values(spark):
    df = create_df(spark, "one tinyint, none float, text string", [(3, math.nan, "1")])
    expected = [
        ("one", 1, 0, 3.0, 3.0, 3.0, None, 3.0, 3.0),
        ("none", 0, 1, *[None] * 6),
    ]
    assert_rows_equal(profile_numeric(df), expected)
    text_profile_df = profile_numeric(df.select("text"))
    assert (
        text_profile_df.isEmpty()
        and text_profile_df.dtypes == profile_numeric(df).dtypes
    )


def test_monthly_profile_matches_python_reference(spark, any_dir):
    groups = defaultdict(list)
    for row in (
        read_dataset(spark, any_dir, "transactions_silver")
        .filter("_is_current")
        .collect()
    ):
        month = row.transaction_date and f"{row.transaction_date:%Y-%m}"
        groups[month, row.channel].append(row.amount)
    profiles = queries.monthly_amount_profile(spark, any_dir).collect()
    for month, channel, *stats, mean, p50, p95 in profiles:
        amounts = groups.pop((month, channel))
        values = sorted(amount for amount in amounts if amount is not None)
        min_max = min(values, default=None), max(values, default=None)
        assert stats == [len(values), len(amounts) - len(values), *min_max]
        if values:
            assert mean == pytest.approx(float(statistics.mean(values)), rel=1e-9)
            assert is_within_rank_tolerance(
                p50, values, 0.5
            ) and is_within_rank_tolerance(p95, values, 0.95)
        else:
            assert mean is p50 is p95 is None
    assert not groups


def test_schema_validation_allows_extra_columns_but_rejects_missing_or_mistyped(
    spark, data_dir
):
    landing_df = read_dataset(spark, data_dir, "landing_events")
    validate_schema(landing_df.schema, "bronze_raw")
    invalid_df = landing_df.drop("raw_payload").withColumn("checksum", F.lit(1))
    with pytest.raises(
        SchemaMismatchError, match="raw_payload .* is missing; checksum .* is int"
    ):
        validate_schema(invalid_df.schema, "bronze_raw")
    assert {
        column.status for column in compare_schema(landing_df.schema, "unknown")
    } == {"extra"}
