"""Expectations available to data quality suites.

A suite is a list of dicts such as `{"expectation": "expect_column_to_exist", "column": "id"}`.
A check only declares the metrics it needs and evaluates them; `lakekit.quality.suite`
computes the metrics for all checks together.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.columns import named
from lakekit.functions.parsing import is_full_match
from lakekit.quality.targets import (
    CONVERSIONS,
    estimated_distinct,
    rows_with_duplicate_key,
)

Expectation = Mapping[str, Any]


class Verdict(NamedTuple):
    """The pass/fail status of a check and its observed value.

    Row-level checks also report the count of failing rows and their fraction of the rows evaluated.
    """

    success: bool
    observed: float | None
    failing_rows: int | None = None
    failing_share: float | None = None


@dataclass(frozen=True)
class Check:
    """An executable expectation.

    judge: evaluates the computed metrics and returns a verdict.
    columns: required columns. If any is missing, the check fails without computing metrics.
    counts: predicates to count matching rows for. These counts are additive across loads.
    aggregates: any other aggregate expressions to compute.
    by_key: whether the check needs `duplicate_key_stats` for its columns.
    failing: filters a DataFrame to the failing rows. Only set for row-level checks.
    """

    judge: Callable[[Mapping[str, Any]], Verdict]
    columns: tuple[str, ...] = ()
    counts: Mapping[str, Column] = field(default_factory=dict)
    aggregates: Mapping[str, Column] = field(default_factory=dict)
    by_key: bool = False
    failing: Callable[[DataFrame], DataFrame] | None = None


def _evaluate_range(observed: Any, min_value: Any, max_value: Any) -> Verdict:
    if observed is None:
        return Verdict(False, None)
    meets_min = min_value is None or observed >= min_value
    meets_max = max_value is None or observed <= max_value
    return Verdict(meets_min and meets_max, float(observed))


def _evaluate_mostly(failing_count: int, total_count: int, mostly: float) -> Verdict:
    success = total_count - failing_count >= Fraction(str(mostly)) * total_count
    return Verdict(
        success,
        float(failing_count),
        failing_count,
        failing_count / max(total_count, 1),
    )


def _between(value: Column, min_value: Any, max_value: Any) -> Column:
    meets_min = F.lit(True) if min_value is None else value >= min_value
    if max_value is not None:
        return meets_min & (value <= max_value)
    # Spark treats NaN as greater than any number, so exclude it when there is no upper bound.
    return (
        meets_min & ~F.isnan(value) if isinstance(min_value, int | float) else meets_min
    )


def _check_values(column: str, is_valid: Column, mostly: float) -> Check:
    """Build a check that the fraction of non-null values that are valid is at least `mostly`.

    The observed value is the number of invalid values.
    """
    is_not_null = named(column).isNotNull()
    return Check(
        lambda metrics: _evaluate_mostly(metrics["bad"], metrics["values"], mostly),
        (column,),
        counts={"values": is_not_null, "bad": is_not_null & ~is_valid},
        failing=lambda df: df.filter(is_not_null & ~is_valid),
    )


def _check_column_exists(column: str) -> Check:
    return Check(lambda _: Verdict(True, 1.0), (column,))


def _check_not_null(column: str, mostly: float = 1) -> Check:
    return Check(
        lambda metrics: _evaluate_mostly(metrics["nulls"], metrics["rows"], mostly),
        (column,),
        counts={"rows": F.lit(True), "nulls": named(column).isNull()},
        failing=lambda df: df.filter(named(column).isNull()),
    )


def _check_values_between(
    column: str, min_value: Any = None, max_value: Any = None, mostly: float = 1
) -> Check:
    return _check_values(column, _between(named(column), min_value, max_value), mostly)


def _check_lengths_between(
    column: str,
    min_value: int | None = None,
    max_value: int | None = None,
    mostly: float = 1,
) -> Check:
    return _check_values(
        column, _between(F.length(named(column)), min_value, max_value), mostly
    )


def _check_in_set(column: str, value_set: Sequence, mostly: float = 1) -> Check:
    return _check_values(
        column, named(column).isin(list(value_set)).eqNullSafe(True), mostly
    )


def _check_matches_regex(
    column: str, regex: str, whole: bool = False, mostly: float = 1
) -> Check:
    text = named(column)
    return _check_values(
        column, is_full_match(text, regex) if whole else text.rlike(regex), mostly
    )


def _check_convertible(column: str, to: str, mostly: float = 1) -> Check:
    if to not in CONVERSIONS:
        raise ValueError(f"text converts to one of {list(CONVERSIONS)}, not to {to!r}")
    return _check_values(column, CONVERSIONS[to](named(column)).isNotNull(), mostly)


def _count_rows_with_key(metrics: Mapping[str, int]) -> int:
    return metrics["key_count"] - metrics["duplicate_keys"] + metrics["duplicate_rows"]


def _check_compound_unique(column_list: Sequence[str], mostly: float = 1) -> Check:
    return Check(
        lambda metrics: _evaluate_mostly(
            metrics["duplicate_rows"], _count_rows_with_key(metrics), mostly
        ),
        tuple(column_list),
        by_key=True,
        failing=lambda df: rows_with_duplicate_key(df, column_list),
    )


def _check_unique(column: str, mostly: float = 1) -> Check:
    return _check_compound_unique([column], mostly)


def _check_unique_ratio(
    column: str,
    min_value: float | None = None,
    max_value: float | None = None,
    approximate: bool = False,
) -> Check:
    def evaluate(distinct: int, values: int) -> Verdict:
        return _evaluate_range(
            distinct / values if values else None, min_value, max_value
        )

    if not approximate:
        return Check(
            lambda metrics: evaluate(
                metrics["key_count"], _count_rows_with_key(metrics)
            ),
            (column,),
            by_key=True,
        )
    aggregates = {
        "distinct": estimated_distinct(named(column)),
        "values": F.count(named(column)),
    }
    return Check(lambda metrics: evaluate(**metrics), (column,), aggregates=aggregates)


def _row_count(min_value: int | None = None, max_value: int | None = None) -> Check:
    return Check(
        lambda metrics: _evaluate_range(metrics["rows"], min_value, max_value),
        counts={"rows": F.lit(True)},
    )


def _check_statistic(
    aggregate: Callable[[Column], Column],
    column: str,
    min_value: float | None = None,
    max_value: float | None = None,
) -> Check:
    return Check(
        lambda metrics: _evaluate_range(metrics["value"], min_value, max_value),
        (column,),
        aggregates={"value": aggregate(named(column)).cast("double")},
    )


# Check builders by standard expectation name. A suite entry's other keys are passed as kwargs.
CHECKS: dict[str, Callable[..., Check]] = {
    "expect_column_to_exist": _check_column_exists,
    "expect_column_values_to_not_be_null": _check_not_null,
    "expect_column_values_to_be_unique": _check_unique,
    "expect_compound_columns_to_be_unique": _check_compound_unique,
    "expect_column_values_to_be_between": _check_values_between,
    "expect_column_value_lengths_to_be_between": _check_lengths_between,
    "expect_column_values_to_be_in_set": _check_in_set,
    "expect_column_values_to_match_regex": _check_matches_regex,
    "expect_column_values_to_convert": _check_convertible,
    "expect_column_proportion_of_unique_values_to_be_between": _check_unique_ratio,
    "expect_column_min_to_be_between": partial(_check_statistic, F.min),
    "expect_column_max_to_be_between": partial(_check_statistic, F.max),
    "expect_column_mean_to_be_between": partial(_check_statistic, F.avg),
    "expect_column_sum_to_be_between": partial(_check_statistic, F.sum),
    "expect_column_stdev_to_be_between": partial(_check_statistic, F.stddev_samp),
    "expect_table_row_count_to_be_between": _row_count,
}


def get_expectation_kwargs(expectation: Expectation) -> dict[str, Any]:
    """Return the expectation's keyword arguments, excluding its name."""
    return {key: expectation[key] for key in expectation if key != "expectation"}


def build_check(expectation: Expectation) -> Check:
    """Build the check for an expectation. Raise ValueError for an unknown name or bad arguments."""
    name = expectation.get("expectation")
    if name not in CHECKS:
        raise ValueError(f"unknown expectation {name!r}; known are {', '.join(CHECKS)}")
    try:
        return CHECKS[name](**get_expectation_kwargs(expectation))
    except TypeError as error:
        raise ValueError(
            f"wrong arguments for {name}: {get_expectation_kwargs(expectation)}"
        ) from error


def expect(name: str, **arguments: Any) -> Expectation:
    """Build a suite entry; `name` is the expectation name without the 'expect_' prefix."""
    return {"expectation": f"expect_{name}", **arguments}


# Default suite for silver event tables.
SILVER_SUITE = (
    expect("column_to_exist", column="id"),
    expect("column_values_to_not_be_null", column="id"),
    expect("column_values_to_be_unique", column="id"),
    expect("column_to_exist", column="event_time"),
    expect("column_values_to_not_be_null", column="event_time"),
    expect(
        "column_values_to_be_between", column="amount", min_value=0, max_value=1_000_000
    ),
    expect("table_row_count_to_be_between", min_value=1, max_value=100_000_000),
    expect(
        "column_proportion_of_unique_values_to_be_between", column="id", min_value=0.99
    ),
)
