"""Validate records against named rules and quarantine those that fail."""

from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.columns import FAILED_RULES, QUARANTINE_REASON, QUARANTINED_AT
from lakekit.functions.times import time_literal, utc_now

QUARANTINE_REASON_TEXT = "Failed validation rules"


class Rule(NamedTuple):
    """A validation rule: a SQL condition and the name used for it in reports."""

    name: str
    condition: str

    def broken(self) -> Column:
        """Return a column that is true when the rule fails. A null result counts as a failure."""
        return ~F.expr(self.condition).eqNullSafe(True)


class ValidationSplit(NamedTuple):
    """Valid and rejected rows. Each input row appears in exactly one of the two."""

    valid: DataFrame
    rejected: DataFrame


def failed_rules(rules: Iterable[tuple[str, str]]) -> Column:
    """Return an array of each row's failed rule names, in rule order; empty for a valid row."""
    empty_array = F.array().cast("array<string>")
    failures = [
        F.when(Rule(name, condition).broken(), F.lit([name]))
        for name, condition in rules
    ]
    return F.concat(
        empty_array, *(failure.otherwise(empty_array) for failure in failures)
    )


def split_by_rules(
    df: DataFrame, rules: Iterable[tuple[str, str]], at: datetime | None = None
) -> ValidationSplit:
    """Split rows into valid and rejected, tagging rejects with failed rules and quarantine time."""
    return split_by_failed_rules(
        df.withColumn(FAILED_RULES, failed_rules(rules)), at or utc_now()
    )


def split_by_failed_rules(df: DataFrame, at: datetime) -> ValidationSplit:
    """Split rows like `split_by_rules`, using an existing `_failed_rules` column."""
    is_valid = F.size(FAILED_RULES) == 0
    quarantine_cols = {
        QUARANTINE_REASON: F.lit(QUARANTINE_REASON_TEXT),
        QUARANTINED_AT: time_literal(at),
    }
    return ValidationSplit(
        df.filter(is_valid).drop(FAILED_RULES),
        df.filter(~is_valid).withColumns(quarantine_cols),
    )
