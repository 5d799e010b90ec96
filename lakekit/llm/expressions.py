"""Shared column expressions for operators that run without Python workers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once.

    Spark may otherwise inline a column into a lambda and re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping matches of `pattern`, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def record(**fields: Column) -> Column:
    """Build a struct column from the named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))
