"""Standardize the column types of raw tables based on column name and data type."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, NumericType, StringType, StructField

from lakekit.columns import named
from lakekit.functions.parsing import (
    MONEY,
    STANDARD_TIME_FORMAT,
    normalize_email,
    parse_money,
    parse_time,
)

# Column name substrings used to infer a role. The first match with a compatible type is used.
ROLE_WORDS = {
    "time": ("date",),
    "money": ("amount", "value"),
    "email": ("email",),
}
PASSTHROUGH = "keep"


def standardize_types(
    rows: DataFrame,
    time_formats: Sequence[str] = (STANDARD_TIME_FORMAT,),
    roles: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse date strings as timestamps, cast money to decimal(18,2), trim and lowercase emails.

    Values that cannot be converted become null, and no rows are dropped. `roles` overrides the
    inferred role by mapping a column name to 'time', 'money', 'email' or 'keep'.
    """
    roles = roles or {}
    unknown_roles = set(roles.values()) - {*ROLE_WORDS, PASSTHROUGH}
    if unknown_roles:
        raise ValueError(f"unknown column roles: {sorted(unknown_roles)}")
    conversions = {}
    for field in rows.schema:
        role = roles.get(field.name) or _infer_role(field)
        if role != PASSTHROUGH:
            conversions[field.name] = _standardize_column(field, role, time_formats)
    return rows.withColumns(conversions)


def _infer_role(field: StructField) -> str:
    for role, keywords in ROLE_WORDS.items():
        allowed_types = (StringType, NumericType) if role == "money" else StringType
        if isinstance(field.dataType, allowed_types) and any(
            kw in field.name.lower() for kw in keywords
        ):
            return role
    return PASSTHROUGH


def _standardize_column(
    field: StructField, role: str, time_formats: Sequence[str]
) -> Column:
    value = named(field.name)
    if role == "time":
        return F.coalesce(
            *(parse_time(value, time_format) for time_format in time_formats)
        )
    if role == "email":
        return normalize_email(value)
    # Cast floats via string, because widening to double would introduce spurious digits.
    if isinstance(field.dataType, (StringType, FloatType)):
        return parse_money(value.cast("string"))
    return value.try_cast(MONEY)


def with_parsed_time(
    rows: DataFrame,
    source_col: str,
    time_formats: Sequence[str],
    time_as: str,
    format_as: str,
) -> DataFrame:
    """Add the timestamp parsed from `source_col` and the first matching format's 1-based index."""
    attempts = {
        f"_attempt_{index}": parse_time(named(source_col), time_format)
        for index, time_format in enumerate(time_formats, start=1)
    }
    format_indices = [
        F.when(F.col(name).isNotNull(), index) for index, name in enumerate(attempts, 1)
    ]
    output_cols = {
        time_as: F.coalesce(*attempts),
        format_as: F.coalesce(*format_indices),
    }
    return rows.withColumns(attempts).withColumns(output_cols).drop(*attempts)


def has_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a condition that is true when no key column is null or an empty string."""
    string_cols = {
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    }
    not_null_checks = [named(key).isNotNull() for key in keys]
    return reduce(
        and_, not_null_checks + [named(key) != "" for key in keys if key in string_cols]
    )
