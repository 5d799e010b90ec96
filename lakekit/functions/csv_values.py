"""Strict parsing of CSV lines.

Spark's CSV parser silently repairs unclosed and misplaced quotes, so it would accept a truncated
line as a valid record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from lakekit.functions.parsing import is_full_match

# Matches a quoted field with inner quotes doubled, or a field that does not start with a quote.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, with empty ones as null. Return null on bad quoting."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            ~field.isin("", '""'), F.when(field.startswith('"'), inner).otherwise(field)
        )

    is_well_formed = is_full_match(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, quoted_fields
    )
    return F.transform(fields, unquote)


def convert(text: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, or return null. Integers allow only an optional sign and digits."""
    if isinstance(data_type, IntegralType):
        text = F.when(is_full_match(text, "[+-]?[0-9]+"), text)
    return text.try_cast(data_type)


def common_type_name(text: Column) -> Column:
    """Aggregate to the narrowest of bigint, double, boolean and string that fits all values.

    Digit strings with a leading zero are treated as codes rather than numbers and remain strings.
    """
    int_pattern = "-?(0|[1-9][0-9]*)"
    type_checks = {
        "bigint": is_full_match(text, int_pattern)
        & text.try_cast("bigint").isNotNull(),
        "double": is_full_match(text, rf"{int_pattern}(\.[0-9]+)?([eE][+-]?[0-9]+)?"),
        "boolean": is_full_match(text, "(?i)true|false"),
    }
    candidates = [
        F.when(F.bool_and(F.when(text.isNotNull(), check)), name)
        for name, check in type_checks.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))
