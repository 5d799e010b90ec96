"""Strict parsing of user-entered values. Invalid values yield null instead of raising an error."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
STANDARD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Supported time format fields and the digit pattern each accepts.
_TIME_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[01][0-9]",
    "dd": "[0-3][0-9]",
    "HH": "[0-2][0-9]",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "ss.SSS": r"[0-5][0-9]\.[0-9]{3}",
    "ss.SSSSSS": r"[0-5][0-9]\.[0-9]{6}",
}
_FORMAT_TOKEN = re.compile(r"'[^']+'|ss\.S+|([A-Za-z])\1*|.")
_NUMBER_PATTERN = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_time(text: Column, time_format: str = STANDARD_TIME_FORMAT) -> Column:
    """Parse `text` as timestamp_ntz using a fixed-width numeric format.

    The entire untrimmed string must match and represent a valid date and time. Spark's built-in
    parser is more lenient, and shifts times that fall in a DST gap of the session time zone.
    """
    pattern, positions = _parse_time_format(time_format)

    def extract_field(field: str, data_type: str = "int") -> Column:
        if field not in positions:
            return F.lit(0)
        return F.substring(text, positions[field], len(field)).try_cast(data_type)

    seconds_field = next((field for field in positions if field.startswith("ss")), "ss")
    timestamp = F.try_make_timestamp_ntz(
        *map(extract_field, ("yyyy", "MM", "dd", "HH", "mm")),
        extract_field(seconds_field, "decimal(8,6)"),
    )
    return F.when(is_full_match(text, pattern), timestamp)


def _parse_time_format(time_format: str) -> tuple[str, dict[str, int]]:
    """Return the regex for a time format and the 1-based start position of each field."""
    pattern, positions, position = "", {}, 1
    for match in _FORMAT_TOKEN.finditer(time_format):
        token = match.group()
        if token in _TIME_FIELD_PATTERNS:
            positions[token] = position
            pattern += _TIME_FIELD_PATTERNS[token]
        elif token[0].isalpha():
            raise ValueError(
                f"{time_format!r} uses {token!r}; known are {list(_TIME_FIELD_PATTERNS)}"
            )
        else:
            token = token.strip("'")
            pattern += re.escape(token)
        position += len(token)
    if not {"yyyy", "MM", "dd"} <= positions.keys():
        raise ValueError(f"{time_format!r} must hold yyyy, MM and dd")
    return pattern, positions


def parse_money(text: Column) -> Column:
    """Parse a number as decimal(18,2), rounding ties away from zero.

    A sign, decimal point, exponent and surrounding spaces are allowed. The magnitude is checked as
    a double first, to avoid expanding an extreme exponent digit by digit.
    """
    magnitude = F.when(
        is_full_match(text, _NUMBER_PATTERN), F.abs(text.try_cast("double"))
    )
    return F.when(magnitude < 0.001, F.lit(0).cast(MONEY)).when(
        magnitude < 1e17, text.try_cast(MONEY)
    )


def normalize_email(text: Column) -> Column:
    """Trim and lowercase an email address."""
    return F.lower(F.trim(text))


def finite(number: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    value = number.cast("double")
    return F.when(F.abs(value) < float("inf"), value)
