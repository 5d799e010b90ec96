"""DuckDB SQL equivalents of this package's conversions, for the reference queries used in tests."""


def time_of(text: str, time_format: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Build SQL that parses a timestamp, yielding null unless it round-trips to the same text."""
    parsed = f"try_strptime({text}, '{time_format}')"
    is_valid = f"strftime({parsed}, '{time_format}') = {text} AND year({parsed}) BETWEEN 1 AND 9999"
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def to_money_sql(number: str) -> str:
    """Build SQL that casts a double to DECIMAL(18,2) via its shortest decimal representation."""
    return f"TRY_CAST(CAST({number} AS VARCHAR) AS DECIMAL(18,2))"


def money_of_text(text: str) -> str:
    """Build SQL that parses a numeric string as DECIMAL(18,2), yielding null if it is invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    trimmed = f"trim({text}, ' ')"
    return f"if(regexp_full_match({trimmed}, '{pattern}'), TRY_CAST({trimmed} AS DECIMAL(18,2)), NULL)"


def fingerprint_sql(json_values: dict[str, str]) -> str:
    """Build SQL for the SHA-256 of an object with the given JSON-encoded fields, omitting nulls."""
    fields = ", ".join(
        f"""'"{name}":' || {value}""" for name, value in json_values.items()
    )
    return f"sha256('{{' || concat_ws(',', {fields}) || '}}')"
