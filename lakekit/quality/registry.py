"""Schema registry with the expected columns and types for each layer."""

from typing import NamedTuple

from pyspark.sql.types import StructType

# Registered schemas by layer. 'timestamp' matches timestamps with or without a time zone.
EXPECTED_SCHEMAS = {
    "bronze_raw": {
        "ingestion_date": "timestamp",
        "source_system": "string",
        "raw_payload": "string",
        "checksum": "string",
    },
    "silver_cleansed": {
        "id": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "is_valid": "boolean",
    },
    "gold_aggregated": {
        "date": "date",
        "metric_name": "string",
        "metric_value": "double",
        "dimensions": "map<string,string>",
    },
}


class SchemaMismatchError(ValueError):
    """Raised when a registered column is missing or has the wrong type."""


class ColumnStatus(NamedTuple):
    """The schema comparison result for one column: ok, type_mismatch, missing or extra."""

    layer: str
    column_name: str
    expected_type: str | None
    actual_type: str | None
    status: str


def get_expected_schema(layer: str) -> dict[str, str]:
    """Return the expected types by column name, or an empty dict for an unknown layer."""
    return dict(EXPECTED_SCHEMAS.get(layer, ()))


def compare_schema(schema: StructType, layer: str) -> list[ColumnStatus]:
    """Return the status of each expected or actual column, ignoring order and nullability."""
    expected = get_expected_schema(layer)
    actual = {
        field.name: field.dataType.simpleString().replace("timestamp_ntz", "timestamp")
        for field in schema
    }

    def get_status(name: str) -> str:
        if name not in actual:
            return "missing"
        if name not in expected:
            return "extra"
        return "ok" if expected[name] == actual[name] else "type_mismatch"

    return [
        ColumnStatus(
            layer, name, expected.get(name), actual.get(name), get_status(name)
        )
        for name in expected | actual
    ]


def validate_schema(schema: StructType, layer: str) -> None:
    """Raise SchemaMismatchError on missing columns or wrong types. Extra columns are allowed."""
    errors = [
        f"{column.column_name} must be {column.expected_type}, is {column.actual_type or 'missing'}"
        for column in compare_schema(schema, layer)
        if column.status in ("missing", "type_mismatch")
    ]
    if errors:
        raise SchemaMismatchError(f"not in the layout {layer}: " + "; ".join(errors))
