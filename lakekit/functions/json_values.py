"""Strict JSON validation using Spark's variant type.

`from_json` coerces numbers to strings, and ignores unknown fields and any content after the first
value. A variant preserves each value's JSON type. Its schema string, or *shape*, such as
`OBJECT<id: STRING, n: BIGINT>`, can be matched against a single regex to check that an entire
record conforms to a schema as received.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakekit.functions.parsing import is_full_match

# For duplicate keys, the last value is used.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def parse_json_strict(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one well-formed JSON value.

    The text is wrapped in an array, with its own hash appended as a sentinel. The sentinel is the
    second element only if there is no trailing content after the value.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        sentinel_matches = F.try_variant_get(pair, "$[1]", "bigint") == sentinel
        return F.when(sentinel_matches, F.try_variant_get(pair, "$[0]", "variant"))

    return F.transform(F.array(wrapped), unwrap)[0]


def is_object(shape: Column) -> Column:
    """Check whether a shape describes a JSON object. Return false for null."""
    return shape.startswith("OBJECT").eqNullSafe(True)


def get_object_fields(value: Column) -> Column:
    """Return a variant's fields as a map, or null if it is not an object."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def is_missing_or_null(value: Column) -> Column:
    """Check whether a variant is missing (SQL null) or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def shape_matches_type(shape: Column, data_type: DataType) -> Column:
    """Check whether every field and value type in a shape is compatible with `data_type`."""
    return is_full_match(shape, _build_shape_pattern(data_type))


def _build_shape_pattern(data_type: DataType) -> str:
    """Build a regex for shapes compatible with `data_type`. Shapes sort their fields by name."""
    match data_type:
        case StructType():
            fields = sorted(data_type, key=lambda field: field.name.encode("utf-16-be"))
            field_patterns = (
                f"(?:{_build_field_name_pattern(f.name)}: {_build_shape_pattern(f.dataType)}(?:, )?)?+"
                for f in fields
            )
            pattern = f"OBJECT<{''.join(field_patterns)}>"
        case MapType():
            key_pattern = r"(?:\w++|(?:`[^`]*+`)++)"
            pattern = f"OBJECT<(?:{key_pattern}: {_build_shape_pattern(data_type.valueType)}(?:, )?)*+>"
        case ArrayType():
            pattern = f"ARRAY<{_build_shape_pattern(data_type.elementType)}>"
        case StringType() | DateType() | TimestampNTZType() | TimestampType():
            pattern = "STRING"
        case BooleanType():
            pattern = "BOOLEAN"
        case IntegralType():
            pattern = "BIGINT"
        case FractionalType():
            pattern = r"BIGINT|DOUBLE|DECIMAL\([0-9,]++\)"
        case _:
            raise TypeError(f"JSON has no values of type {data_type.simpleString()}")
    return f"(?:{pattern}|VOID)"


def _build_field_name_pattern(name: str) -> str:
    """Build a regex for a field name as it appears in a shape, backtick-quoted if needed."""
    if name.isascii() and name.isidentifier():
        return name
    return re.escape("`" + name.replace("`", "``") + "`")


def infer_type_name(variant_schema: Column) -> Column:
    """Infer a column type name from a `schema_of_variant_agg` result; see `infer_column_type`."""
    base_type = F.regexp_extract(variant_schema, "^[A-Z]+", 0)
    return (
        F.when(base_type.isin("BIGINT", "BOOLEAN", "ARRAY"), F.lower(base_type))
        .when(base_type.isin("DECIMAL", "DOUBLE"), "double")
        .when(base_type == "OBJECT", "struct")
        .otherwise("string")
    )


def infer_column_type(variant_schema: str) -> DataType:
    """Infer a column type from a `schema_of_variant_agg` result.

    Numbers map to bigint if all are integers within range, otherwise to double. Mixed types,
    always-null values and always-empty objects fall back to string.
    """
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    return _to_storage_type(DataType.fromDDL(ddl))


def _to_storage_type(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            by_name = {field.name.lower(): field for field in data_type if field.name}
            fields = [
                StructField(f.name, _to_storage_type(f.dataType))
                for f in by_name.values()
            ]
            return StructType(fields) if fields else StringType()
        case ArrayType():
            return ArrayType(_to_storage_type(data_type.elementType))
        case LongType() | BooleanType():
            return data_type
        case FractionalType():
            return DoubleType()
    return StringType()
