"""Additive schema evolution: columns can be added, but are never dropped or retyped."""

from pyspark.sql.types import ArrayType, DataType, StructField, StructType


def merge_schemas(existing: DataType, incoming: DataType) -> DataType:
    """Return `existing` with new fields from `incoming` appended, including nested fields.

    On a type conflict, the existing type is kept. Field names are matched case-insensitively,
    as in Spark.
    """
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(merge_schemas(existing.elementType, incoming.elementType))
    if not (isinstance(existing, StructType) and isinstance(incoming, StructType)):
        return existing
    fields: dict[str, StructField] = {}
    for field in (*existing, *incoming):
        base_field = fields.get(field.name.lower(), field)
        fields[field.name.lower()] = StructField(
            base_field.name, merge_schemas(base_field.dataType, field.dataType)
        )
    return StructType(list(fields.values()))


def find_type_conflicts(
    existing: DataType, incoming: DataType, path: str = ""
) -> list[str]:
    """Return a message for each field that appears in both schemas with different types."""
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return find_type_conflicts(
            existing.elementType, incoming.elementType, f"{path}[]"
        )
    if isinstance(existing, StructType) and isinstance(incoming, StructType):
        existing_types = {field.name.lower(): field.dataType for field in existing}
        return [
            conflict
            for field in incoming
            if field.name.lower() in existing_types
            for conflict in find_type_conflicts(
                existing_types[field.name.lower()],
                field.dataType,
                f"{path}.{field.name}",
            )
        ]
    if existing.simpleString() == incoming.simpleString():
        return []
    return [
        f"{path[1:]} is {incoming.simpleString()}, but stored as {existing.simpleString()}"
    ]
