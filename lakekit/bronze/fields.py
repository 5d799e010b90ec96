"""Read a field of a JSON-sourced bronze table as a given type, regardless of its inferred type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from lakekit.columns import RESCUED, named
from lakekit.functions import json_values
from lakekit.sources.schemas import find_type_conflicts


def get_field_as_type(
    bronze_df: DataFrame, ddl: str, name: str, *nested_path: str
) -> Column:
    """Return the field `name`, or its subfield at `nested_path`, as the type given by `ddl`.

    A column's type is inferred from the first records containing the field, and later values that
    do not match it go to `_rescued`. Both places are checked, so the result is independent of
    arrival order. The result is null if the source value is missing or has an incompatible type.
    """
    target_type = DataType.fromDDL(ddl)
    rescued = json_values.get_object_fields(F.parse_json(RESCUED))[name]
    value = rescued
    for key in nested_path:
        value = json_values.get_object_fields(value)[key]
    shape_matches = json_values.shape_matches_type(
        F.schema_of_variant(value), target_type
    )
    recovered = F.when(shape_matches, F.try_variant_get(value, "$", ddl))
    return F.when(
        rescued.isNull(), _stored(bronze_df, target_type, name, *nested_path)
    ).otherwise(recovered)


def _stored(bronze_df: DataFrame, target_type: DataType, *path: str) -> Column:
    value = None
    data_type = bronze_df.schema
    typed_null = F.lit(None).cast(target_type)
    for key in path:
        if not (isinstance(data_type, StructType) and key in data_type.names):
            return typed_null
        value = named(key) if value is None else value[key]
        data_type = data_type[key].dataType
    if not find_type_conflicts(target_type, data_type):
        return value
    if isinstance(target_type, NumericType) and isinstance(data_type, NumericType):
        return F.when(value.try_cast(target_type) == value, value.try_cast(target_type))
    return typed_null
