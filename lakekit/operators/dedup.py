"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from lakekit.columns import INGESTION_ORDER, named


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = INGESTION_ORDER,
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row for each key according to `order_by`.

    Null is treated as a key value and sorts lowest in `order_by`. The remaining columns break
    ties, so a retried task picks the same row. `count_as` names an optional output column with
    the number of input rows per key.

    Uses an aggregation rather than a window, so each task shuffles only one row per key no matter
    how many duplicates a hot key has.
    """
    other_fields = [
        field for field in df.schema if field.name not in (*keys, *order_by)
    ]
    sort_cols = [
        *dict.fromkeys(order_by),
        *(field.name for field in other_fields if _is_orderable(field.dataType)),
    ]
    sort_key = F.struct(*map(named, sort_cols))
    unorderable_aggs = [
        F.max_by(named(f.name), sort_key).alias(f.name)
        for f in other_fields
        if f.name not in sort_cols
    ]
    grouped_df = df.groupBy(*map(named, keys)).agg(
        F.max(sort_key).alias("_winner"),
        *unorderable_aggs,
        F.count(F.lit(1)).alias("_rows"),
    )
    latest = F.col("_winner")
    columns = [
        latest[name].alias(name) if name in sort_cols else named(name)
        for name in df.columns
    ]
    if count_as:
        columns.append(F.col("_rows").alias(count_as))
    return grouped_df.select(*columns)


def _is_orderable(data_type: DataType) -> bool:
    match data_type:
        case StructType():
            return all(_is_orderable(field.dataType) for field in data_type)
        case ArrayType():
            return _is_orderable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
