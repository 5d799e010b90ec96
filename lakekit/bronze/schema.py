"""Infer a feed's schema and persist it across restarts."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakekit import columns
from lakekit.functions import json_values
from lakekit.sources.feeds import LINE, PROVENANCE_COLUMNS
from lakekit.sources.ranges import RANGE_FOLDER
from lakekit.sources.schemas import merge_schemas
from lakekit.sources.table import WRITE_FOLDER, VersionedTable

# Intermediate columns used by the decoders.
FIELDS = "_fields"
SHAPE = "_shape"
PARSED = "_parsed"
MISMATCHED_FIELDS = "_misfits"
READABLE = "_readable"

# Column names reserved by the bronze job. Source fields with these names also go to `_rescued`.
RESERVED_NAMES = frozenset(
    {
        *PROVENANCE_COLUMNS,
        columns.SOURCE_NAME,
        columns.INGESTED_AT,
        columns.INGESTION_DATE,
        columns.RECORD_HASH,
        columns.RESCUED,
        columns.RAW_PAYLOAD,
        columns.FAILED_RULES,
        columns.QUARANTINE_REASON,
        columns.QUARANTINED_AT,
        columns.RELEASED_AT,
        columns.DATA_FILE,
        LINE,
        FIELDS,
        SHAPE,
        PARSED,
        MISMATCHED_FIELDS,
        READABLE,
        WRITE_FOLDER,
        RANGE_FOLDER,
        "_metadata",
        "",
    }
)


class SchemaStore:
    """Stores the schema history of a table's feed. The latest entry is the current schema."""

    def __init__(self, table: VersionedTable):
        self._records = table.records("schemas", "schema string")

    def load(self) -> StructType:
        """Return the current schema, or an empty schema if none has been stored yet."""
        record = self._records.last()
        return (
            StructType.fromJson(json.loads(record["schema"]))
            if record
            else StructType()
        )

    def grow(self, fields: Iterable[StructField]) -> StructType:
        """Merge new fields, including nested ones, into the stored schema and return the result."""
        current_schema = self.load()
        allowed_fields = [
            field for field in fields if field.name.lower() not in RESERVED_NAMES
        ]
        merged_schema = merge_schemas(current_schema, StructType(allowed_fields))
        if merged_schema != current_schema:
            self._records.append({"schema": merged_schema.json()})
        return merged_schema


def describe_json_fields(lines_df: DataFrame) -> DataFrame:
    """Return one summary row per top-level field across the lines that are JSON objects.

    All records are scanned, without sampling. `variant_schema` also covers nested fields.
    """
    parsed = (
        F.col(PARSED)
        if PARSED in lines_df.columns
        else json_values.parse_json_strict(F.col(LINE))
    )
    fields = json_values.get_object_fields(parsed)
    return (
        lines_df.select(
            F.explode(fields).alias("field_name", "value"), columns.ARRIVED_AT
        )
        .groupBy("field_name")
        .agg(
            F.schema_of_variant_agg("value").alias("variant_schema"),
            F.count_if(~json_values.is_missing_or_null(F.col("value"))).alias(
                "value_count"
            ),
            F.min(columns.ARRIVED_AT).alias("first_seen"),
        )
        .withColumn("data_type", json_values.infer_type_name(F.col("variant_schema")))
    )


def infer_json_columns(fields_df: DataFrame) -> list[StructField]:
    """Convert `describe_json_fields` output to schema fields, highest non-null count first."""
    fields = sorted(
        fields_df.collect(), key=lambda field: (-field.value_count, field.field_name)
    )
    return [
        StructField(
            field.field_name, json_values.infer_column_type(field.variant_schema)
        )
        for field in fields
    ]
