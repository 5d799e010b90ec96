"""Decode a batch from a feed into typed records without data loss.

Decoding has three steps: `parse` does the parsing shared by the other two, `discover` infers the
columns the batch needs, and `records` populates the columns of the stored schema. Each record also
gets `_rescued`, a JSON object of values that could not be stored unchanged in a column, and
`_readable`, which is false if the record is malformed or violates a declared type.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakekit.bronze.schema import (
    FIELDS,
    MISMATCHED_FIELDS,
    PARSED,
    READABLE,
    SHAPE,
    describe_json_fields,
    infer_json_columns,
)
from lakekit.columns import RESCUED, SOURCE_FILE, SOURCE_LINE, named
from lakekit.functions import csv_values, json_values
from lakekit.functions.parsing import ISO_UTC_FORMAT, parse_time
from lakekit.functions.times import epoch_micros
from lakekit.operators.joins import broadcast_if_small
from lakekit.session import checkpoint_dataframe, rebalance_if_needed
from lakekit.sources.feeds import LINE, PROVENANCE_COLUMNS
from lakekit.sources.schemas import find_type_conflicts

# JSON has no date or timestamp types, so fields declared as such are strings in these formats.
JSON_TIME_FORMATS = {
    DateType(): "yyyy-MM-dd",
    TimestampNTZType(): ISO_UTC_FORMAT,
    TimestampType(): ISO_UTC_FORMAT,
}


def is_blank_line(line: Column) -> Column:
    """Check whether a line is empty or whitespace-only. Blank lines do not count as records."""
    return ~line.rlike(r"\S")


def _to_json_or_null(values: Column) -> Column:
    return F.nullif(F.to_json(values), F.lit("{}"))


class Decoder(ABC):
    """Base class for format decoders. `declared` specifies the types of some or all fields."""

    def __init__(self, declared: StructType | str | None = None):
        schema = StructType.fromDDL(declared) if isinstance(declared, str) else declared
        self.declared = schema or StructType()

    @abstractmethod
    def parse(self, batch_df: DataFrame, known_schema: StructType) -> DataFrame:
        """Parse a batch into one row per record, as input for `discover` and `records`."""

    @abstractmethod
    def discover(
        self, parsed_df: DataFrame, known_schema: StructType
    ) -> Iterable[StructField]:
        """Infer the columns the batch needs. Those already in `known_schema` may be omitted."""

    @abstractmethod
    def records(self, parsed_df: DataFrame, schema: StructType) -> DataFrame:
        """Add the columns of `schema`, plus `_rescued` and `_readable`, to `parsed_df`."""

    def _declared_fit(self, type_checks: Mapping[str, Column]) -> Column:
        return reduce(
            and_, (type_checks[name] for name in self.declared.names), F.lit(True)
        )


class JsonDecoder(Decoder):
    """Decodes one JSON object per line. Undeclared fields are inferred from all records.

    Each line is parsed once, as a variant. Its `_shape` (variant schema) is kept only if it does
    not match the known schema, and only those records are later validated field by field.
    """

    def parse(self, batch_df: DataFrame, known_schema: StructType) -> DataFrame:
        lines_df = rebalance_if_needed(batch_df).filter(~is_blank_line(F.col(LINE)))
        return (
            lines_df.withColumn(PARSED, json_values.parse_json_strict(F.col(LINE)))
            .withColumn(SHAPE, F.schema_of_variant(PARSED))
            .withColumn(
                SHAPE,
                F.when(
                    ~json_values.shape_matches_type(F.col(SHAPE), known_schema),
                    F.col(SHAPE),
                ),
            )
        )

    def discover(
        self, parsed_df: DataFrame, known_schema: StructType
    ) -> Iterable[StructField]:
        mismatched_df = parsed_df.filter(F.col(SHAPE).isNotNull())
        # Records with the same shape yield the same types, so inference needs only one per shape.
        examples_df = mismatched_df.withColumn(SHAPE, F.xxhash64(SHAPE)).dropDuplicates(
            [SHAPE]
        )
        return infer_json_columns(describe_json_fields(examples_df))

    def records(self, parsed_df: DataFrame, schema: StructType) -> DataFrame:
        values = F.col(FIELDS)
        mismatches = F.col(MISMATCHED_FIELDS)
        is_record = values.isNotNull()
        # The shape alone does not show whether a number overflows a narrow type.
        narrow_types = (ByteType, ShortType, IntegerType, DecimalType)
        has_narrow_type = any(
            isinstance(field.dataType, narrow_types) for field in schema
        )
        needs_check = (
            F.lit(True)
            if has_narrow_type
            else ~json_values.shape_matches_type(F.col(SHAPE), schema)
        )
        columns = {field.name: self._column(field) for field in schema}
        type_checks = {
            name: mismatches[name].isNull()
            & (values[name].isNull() | named(name).isNotNull())
            for name in self.declared.names
        }
        return (
            parsed_df.withColumn(FIELDS, self._values(schema))
            .withColumn(
                MISMATCHED_FIELDS,
                F.when(is_record & needs_check, self._misfits(schema)),
            )
            .withColumns({**columns, RESCUED: _to_json_or_null(mismatches)})
            .withColumn(READABLE, is_record & self._declared_fit(type_checks))
        )

    @staticmethod
    def _values(schema: StructType) -> Column:
        """Cast the variant to a struct with temporal fields as strings; null for non-objects."""
        raw_schema = StructType([StructField(LINE, StringType())])
        for field in schema:
            is_temporal = field.dataType in JSON_TIME_FORMATS
            raw_schema.add(field.name, StringType() if is_temporal else field.dataType)
        return F.col(PARSED).try_cast(raw_schema)

    @staticmethod
    def _column(field: StructField) -> Column:
        """Build a field's column. Strings accept any value; other types require a type match."""
        value = F.col(FIELDS)[field.name]
        data_type = field.dataType
        if data_type == StringType():
            return value
        if data_type not in JSON_TIME_FORMATS:
            return F.when(F.col(MISMATCHED_FIELDS)[field.name].isNull(), value)
        timestamp = parse_time(value, JSON_TIME_FORMATS[data_type])
        if data_type == TimestampType():
            return F.timestamp_micros(epoch_micros(timestamp))
        return timestamp.cast(data_type)

    @staticmethod
    def _misfits(schema: StructType) -> Column:
        """Map field names to values that have no column, have the wrong type, or overflow."""
        names_by_type = defaultdict(list)
        for field in schema:
            names_by_type[field.dataType].append(field.name)

        def matches_type(value: Column, data_type: DataType) -> Column:
            shape_matches = json_values.shape_matches_type(
                F.schema_of_variant(value), data_type
            )
            if isinstance(data_type, NumericType):
                return shape_matches & value.try_cast(data_type).isNotNull()
            return shape_matches

        def is_mismatch(name: Column, value: Column) -> Column:
            checks = [
                F.when(name.isin(names), matches_type(value, dtype))
                for dtype, names in names_by_type.items()
            ]
            return ~json_values.is_missing_or_null(value) & ~F.coalesce(
                *checks, F.lit(False)
            )

        return F.map_filter(json_values.get_object_fields(F.col(PARSED)), is_mismatch)


class CsvDecoder(Decoder):
    """Decodes CSV by position using a fully declared schema. Each file's first line is ignored."""

    def parse(self, batch_df: DataFrame, known_schema: StructType) -> DataFrame:
        lines_df = batch_df.filter(
            (F.col(SOURCE_LINE) != 1) & ~is_blank_line(F.col(LINE))
        )
        return lines_df.withColumn(FIELDS, csv_values.split_fields(F.col(LINE)))

    def discover(
        self, parsed_df: DataFrame, known_schema: StructType
    ) -> Iterable[StructField]:
        return ()

    def records(self, parsed_df: DataFrame, schema: StructType) -> DataFrame:
        raw_values = {
            name: F.get(FIELDS, index) for index, name in enumerate(self.declared.names)
        }
        typed_df, type_checks = self._typed(parsed_df, schema, raw_values)
        is_well_formed = F.array_size(FIELDS).eqNullSafe(len(raw_values))
        return typed_df.withColumns(
            {
                RESCUED: F.lit(None).cast("string"),
                READABLE: is_well_formed & self._declared_fit(type_checks),
            }
        )

    @staticmethod
    def _typed(
        parsed_df: DataFrame, schema: StructType, raw_values: Mapping[str, Column]
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Cast raw strings to the schema's types; return the rows and a success flag per field."""
        null_string = F.lit(None).cast("string")
        columns = {
            field.name: csv_values.convert(
                raw_values.get(field.name, null_string), field.dataType
            )
            for field in schema
        }
        type_checks = {
            name: text.isNull() | named(name).isNotNull()
            for name, text in raw_values.items()
        }
        return parsed_df.withColumns(columns), type_checks


class HeaderCsvDecoder(CsvDecoder):
    """Decodes CSV using column names from each file's header and types inferred from the values."""

    def parse(self, batch_df: DataFrame, known_schema: StructType) -> DataFrame:
        names = F.col("_names")
        headers_df = batch_df.filter(F.col(SOURCE_LINE) == 1).select(
            SOURCE_FILE, csv_values.split_fields(F.col(LINE)).alias("_names")
        )
        has_valid_header = F.size(F.array_distinct(F.array_compact(names))) == F.size(
            names
        )
        is_well_formed = has_valid_header & (
            F.array_size(FIELDS) == F.array_size(names)
        )
        return (
            super()
            .parse(batch_df, known_schema)
            .join(
                broadcast_if_small(checkpoint_dataframe(headers_df)),
                SOURCE_FILE,
                "left",
            )
            .withColumn(
                FIELDS, F.when(is_well_formed, F.map_from_arrays(names, FIELDS))
            )
            .drop("_names")
        )

    def discover(
        self, parsed_df: DataFrame, known_schema: StructType
    ) -> Iterable[StructField]:
        new_fields_df = (
            parsed_df.select(F.posexplode(FIELDS).alias("place", "name", "text"))
            .filter(~F.col("name").isin(known_schema.names))
            .groupBy("name")
            .agg(
                csv_values.common_type_name(F.col("text")),
                F.min("place").alias("place"),
            )
            .orderBy("place", "name")
        )
        return [
            StructField(name, DataType.fromDDL(ddl))
            for name, ddl, _ in new_fields_df.collect()
        ]

    def records(self, parsed_df: DataFrame, schema: StructType) -> DataFrame:
        raw_values = {name: F.col(FIELDS)[name] for name in schema.names}
        typed_df, type_checks = self._typed(parsed_df, schema, raw_values)
        valid_names = F.array(
            *(F.when(check, name) for name, check in type_checks.items())
        ).cast("array<string>")
        rescued_values = F.map_filter(
            FIELDS,
            lambda name, text: text.isNotNull()
            & F.array_contains(MISMATCHED_FIELDS, name),
        )
        return typed_df.withColumn(
            MISMATCHED_FIELDS, F.array_except(F.map_keys(FIELDS), valid_names)
        ).withColumns(
            {
                RESCUED: _to_json_or_null(rescued_values),
                READABLE: F.col(MISMATCHED_FIELDS).isNotNull()
                & self._declared_fit(type_checks),
            }
        )


class TextDecoder(Decoder):
    """Stores each line of plain text in the `value` column."""

    def parse(self, batch_df: DataFrame, known_schema: StructType) -> DataFrame:
        return batch_df

    def discover(
        self, parsed_df: DataFrame, known_schema: StructType
    ) -> Iterable[StructField]:
        return [StructField("value", StringType())]

    def records(self, parsed_df: DataFrame, schema: StructType) -> DataFrame:
        return parsed_df.withColumns(
            {
                "value": F.col(LINE),
                RESCUED: F.lit(None).cast("string"),
                READABLE: F.lit(True),
            }
        )


class RowDecoder(Decoder):
    """Decodes already typed rows. A column whose type has changed is cast to the stored type."""

    def parse(self, batch_df: DataFrame, known_schema: StructType) -> DataFrame:
        return batch_df

    def discover(
        self, parsed_df: DataFrame, known_schema: StructType
    ) -> Iterable[StructField]:
        return parsed_df.schema

    def records(self, parsed_df: DataFrame, schema: StructType) -> DataFrame:
        source_fields = {
            f.name.lower(): f
            for f in parsed_df.schema
            if f.name not in PROVENANCE_COLUMNS
        }
        columns = {}
        type_checks = dict.fromkeys(schema.names, F.lit(True))
        rescued_values = [F.lit(None).cast("string").alias(RESCUED)]
        for field in schema:
            source_field = source_fields.pop(field.name.lower(), None)
            value = named(field.name)
            if source_field is None:
                columns[field.name] = F.lit(None).cast(field.dataType)
            elif find_type_conflicts(field.dataType, source_field.dataType):
                columns[field.name] = converted = value.try_cast(field.dataType)
                type_checks[field.name] = converted.try_cast(
                    source_field.dataType
                ).eqNullSafe(value)
                rescued_values.append(
                    F.when(~type_checks[field.name], value).alias(field.name)
                )
        rescued_values += [named(field.name) for field in source_fields.values()]
        return parsed_df.withColumns(
            {
                **columns,
                RESCUED: _to_json_or_null(F.struct(*rescued_values)),
                READABLE: self._declared_fit(type_checks),
            }
        )
