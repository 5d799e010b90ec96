"""Helpers for reading plain Parquet datasets and building small summary DataFrames."""

from collections.abc import Iterable, Mapping
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of dataset `name` in `data_dir`, which may be a file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet dataset `name` from `data_dir`."""
    return spark.read.parquet(dataset_path(data_dir, name))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def to_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    """Convert a small collection of rows to an Arrow table with the given DDL schema."""
    return pa.Table.from_pylist(
        [dict(row) for row in rows], to_arrow_schema(_parse_ddl(schema))
    )


def create_summary_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of report rows, using Arrow so no Python workers are needed."""
    return spark.createDataFrame(
        to_arrow_table(rows, schema), _parse_ddl(schema)
    ).coalesce(1)


@cache
def _parse_ddl(schema: str) -> StructType:
    return StructType.fromDDL(schema)
