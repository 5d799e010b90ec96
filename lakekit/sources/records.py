"""Small Parquet control tables, such as a table's history or a job's high-water marks."""

from bisect import bisect_left
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lakekit.sources.datasets import to_arrow_table, create_summary_df
from lakekit.sources.storage import Storage, escape_glob


class RecordTable:
    """An append-only Parquet table of immutable records, numbered from 0.

    `rows` returns the whole table as a DataFrame. Reading or writing a single record does not
    trigger a Spark job.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._storage = Storage(spark, folder)
        self._folder = folder
        self._schema = schema
        self._seen = 0

    def _file(self, number: int) -> str:
        return f"{self._folder}/{number:012d}.parquet"

    def __len__(self) -> int:
        """Count records by exponential search from the last known count, avoiding a listing."""

        def is_missing(number: int) -> bool:
            return not self._storage.exists(self._file(number))

        low = high = self._seen
        while not is_missing(high):
            low, high = high + 1, 2 * high - self._seen + 1
        self._seen = bisect_left(range(high), True, lo=low, key=is_missing)
        return self._seen

    def rows(self) -> DataFrame:
        if not len(self):
            return create_summary_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(escape_glob(self._folder))

    def read(self, number: int) -> dict:
        parquet_file = pq.ParquetFile(
            pa.BufferReader(self._storage.read(self._file(number)))
        )
        return parquet_file.read(use_threads=False).to_pylist(maps_as_pydicts="strict")[
            0
        ]

    def last(self) -> dict | None:
        """Return the latest record, or None if the table is empty. Read errors propagate."""
        count = len(self)
        return self.read(count - 1) if count else None

    def written_millis(self, number: int) -> int:
        return self._storage.written_millis(self._file(number))

    def append(self, record: Mapping, number: int | None = None) -> None:
        """Append a record. Raise FileExistsError if record `number` already exists."""
        buffer = pa.BufferOutputStream()
        pq.write_table(to_arrow_table([record], self._schema), buffer)
        path = self._file(len(self) if number is None else number)
        self._storage.publish(path, buffer.getvalue().to_pybytes())
