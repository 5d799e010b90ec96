"""Resolve table names to versioned tables and storage paths."""

import re
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakekit.session import new_scratch_path
from lakekit.sources.datasets import dataset_path
from lakekit.sources.records import RecordTable
from lakekit.sources.table import NoSuchVersionError, VersionedTable

_NAME = re.compile(r"[A-Za-z0-9][\w-]*(\.[A-Za-z0-9][\w-]*)*")


class Warehouse:
    """A folder of tables. A dotted name such as `prod.silver.events` maps to nested folders."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._tables: dict[str, VersionedTable] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, purpose))

    def folder(self, name: str) -> str:
        """Return the storage path of the named table, checkpoint or model."""
        if not _NAME.fullmatch(name):
            raise ValueError(
                f"{name!r} is not a name: use letters, digits, '_', '-' and dots"
            )
        return f"{self.location}/{name.replace('.', '/')}"

    def table(self, name: str) -> VersionedTable:
        """Return a handle to the named table, which may not exist yet."""
        if name not in self._tables:
            self._tables[name] = VersionedTable(self.spark, self.folder(name))
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        """Read the named table, falling back to a table or view in the Spark catalog."""
        table = self.table(name)
        if table.latest():
            return table.read()
        try:
            return self.spark.table(".".join(f"`{part}`" for part in name.split(".")))
        except AnalysisException as error:
            raise NoSuchVersionError(
                f"{name} is not in {self.location}, and the catalog says {error.getCondition()}"
            ) from error

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes to table `name`."""
        return self.folder(f"checkpoints.{name}")

    def records(self, name: str, schema: str) -> RecordTable:
        """Return the named control table, used for records such as run results."""
        return RecordTable(self.spark, f"{self.folder(name)}/records", schema)

    def adopt(
        self, data_dir: str, name: str, at: datetime | None = None
    ) -> VersionedTable:
        """Initialize table `name` from the Parquet dataset of the same name without copying it."""
        table = self.table(name)
        table.adopt(dataset_path(data_dir, name), at=at)
        return table
