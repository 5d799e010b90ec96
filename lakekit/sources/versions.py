"""Table version metadata, and readers for the data that a version references.

A version references folders, never the individual files in them. Each write creates `_write=<id>`,
with one `_range=<n>` per key range and the table's partition folders below that. A version
references the whole write folder until part of it is replaced; after that it references the
remaining leaf (innermost) folders.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakekit.columns import DATA_FILE, named
from lakekit.functions.times import EPOCH
from lakekit.session import default_settings, get_listing_config
from lakekit.sources.datasets import create_empty_df
from lakekit.sources.schemas import find_type_conflicts, merge_schemas
from lakekit.sources.storage import escape_glob

HISTORY_SCHEMA = """
    version bigint, committed_at timestamp_ntz, operation string, rows_added bigint,
    row_count bigint, details map<string,string>, properties map<string,string>,
    batches map<string,bigint>, schema string, partition_by array<string>, sort_by array<string>,
    folders array<struct<
        base: string, path: string, size: bigint, file_count: bigint, before_millis: bigint>>
"""
_LISTING_SCHEMA = """
    base string, folder string, path string, size bigint, written_millis bigint,
    before_millis bigint
"""


class Batch(NamedTuple):
    """Identifies a stream's micro-batch. Tables record it to make replayed writes idempotent."""

    stream: str
    number: int


class Folder(NamedTuple):
    """The Parquet files at or under `path`. `base` is the base path for partition discovery.

    If `before_millis` is set, only files modified before that time (by the storage system's clock)
    are included.
    """

    base: str
    path: str
    size: int = 0
    file_count: int = 0
    before_millis: int | None = None


def folder_of(path_col: str) -> Column:
    """Return the parent folder of the path or URI in `path_col`."""
    return F.left(
        path_col,
        F.length(path_col) - F.length(F.substring_index(path_col, "/", -1)) - 1,
    )


def list_files(spark: SparkSession, folders: Iterable[Folder]) -> DataFrame:
    """Return one row per data file in `folders`, with its `path`, `size` and leaf `folder`."""
    listings = [create_empty_df(spark, StructType.fromDDL(_LISTING_SCHEMA))]
    for (base, before_millis), paths in _group_paths_for_read(folders).items():
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        # A single file registered with `adopt` is treated as its own leaf.
        leaf = F.when(F.col("path") == paths[0], paths[0]).otherwise(folder_of("path"))
        metadata_cols = (
            "path",
            "length",
            F.unix_millis("modificationTime"),
            F.lit(before_millis),
        )
        files_df = _load(spark, reader, paths, before_millis)
        listings.append(files_df.select(F.lit(base), leaf, *metadata_cols))
    return reduce(DataFrame.union, listings).coalesce(
        spark.sparkContext.defaultParallelism
    )


def leaves(spark: SparkSession, folders: Collection[Folder]) -> list[Folder]:
    """List the leaf folders: at most one per write, key range and partition."""
    if not folders:
        return []
    aggregates = F.sum("size"), F.count("path"), F.max("before_millis")
    leaf_stats_df = (
        list_files(spark, folders).groupBy("base", "folder").agg(*aggregates)
    )
    return sorted(Folder(*row) for row in leaf_stats_df.collect())


def _group_paths_for_read(
    folders: Iterable[Folder],
) -> dict[tuple[str, int | None], list[str]]:
    paths = defaultdict(list)
    for folder in folders:
        paths[folder.base, folder.before_millis].append(folder.path)
    return paths


def _load(
    spark: SparkSession,
    reader: DataFrameReader,
    paths: list[str],
    before_millis: int | None,
) -> DataFrame:
    if before_millis is not None:
        cutoff = EPOCH + timedelta(milliseconds=before_millis)
        reader = reader.options(modifiedBefore=cutoff.isoformat(), timeZone="UTC")
    with default_settings(spark, get_listing_config(spark)):
        return reader.load([escape_glob(path) for path in paths])


@dataclass(frozen=True)
class Content:
    """Parquet folders that are read as one table. Writes range-partition rows by `sort_by`."""

    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    row_count: int = 0
    folders: tuple[Folder, ...] = ()

    @property
    def size_bytes(self) -> int:
        return sum(folder.size for folder in self.folders)

    @property
    def file_count(self) -> int:
        return sum(folder.file_count for folder in self.folders)

    def plus(self, other: "Content") -> "Content":
        """Return a copy with `other` added and schemas merged. New columns are null in old files."""
        conflicts = find_type_conflicts(self.schema, other.schema)
        if conflicts:
            raise TypeError("the rows do not fit the table: " + "; ".join(conflicts))
        return replace(
            self,
            schema=merge_schemas(self.schema, other.schema),
            row_count=self.row_count + other.row_count,
            folders=self.folders + other.folders,
        )

    def split(
        self, spark: SparkSession, paths: Iterable[str]
    ) -> tuple[list[Folder], list[Folder]]:
        """Return (leaves at `paths`, other folders), expanding only the affected write folders."""
        selected = set(paths)
        levels = range(1, len(self.partition_by) + 2)
        parents = {path.rsplit("/", level)[0] for path in selected for level in levels}
        to_expand = [folder for folder in self.folders if folder.path in parents]
        matched, others = [], []
        for folder in [f for f in self.folders if f.path not in parents] + leaves(
            spark, to_expand
        ):
            # Rows from a single file registered with `adopt` report its parent folder (`base`).
            (
                others if selected.isdisjoint((folder.path, folder.base)) else matched
            ).append(folder)
        return matched, others

    def keeping(self, folders: Sequence[Folder], rows_dropped: int) -> "Content":
        """Return a copy with only `folders` and the row count reduced by `rows_dropped`."""
        return replace(
            self, row_count=self.row_count - rows_dropped, folders=tuple(folders)
        )

    def read(
        self,
        spark: SparkSession,
        folders: Sequence[Folder] | None = None,
        with_file: bool = False,
    ) -> DataFrame:
        """Read `folders` (default: all). `with_file` adds each row's file URI as `_data_file`."""
        path_groups = _group_paths_for_read(
            self.folders if folders is None else folders
        )
        if not path_groups:
            empty_df = create_empty_df(spark, self.schema)
            return empty_df.withColumn(DATA_FILE, F.lit("")) if with_file else empty_df

        columns = [named(name) for name in self.schema.names]
        if with_file:
            columns.append(F.col("_metadata.file_path").alias(DATA_FILE))
        scans = []
        for (base, before_millis), paths in path_groups.items():
            reader = (
                spark.read.format("parquet")
                .schema(self.schema)
                .option("basePath", base)
            )
            scans.append(_load(spark, reader, paths, before_millis).select(*columns))
        return reduce(DataFrame.union, scans)


@dataclass(frozen=True)
class Version:
    """One entry in a table's commit history."""

    number: int
    committed_at: datetime
    operation: str
    content: Content
    rows_added: int
    details: dict[str, str]
    properties: dict[str, str]
    batches: dict[str, int]

    def to_record(self) -> dict:
        schema = self.content.schema.json()
        return {
            **vars(self),
            **vars(self.content),
            "version": self.number,
            "schema": schema,
        }

    @classmethod
    def from_record(cls, record: dict) -> "Version":
        content = Content(
            StructType.fromJson(json.loads(record.pop("schema"))),
            tuple(record.pop("partition_by")),
            tuple(record.pop("sort_by")),
            record.pop("row_count"),
            tuple(Folder(**folder) for folder in record.pop("folders")),
        )
        return cls(number=record.pop("version"), content=content, **record)
