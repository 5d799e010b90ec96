"""Versioned Parquet tables with atomic commits and time travel.

Spark writes each change to a new snapshot directory under `<location>/data`. The commit then adds
a row listing the version's directories to the Parquet table `<location>/_control/history`. A job
that fails before committing has no visible effect. A table supports one writer at a time.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakekit.columns import named
from lakekit.functions.times import time_literal, utc_now
from lakekit.session import default_settings
from lakekit.sources.ranges import RANGE_FOLDER, RANGE_WRITE_CONFIG, partition_by_range
from lakekit.sources.records import RecordTable
from lakekit.sources.storage import Storage, escape_glob
from lakekit.sources.versions import (
    HISTORY_SCHEMA,
    Batch,
    Content,
    Folder,
    Version,
    list_files,
)

# Write directories use Hive-style names so that Spark discovers the real partitions below them.
WRITE_FOLDER = "_write"


class TableError(Exception):
    """Base exception for failed table operations."""


class NoSuchVersionError(TableError):
    """The table or the requested version does not exist."""


class ExpiredVersionError(TableError):
    """The version has passed its retention period."""


class ConcurrentWriteError(TableError):
    """Another writer committed to the table while this write was in progress."""


class VersionedTable:
    """A versioned table at `location`, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.storage = Storage(spark, location)
        self.location = self.storage.qualify(location)
        self.name = self.location.rpartition("/")[2]
        self.data_folder = f"{self.location}/data"
        self._expiries = self.records("expiries", "first_kept bigint, at timestamp_ntz")
        self._versions = self.records("history", HISTORY_SCHEMA)
        self._latest: Version | None = None
        self._own_writes: set[str] = set()

    def control_folder(self, name: str) -> str:
        """Return the path of a directory where jobs can store metadata about this table."""
        return f"{self.location}/_control/{name}"

    def records(self, name: str, schema: str) -> RecordTable:
        """Return the control table `name`, stored alongside this table's data."""
        return RecordTable(self.spark, self.control_folder(name), schema)

    def companion(self, name: str) -> "VersionedTable":
        """Return an auxiliary table for a job's working data, stored alongside this one."""
        return VersionedTable(self.spark, f"{self.location}/companions/{name}")

    def latest(self) -> Version | None:
        """Return the latest version, or None if the table does not exist."""
        number = len(self._versions) - 1
        if number >= 0 and (self._latest is None or self._latest.number != number):
            self._latest = Version.from_record(self._versions.read(number))
        return self._latest

    def version(self, number: int | None = None) -> Version:
        """Return a version's metadata, even if it has expired. Defaults to the latest version."""
        latest = self.latest()
        if latest is None:
            raise NoSuchVersionError(f"there is no table at {self.location}")
        if number is None or number == latest.number:
            return latest
        if not 0 <= number < latest.number:
            raise NoSuchVersionError(
                f"{self.name} has versions 0 to {latest.number}, not {number}"
            )
        return Version.from_record(self._versions.read(number))

    def versions(self) -> DataFrame:
        """Return the full commit history, one row per version. The table must exist."""
        return self._versions.rows().filter(F.col("version") <= self.version().number)

    def number_at(self, timestamp: datetime) -> int | None:
        """Return the highest version number committed at or before `timestamp`, or None."""
        versions_df = self.versions().filter(
            F.col("committed_at") <= time_literal(timestamp)
        )
        return versions_df.agg(F.max("version")).first()[0]

    def first_readable(self) -> int:
        """Return the number of the oldest unexpired version."""
        expiry = self._expiries.last()
        return expiry["first_kept"] if expiry else 0

    def expire_before(self, number: int, at: datetime) -> None:
        """Permanently expire all versions before `number`, making them unreadable."""
        self._expiries.append({"first_kept": number, "at": at})

    def readable(
        self, number: int | None = None, as_of: datetime | None = None
    ) -> Version:
        """Resolve an unexpired version by `number`, then by `as_of`, defaulting to the latest."""
        if number is None and as_of is not None:
            number = self.number_at(as_of)
            if number is None:
                raise NoSuchVersionError(f"{self.name} did not exist yet at {as_of}")
        version = self.version(number)
        if number is not None and number < self.first_readable():
            raise ExpiredVersionError(
                f"version {number} of {self.name} has expired; "
                f"the oldest readable version is {self.first_readable()}"
            )
        return version

    def read(
        self,
        number: int | None = None,
        as_of: datetime | None = None,
        with_file: bool = False,
    ) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self.readable(number, as_of).content.read(
            self.spark, with_file=with_file
        )

    def row_count(self) -> int:
        """Return the latest version's row count from metadata, or 0 if the table does not exist."""
        latest = self.latest()
        return latest.content.row_count if latest else 0

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        latest = batch and self.latest()
        return bool(latest) and latest.batches.get(batch.stream, -1) >= batch.number

    def history(self, limit: int = 10) -> DataFrame:
        """Return recent commits with their row and file metrics. Position 1 is the latest."""

        def sum_folder_field(field: str) -> Column:
            return F.aggregate(
                f"folders.{field}", F.lit(0).cast("bigint"), lambda acc, x: acc + x
            )

        position = (self.version().number + 1 - F.col("version")).cast("int")
        recent_df = (
            self.versions().filter(position <= limit).orderBy(position).limit(limit)
        )
        return recent_df.select(
            "version",
            position.alias("position"),
            "committed_at",
            "operation",
            "rows_added",
            "row_count",
            sum_folder_field("file_count").alias("num_files"),
            sum_folder_field("size").alias("size_bytes"),
            "details",
        )

    def create(
        self,
        schema: StructType,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        at: datetime | None = None,
    ) -> Version:
        """Create an empty table if it does not exist, and return the latest version."""
        empty_content = Content(
            schema.toNullable(), tuple(partition_by), tuple(sort_by)
        )
        return self.latest() or self.commit(None, empty_content, "create", at=at)

    def append(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        at: datetime | None = None,
        batch: Batch | None = None,
    ) -> Version:
        """Append rows, adding any new columns. `partition_by` only applies to a new table."""
        base_version = self.latest()
        if self.holds(batch):
            return base_version
        layout = (
            (base_version.content.partition_by, base_version.content.sort_by)
            if base_version
            else (partition_by,)
        )
        added = self.write_files(rows, *layout)
        content = base_version.content.plus(added) if base_version else added
        return self.commit(
            base_version,
            content,
            "append",
            rows_added=added.row_count,
            at=at,
            batch=batch,
        )

    def overwrite(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        at: datetime | None = None,
        batch: Batch | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> Version:
        """Overwrite the data, schema and layout. `rows` may read from this table."""
        base_version = self.latest()
        if self.holds(batch):
            return base_version
        content = self.write_files(rows, partition_by, sort_by)
        return self.commit(
            base_version,
            content,
            "overwrite",
            rows_added=content.row_count,
            at=at,
            batch=batch,
            properties=properties,
        )

    def adopt(self, path: str, *, at: datetime | None = None) -> Version:
        """Register an existing Parquet file or directory as the table's content.

        The data is neither copied nor modified. Files added to the directory later do not become
        part of the table.
        """
        df = self.spark.read.parquet(escape_glob(path))
        source_storage = Storage(self.spark, path)
        source_path = source_storage.qualify(path)
        base_path = (
            source_path.rpartition("/")[0]
            if source_storage.is_file(path)
            else source_path
        )
        agg_exprs = (
            F.min("path"),
            F.sum("size"),
            F.count("path"),
            F.max("written_millis") + 1,
        )
        sample_path, *file_stats = (
            list_files(self.spark, [Folder(base_path, source_path)])
            .agg(*agg_exprs)
            .first()
        )
        dir_names = sample_path.removeprefix(base_path).split("/")[:-1]
        partition_by = tuple(
            name.partition("=")[0] for name in dir_names if "=" in name
        )
        folders = (Folder(base_path, source_path, *file_stats),)
        content = Content(
            df.schema, partition_by, row_count=df.count(), folders=folders
        )
        return self.commit(
            self.latest(),
            content,
            "adopt",
            rows_added=content.row_count,
            at=at,
            details={"path": path},
        )

    def restore(
        self,
        number: int | None = None,
        as_of: datetime | None = None,
        *,
        at: datetime | None = None,
    ) -> Version:
        """Restore an earlier version as a new commit. `number` takes precedence over `as_of`."""
        if number is None and as_of is None:
            raise ValueError("name the version or the time to restore")
        target_version = self.readable(number, as_of)
        return self.commit(
            self.latest(),
            target_version.content,
            "restore",
            at=at,
            details={"restored_version": target_version.number},
            properties=target_version.properties,
        )

    def write_files(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        label: str = "rows",
    ) -> Content:
        """Stage rows in a new data directory, which is invisible to readers until `commit`.

        With `sort_by`, `partition_by_range` is applied unless the rows are already
        range-partitioned. `label` becomes part of the directory name; see `has_label`.
        """
        if sort_by and RANGE_FOLDER not in rows.columns:
            rows = partition_by_range(
                rows, [named(name) for name in (*partition_by, *sort_by)]
            )
        empty_content = Content(
            rows.drop(RANGE_FOLDER).schema, tuple(partition_by), tuple(sort_by)
        )
        path = f"{self.data_folder}/{WRITE_FOLDER}={label}-{uuid.uuid4().hex[:16]}"
        observation = Observation()
        observed_df = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
        # Skip the _SUCCESS marker, since the commit history already records completed writes.
        writer = observed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        if sort_by:
            with default_settings(rows.sparkSession, RANGE_WRITE_CONFIG):
                writer.partitionBy(RANGE_FOLDER, *partition_by).parquet(path)
        else:
            writer.partitionBy(*partition_by).parquet(f"{path}/{RANGE_FOLDER}=0")
        row_count = observation.get["rows"]
        if row_count == 0:
            self.storage.delete(path, with_content=True)
            return empty_content
        self._own_writes.add(path)
        folder = Folder(self.data_folder, path, *self.storage.usage(path))
        return replace(empty_content, row_count=row_count, folders=(folder,))

    def commit(
        self,
        base_version: Version | None,
        content: Content,
        operation: str,
        *,
        rows_added: int = 0,
        at: datetime | None = None,
        batch: Batch | None = None,
        details: Mapping[str, object] | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> Version:
        """Commit `content` as the version after `base_version`, which must still be the latest.

        The commit timestamp is `at` (default: now), but never earlier than the previous commit.
        If given, `properties` replaces the table properties; otherwise they carry over.
        """
        at = at or utc_now()
        if properties is None:
            properties = base_version.properties if base_version else {}
        batches = dict(base_version.batches) if base_version else {}
        if batch:
            batches[batch.stream] = batch.number
        version = Version(
            number=base_version.number + 1 if base_version else 0,
            committed_at=max(at, base_version.committed_at) if base_version else at,
            operation=operation,
            content=content,
            rows_added=rows_added,
            details={key: str(value) for key, value in (details or {}).items()},
            properties=dict(properties),
            batches=batches,
        )
        try:
            self._versions.append(version.to_record(), version.number)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another writer committed version {version.number} of {self.name} first"
            ) from error
        self._latest = version
        return version

    def settled_files(self) -> DataFrame:
        """List the files this table wrote before its latest commit, whether referenced or not.

        Files that no version references are orphaned, as their write would conflict with that
        commit. The `write` column holds each file's write directory, and `is_own` indicates
        whether this instance wrote it.
        """
        commit_millis = self._versions.written_millis(self.version().number)
        data_folder = Folder(
            self.data_folder, self.data_folder, before_millis=commit_millis
        )
        files_df = list_files(
            self.spark, [data_folder] if self.storage.exists(data_folder.path) else []
        )
        write_path = F.substring_index("path", "/", data_folder.path.count("/") + 2)
        managed_df = files_df.filter(
            write_path.startswith(f"{data_folder.path}/{WRITE_FOLDER}=")
        )
        return managed_df.withColumns(
            {"write": write_path, "is_own": write_path.isin(sorted(self._own_writes))}
        )

    def delete_own(self, folders: Iterable[str]) -> None:
        """Delete directories written by this instance. Raise TableError for any other directory.

        Files from earlier runs, adopted files and other tables' files are never deleted.
        """
        for folder in folders:
            if not folder.startswith(
                tuple(f"{write_path}/" for write_path in self._own_writes)
            ):
                raise TableError(f"{folder} was not written in this run")
            self.storage.delete(folder, with_content=True)


def has_label(folder: Folder, label: str) -> bool:
    """Return whether `folder` was written with the given label."""
    return folder.path.startswith(f"{folder.base}/{WRITE_FOLDER}={label}-")
