"""Expire old table versions and vacuum unreferenced files."""

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions.times import MICROSECOND, utc_now
from lakekit.maintenance.clones import list_shallow_clones
from lakekit.sources.storage import escape_glob
from lakekit.sources.table import VersionedTable

DEFAULT_RETAIN_HOURS = 168


@dataclass(frozen=True)
class VacuumReport:
    """The result of a vacuum run.

    expired: the expired version numbers.
    files: `path` and `size` of each unreferenced file, and whether it was `deleted`.
    deleted, released: the number of files deleted and left in place, respectively.
    listing: the Parquet folder where `files` is stored; None for a dry run.
    """

    expired: range
    files: DataFrame
    deleted: int
    released: int
    listing: str | None = None


def vacuum(
    table: VersionedTable,
    retain_hours: float = DEFAULT_RETAIN_HOURS,
    at: datetime | None = None,
    dry_run: bool = False,
) -> VacuumReport:
    """Expire versions superseded more than `retain_hours` before `at` and free unreferenced files.

    The latest version never expires. A file is freed only if the table wrote it and no retained
    version or shallow clone references it. This includes orphan files from failed writes.

    This library deletes only files it wrote in the same run. Unreferenced files from earlier runs
    are *released* instead: every vacuum records their paths until external storage tooling removes
    them. A dry run changes nothing and reports every file it would free as released.
    """
    if retain_hours < 0:
        raise ValueError("the retention cannot be negative")
    at = at or utc_now()
    oldest_version = table.first_readable()
    cutoff_version = (
        table.number_at(at - timedelta(hours=retain_hours) - MICROSECOND) or 0
    )
    expired = range(oldest_version, max(oldest_version, cutoff_version))
    unreferenced = _find_unreferenced_files(table, expired.stop)
    if dry_run:
        return VacuumReport(
            expired,
            unreferenced.withColumn("deleted", F.lit(False)),
            0,
            unreferenced.count(),
        )

    # Record the expiry first, so readers never resolve a version with partially deleted files.
    if expired:
        table.expire_before(expired.stop, at)
    listing_path = table.control_folder(
        f"freed/{at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    unreferenced.write.parquet(listing_path)
    files = table.spark.read.schema(unreferenced.schema).parquet(
        escape_glob(listing_path)
    )
    deletable_folders = F.collect_set(F.when(F.col("deleted"), F.col("folder")))
    folders, num_deleted, total = files.agg(
        deletable_folders, F.count_if("deleted"), F.count("path")
    ).first()
    table.delete_own(folders)
    return VacuumReport(expired, files, num_deleted, total - num_deleted, listing_path)


def _find_unreferenced_files(
    table: VersionedTable, min_retained_version: int
) -> DataFrame:
    """Return files in folders not referenced by any retained version of the table or its clones."""
    retained = [(table, min_retained_version)]
    retained += [
        (clone, clone.first_readable()) for clone in list_shallow_clones(table)
    ]
    histories = (
        tbl.versions().filter(F.col("version") >= start) for tbl, start in retained
    )
    referenced = (
        reduce(DataFrame.union, histories).select(F.explode("folders.path")).distinct()
    )
    return (
        table.settled_files()
        .join(referenced.toDF("write"), "write", "left_anti")
        .join(referenced.toDF("folder"), "folder", "left_anti")
        .select("path", "size", "folder", F.col("is_own").alias("deleted"))
    )
