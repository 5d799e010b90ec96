"""Compact and cluster a table's files for faster reads, without changing its rows."""

import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from itertools import accumulate, chain
from math import ceil

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakekit.columns import DATA_FILE, IS_CURRENT, named
from lakekit.operators.zorder import Z_VALUE, with_z_value
from lakekit.session import CONCURRENT_WRITER_SETTINGS, default_settings
from lakekit.sources.datasets import create_summary_df
from lakekit.sources.ranges import RANGE_FOLDER, partition_by_range
from lakekit.sources.table import VersionedTable, has_label
from lakekit.sources.versions import Content, Folder, Version, folder_of, leaves

# Files under half this size are considered small.
TARGET_FILE_BYTES = 128 * 1024**2

# Files under this size are fragments: opening one takes longer than reading it.
FRAGMENT_BYTES = 1024**2

# Data skipping is ineffective with one or two files, so cluster smaller tables into more files.
_MIN_FILES_FOR_SKIPPING = 16
_MIN_CLUSTERED_BYTES = 2 * FRAGMENT_BYTES


@dataclass(frozen=True)
class LayoutReport:
    """Data file count and total size before and after a rewrite."""

    files_before: int
    files_after: int
    bytes_before: int
    bytes_after: int

    @classmethod
    def of(cls, before: Content, after: Content) -> "LayoutReport":
        return cls(
            before.file_count, after.file_count, before.size_bytes, after.size_bytes
        )


def compact(
    table: VersionedTable,
    target_bytes: int = TARGET_FILE_BYTES,
    at: datetime | None = None,
) -> LayoutReport:
    """Compact each partition's small files and commit a new version.

    Folders whose files are large enough are not rewritten, so the cost scales with the data written
    since the last compaction rather than with table size. Key range ordering is preserved.
    """
    base_version = table.version()
    content = _compact_small_files(
        table, base_version.content, target_bytes // 2, target_bytes
    )
    return _commit_layout(table, base_version, content, "compact", at)


def auto_compact(table: VersionedTable, at: datetime | None = None) -> None:
    """Run a lightweight post-write compaction, committing only if fragments were merged."""
    base_version = table.version()
    content = _compact_small_files(
        table, base_version.content, FRAGMENT_BYTES, TARGET_FILE_BYTES
    )
    if content != base_version.content:
        _commit_layout(table, base_version, content, "compact", at)


def _compact_small_files(
    table: VersionedTable, content: Content, min_bytes: int, target_bytes: int
) -> Content:
    """Compact leaf folders whose average file size is below `min_bytes`; return the new content."""
    if content.file_count < 2:
        return content
    candidates = defaultdict(list)
    for leaf in leaves(table.spark, content.folders):
        if leaf.size < min_bytes * leaf.file_count:
            candidates[
                tuple(leaf.path.rsplit("/", len(content.partition_by))[1:])
            ].append(leaf)
    groups = [
        group
        for group in candidates.values()
        if len(group) > 1 or group[0].file_count > 1
    ]
    if not groups:
        return content
    compacted = _write_groups(table, content, groups, target_bytes)
    return _replace_leaves(table, content, chain(*groups), compacted)


def _replace_leaves(
    table: VersionedTable,
    content: Content,
    old_leaves: Iterable[Folder],
    rewritten: Content,
) -> Content:
    """Return `content` with `old_leaves` replaced by `rewritten`, which holds the same rows."""
    if rewritten.row_count == content.row_count:
        return rewritten
    _, unchanged = content.split(table.spark, (leaf.path for leaf in old_leaves))
    return content.keeping(unchanged, rewritten.row_count).plus(rewritten)


def _write_groups(
    table: VersionedTable,
    content: Content,
    groups: list[list[Folder]],
    target_bytes: int,
) -> Content:
    """Rewrite each partition's leaf folders as target-size files, shuffling only when required."""
    spark = table.spark
    file_counts = [
        ceil(sum(leaf.size for leaf in group) / target_bytes) for group in groups
    ]
    df = content.read(spark, list(chain(*groups)), with_file=True)
    if content.sort_by:
        sort_cols = [named(name) for name in (*content.partition_by, *content.sort_by)]
        range_df = partition_by_range(
            df.drop(DATA_FILE), sort_cols, sum(file_counts) - len(groups) + 1
        )
        return table.write_files(range_df, content.partition_by, content.sort_by)
    if len(groups) > 1:
        assignments = (
            {
                "_leaf": table.storage.to_uri(leaf.path),
                "_first": offset,
                "_files": count,
            }
            for group, offset, count in zip(
                groups, accumulate(file_counts, initial=0), file_counts
            )
            for leaf in group
        )
        lookup_df = create_summary_df(
            spark, assignments, "_leaf string, _first int, _files int"
        )
        file_id = (F.col("_first") + F.col("_turn") % F.col("_files")).cast("int")
        temp_cols = {
            "_leaf": folder_of(DATA_FILE),
            "_turn": F.monotonically_increasing_id(),
        }
        joined_df = df.withColumns(temp_cols).join(lookup_df, "_leaf", "left")
        output_df = joined_df.repartitionById(sum(file_counts), file_id).drop(
            DATA_FILE, *temp_cols, *lookup_df.columns
        )
        return table.write_files(output_df, content.partition_by)

    # Pack scan partitions by size alone, so mixed input sizes still produce evenly sized files.
    scan_settings = {
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
    }
    with default_settings(spark, scan_settings):
        return table.write_files(
            df.drop(DATA_FILE).coalesce(sum(file_counts)), content.partition_by
        )


def cluster(
    table: VersionedTable,
    columns: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
    min_files: int = 1,
    at: datetime | None = None,
    full_rewrite: bool = False,
) -> LayoutReport:
    """Compact and Z-order the table by `columns`, and commit a new version.

    Each file then covers a narrow range of every clustering column, so filters on any of them can
    skip most data using Parquet statistics. Unless `full_rewrite` is set, large files already
    clustered on the same columns are kept, so a nightly run rewrites only what has changed.

    Rows that merges look up by key stay range-partitioned by key and are Z-ordered within each
    file. In an SCD Type 2 table, this applies only to current rows.
    """
    if not columns:
        raise ValueError("name at least one column to cluster on")
    base_version = table.version()
    spark, content, cluster_by = table.spark, base_version.content, ",".join(columns)
    label = f"z{zlib.crc32(cluster_by.encode()):08x}"
    candidates = [
        leaf
        for leaf in leaves(spark, content.folders)
        if full_rewrite
        or leaf.size < target_bytes // 2 * leaf.file_count
        or not has_label(leaf, label)
    ]
    if rewrite_bytes := sum(leaf.size for leaf in candidates):
        files_for_skipping = min(
            _MIN_FILES_FOR_SKIPPING, rewrite_bytes // _MIN_CLUSTERED_BYTES
        )
        file_count = max(
            min_files, files_for_skipping, ceil(rewrite_bytes / target_bytes)
        )
        row_count = content.row_count * rewrite_bytes // content.size_bytes
        # Use scan position as a tiebreaker so that equal rows can be split across files.
        z_value_df = with_z_value(content.read(spark, candidates), columns, row_count)
        indexed_df = z_value_df.withColumn("_place", F.monotonically_increasing_id())
        partition_cols = [named(name) for name in content.partition_by]
        z_order = [named(name) for name in (Z_VALUE, *columns, "_place")]
        output_df = partition_by_range(
            indexed_df, [*partition_cols, *_lookup_keys(content), *z_order], file_count
        )
        if content.sort_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, *z_order).drop(
                Z_VALUE, "_place"
            )
        else:
            output_df = output_df.drop(Z_VALUE, "_place", RANGE_FOLDER)
        with default_settings(spark, CONCURRENT_WRITER_SETTINGS):
            clustered = table.write_files(
                output_df, content.partition_by, content.sort_by, label
            )
        content = _replace_leaves(table, content, candidates, clustered)
    return _commit_layout(
        table, base_version, content, "cluster", at, cluster_by=cluster_by
    )


def _lookup_keys(content: Content) -> list[Column]:
    """Return the merge keys, set to null for historical rows if they are partitioned separately."""
    keys = [named(name) for name in content.sort_by]
    if IS_CURRENT not in content.partition_by:
        return keys
    return [F.when(F.col(IS_CURRENT), key) for key in keys]


def _commit_layout(
    table: VersionedTable,
    base_version: Version,
    content: Content,
    operation: str,
    at: datetime | None,
    **details: str,
) -> LayoutReport:
    report = LayoutReport.of(base_version.content, content)
    table.commit(
        base_version, content, operation, at=at, details={**asdict(report), **details}
    )
    return report
