"""Copy-on-write updates to a versioned table that rewrite only the affected leaf directories."""

from collections.abc import Callable
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame

from lakekit.columns import DATA_FILE
from lakekit.operators.joins import KeySet
from lakekit.session import PARALLEL_WRITE_SETTINGS, default_settings
from lakekit.sources.table import VersionedTable
from lakekit.sources.versions import Batch, Content, Version, folder_of

Selection = Callable[[DataFrame], DataFrame]


def replace_where(
    table: VersionedTable,
    condition: Column,
    source_df: DataFrame,
    *,
    at: datetime | None = None,
    batch: Batch | None = None,
) -> Version:
    """Replace the existing rows that match `condition` with `source_df`."""
    return _replace(
        table,
        source_df,
        replaced=lambda target_df: target_df.filter(condition),
        kept=lambda target_df: target_df.filter(~condition.eqNullSafe(True)),
        at=at,
        batch=batch,
    )


def replace_keys(
    table: VersionedTable,
    keys: KeySet,
    source_df: DataFrame,
    *,
    at: datetime | None = None,
    batch: Batch | None = None,
) -> Version:
    """Replace all existing rows whose key is in `keys` with `source_df`."""
    return _replace(table, source_df, keys.matching, keys.others, at, batch)


def _replace(
    table: VersionedTable,
    source_df: DataFrame,
    replaced: Selection,
    kept: Selection,
    at: datetime | None,
    batch: Batch | None,
) -> Version:
    base_version = table.create(source_df.schema, at=at)
    if table.holds(batch):
        return base_version

    spark, content = table.spark, base_version.content
    matches_by_folder = replaced(content.read(spark, with_file=True)).groupBy(
        folder_of(DATA_FILE)
    )
    match_counts = dict(matches_by_folder.count().collect()) if content.folders else {}
    affected_folders, unaffected_folders = content.split(
        spark, map(unquote, match_counts)
    )
    affected_df = content.read(spark, affected_folders)
    rewritten = _write_with_layout(
        table,
        source_df.unionByName(kept(affected_df), allowMissingColumns=True),
        content,
    )
    new_content = content.keeping(
        unaffected_folders, affected_df.count() if affected_folders else 0
    ).plus(rewritten)
    rows_replaced = sum(match_counts.values())
    files_rewritten = sum(folder.file_count for folder in affected_folders)
    return table.commit(
        base_version,
        new_content,
        "replace",
        rows_added=new_content.row_count - content.row_count + rows_replaced,
        at=at,
        batch=batch,
        details={"rows_replaced": rows_replaced, "files_rewritten": files_rewritten},
    )


def _write_with_layout(
    table: VersionedTable, df: DataFrame, layout: Content
) -> Content:
    """Write `df` in the table's layout, shuffling only if the table is sorted or partitioned."""
    if layout.sort_by or not layout.partition_by:
        return table.write_files(df, layout.partition_by, layout.sort_by)
    with default_settings(df.sparkSession, PARALLEL_WRITE_SETTINGS):
        return table.write_files(
            df.hint("rebalance", *layout.partition_by), layout.partition_by
        )
