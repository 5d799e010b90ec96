"""Deep and shallow table clones for backups and tests."""

from collections.abc import Iterator
from datetime import datetime

from lakekit.sources.table import VersionedTable
from lakekit.sources.versions import Content, Version

_CLONES = ("clones", "location string")


def clone(
    source: VersionedTable,
    target: VersionedTable,
    deep: bool = False,
    at: datetime | None = None,
) -> Version:
    """Overwrite `target` with a clone of `source`; later writes to one do not affect the other.

    A deep clone writes its own data files. A shallow clone copies no data: it references the
    source's folders and is registered with the tables that own them, so vacuum retains them.
    """
    source_version = source.version()
    base_version = target.latest()
    content = source_version.content
    if deep:
        df = content.read(source.spark)
        content = target.write_files(df, content.partition_by, content.sort_by)
    else:
        for owner in _find_owner_tables(target, content):
            owner.records(*_CLONES).append({"location": target.location})
    return target.commit(
        base_version,
        content,
        "deep_clone" if deep else "shallow_clone",
        rows_added=content.row_count,
        at=at,
        details={"source": source.location, "source_version": source_version.number},
        properties=source_version.properties,
    )


def _find_owner_tables(
    target: VersionedTable, content: Content
) -> Iterator[VersionedTable]:
    """Yield the other tables that own the files; there can be several if the source is a clone."""
    for base_path in {folder.base for folder in content.folders} - {target.data_folder}:
        if base_path.endswith("/data"):
            owner = VersionedTable(target.spark, base_path.removesuffix("/data"))
            if owner.latest():
                yield owner


def list_shallow_clones(table: VersionedTable) -> list[VersionedTable]:
    """Return the existing tables that have ever been registered as shallow clones of `table`."""
    clone_records = table.records(*_CLONES)
    locations = clone_records.rows().distinct().collect() if len(clone_records) else []
    tables = (VersionedTable(table.spark, location) for (location,) in locations)
    return [clone_table for clone_table in tables if clone_table.latest()]
