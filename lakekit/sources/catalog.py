"""Register tables as views in the session catalog so they can be queried by name in SQL."""

from lakekit.columns import quoted
from lakekit.sources.storage import escape_glob
from lakekit.sources.table import VersionedTable
from lakekit.sources.versions import Content


def publish_view(table: VersionedTable, schema: str, name: str | None = None) -> None:
    """Point the view `schema.name` at the table's latest version, creating the schema if needed.

    The view is replaced atomically, so readers see either the old or the new version. No data is
    copied unless the version spans multiple writes, in which case it is compacted first.
    Republish after every change, and before the version behind the view expires.
    """
    content = _compact_to_single_write(table)
    column_exprs, source_clause = ["NULL"] * len(content.schema), "WHERE false"
    if content.folders:
        column_exprs = list(map(quoted, content.schema.names))
        source_clause = f"FROM parquet.{quoted(escape_glob(content.folders[0].path))}"
    select_list = ", ".join(
        f"CAST({expr} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for expr, field in zip(column_exprs, content.schema)
    )
    view = f"{quoted(schema)}.{quoted(name or table.name)}"
    table.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}")
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {select_list} {source_clause}"
    )


def _compact_to_single_write(table: VersionedTable) -> Content:
    base_version = table.version()
    content = base_version.content
    if [folder.path.rpartition("/")[0] for folder in content.folders] in (
        [],
        [table.data_folder],
    ):
        return content
    df = content.read(table.spark).hint("rebalance", *content.partition_by)
    compacted = table.write_files(df, content.partition_by, content.sort_by)
    return table.commit(
        base_version, compacted, "compact", at=base_version.committed_at
    ).content
