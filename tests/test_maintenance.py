"""Tests for compaction, clustering, retention, clones and table statistics."""

from collections import defaultdict
from datetime import timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from lakekit.maintenance import queries
from lakekit.maintenance.clones import clone
from lakekit.maintenance.job import MaintenanceError, MaintenancePolicy, maintain
from lakekit.maintenance.layout import cluster, compact, auto_compact
from lakekit.maintenance.retention import vacuum
from lakekit.maintenance.stats import file_ranges, partition_stats, table_stats
from lakekit.sources.datasets import read_dataset
from lakekit.sources.table import ExpiredVersionError, TableError, VersionedTable
from lakekit.sources.updates import replace_where
from lakekit.sources.versions import list_files
from tests.support import assert_rows_equal, at, create_df, get_data_file_paths

DAY = timedelta(days=1)
START = at("2025-01-01")


@pytest.fixture
def table(warehouse):
    return warehouse.table("orders")


def make_points_df(spark, num_rows, files=4):
    x, y = (F.pmod(F.hash("id", F.lit(seed)), F.lit(1000)) for seed in (1, 2))
    return spark.range(num_rows, numPartitions=files).select(
        "id", x.alias("x"), y.alias("y")
    )


def get_cleanup_paths(report, deleted=True):
    """Return the paths that vacuum deleted, or those it only released if `deleted` is False."""
    return {file.path for file in report.files.collect() if file.deleted == deleted}


def test_compaction_writes_one_file_per_partition_and_preserves_rows(spark, table):
    df = make_points_df(spark, 120).withColumn(
        "part", F.nullif(F.col("id") % 3, F.lit(0))
    )
    table.append(df, partition_by=["part"])
    report = compact(table)
    assert (report.files_before, report.files_after) == (12, 3)
    assert_rows_equal(table.read(), df)
    assert_rows_equal(table.read(0), df)
    assert_rows_equal(
        partition_stats(table).select("part", "num_files"), [(None, 1), (1, 1), (2, 1)]
    )


def test_compaction_skips_large_files(spark, table):
    large_file_bytes = table.append(
        make_points_df(spark, 5000, files=1)
    ).content.size_bytes
    table.append(make_points_df(spark, 8))
    assert compact(table, target_bytes=large_file_bytes).files_after == 2
    assert get_data_file_paths(table, 0) < get_data_file_paths(table)
    assert table.row_count() == table.read().count() == 5008


def test_compaction_balances_mixed_file_sizes(spark, table):
    medium_file_bytes = (
        table.append(make_points_df(spark, 120_000, files=12)).content.size_bytes // 12
    )
    table.append(make_points_df(spark, 60, files=60))
    compact(table, target_bytes=3 * medium_file_bytes)
    file_sizes = [
        file.size
        for file in list_files(spark, table.version().content.folders).collect()
    ]
    assert len(file_sizes) <= 6 and max(file_sizes) <= 7 * medium_file_bytes
    assert table.read().count() == table.row_count() == 120_060


def test_auto_compact_creates_no_version_when_already_compacted(spark, table):
    table.append(make_points_df(spark, 8))
    for _ in range(2):
        auto_compact(table)
    assert (
        table.version().number,
        len(get_data_file_paths(table)),
        table.read().count(),
    ) == (1, 1, 8)


def test_clustering_enables_data_skipping_for_multi_column_range_filter(spark, table):
    def count_files_to_scan():
        return (
            file_ranges(table, ["x", "y"]).filter("min_x < 100 AND max_y > 900").count()
        )

    df = make_points_df(spark, 8000, files=16)
    table.append(df)
    assert count_files_to_scan() == 16
    assert cluster(table, ["x", "y"], min_files=16).files_after == 16
    assert count_files_to_scan() <= 3
    assert_rows_equal(table.read(), df)


def test_clustering_is_incremental_unless_columns_change(spark, table):
    table.append(make_points_df(spark, 8000))
    target_bytes = cluster(table, ["x", "y"], min_files=2).bytes_after // 2
    clustered_files = get_data_file_paths(table)
    table.append(make_points_df(spark, 40))
    assert cluster(table, ["x", "y"], target_bytes).files_after == 3
    assert clustered_files < get_data_file_paths(table)
    cluster(table, ["y", "id"], target_bytes)
    assert not clustered_files & get_data_file_paths(table)
    assert table.row_count() == table.read().count() == 8040


def test_clustering_splits_skewed_key_across_files(spark, table):
    skewed_cols = {
        name: F.when(F.col("id") % 2 == 0, 7).otherwise(F.col(name))
        for name in ("x", "y")
    }
    table.append(make_points_df(spark, 8000, files=1).withColumns(skewed_cols))
    cluster(table, ["x", "y"], min_files=16)
    assert file_ranges(table, []).agg(F.max("row_count")).first()[0] < 1000


def test_clustering_applies_z_order_within_each_partition(spark, table):
    df = make_points_df(spark, 2000).withColumn("even", F.col("id") % 2 == 0)
    table.append(df, partition_by=["even"])
    assert cluster(table, ["x"]).files_after == 2
    actual = [row.x for row in table.read().filter("even").collect()]
    assert actual == sorted(row.x for row in df.filter("even").collect())


def test_clustering_handles_nulls_constants_and_empty_tables(spark, table):
    df = create_df(
        spark,
        "a string, b double, c int",
        [(None, float("nan"), 1), (None, None, 1)] * 3,
    )
    table.create(df.schema)
    cluster(table, df.columns)
    table.append(df)
    cluster(table, df.columns)
    assert_rows_equal(table.read(), df)


def test_clustered_transactions_preserve_rows_and_limit_file_range_overlap(
    spark, data_dir
):
    clustered_df = queries.clustered_transactions(spark, data_dir)
    assert_rows_equal(
        clustered_df.drop("file_name"),
        read_dataset(spark, data_dir, "transactions_silver"),
    )
    rows_by_file = defaultdict(list)
    for row in clustered_df.collect():
        rows_by_file[row.file_name].append(row)
    row_counts = [len(rows) for rows in rows_by_file.values()]
    assert len(rows_by_file) >= 16 and max(row_counts) <= 4 * mean(row_counts)
    for column in queries.CLUSTER_COLUMNS:
        values_per_file = [
            {row[column] for row in rows} - {None} for rows in rows_by_file.values()
        ]
        ranges = [(min(values), max(values)) for values in values_per_file if values]
        overlap_counts = [
            sum(low <= v <= high for low, high in ranges)
            for v in set().union(*values_per_file)
        ]
        assert mean(overlap_counts) <= 0.5 * len(rows_by_file)


def test_clustering_preserves_edge_case_rows(spark, odd_dir):
    clustered_df = queries.clustered_transactions(spark, odd_dir)
    assert_rows_equal(
        clustered_df.drop("file_name"),
        read_dataset(spark, odd_dir, "transactions_silver"),
    )


def test_aggregated_file_ranges_match_table_statistics(spark, any_dir):
    ranges_df = queries.clustered_file_ranges(spark, any_dir)
    transactions_df = read_dataset(spark, any_dir, "transactions_silver")
    assert_rows_equal(
        ranges_df.selectExpr(
            "sum(row_count)", "min(min_merchant_id)", "max(max_transaction_date)"
        ),
        transactions_df.selectExpr(
            "count(*)", "min(merchant_id)", "max(transaction_date)"
        ),
    )


@pytest.fixture
def rewritten_daily(spark, table):
    for day in range(3):
        table.overwrite(make_points_df(spark, day + 1, files=1), at=START + day * DAY)
    return table


def test_vacuum_expires_versions_superseded_before_retention_cutoff(rewritten_daily):
    table = rewritten_daily
    initial_files = get_data_file_paths(rewritten_daily, 0)
    assert not vacuum(table, 24, at=START + 2 * DAY).expired
    report = vacuum(table, 24, at=START + 3 * DAY)
    assert (list(report.expired), get_cleanup_paths(report)) == ([0], initial_files)
    assert not any(map(table.storage.exists, initial_files))
    assert table.read(1).count() == 2
    for operation in (table.read, table.restore):
        with pytest.raises(ExpiredVersionError):
            operation(0)
    rerun_report = vacuum(table, 24, at=START + 3 * DAY)
    assert not (rerun_report.expired or rerun_report.deleted)


def test_vacuum_retains_latest_version_and_its_restored_files(rewritten_daily):
    rewritten_daily.restore(0, at=START + 3 * DAY)
    assert list(vacuum(rewritten_daily, 0, at=START + 999 * DAY).expired) == [0, 1, 2]
    assert rewritten_daily.read().count() == 1


def test_vacuum_dry_run_does_not_modify_table(rewritten_daily):
    report = vacuum(rewritten_daily, 0, at=START + 9 * DAY, dry_run=True)
    assert (report.released, report.deleted, rewritten_daily.read(0).count()) == (
        2,
        0,
        1,
    )


def test_vacuum_releases_but_does_not_delete_files_from_previous_run(
    spark, rewritten_daily
):
    reopened_table = VersionedTable(spark, rewritten_daily.location)
    report = vacuum(reopened_table, 0, at=START + 9 * DAY)
    assert (report.released, report.deleted) == (2, 0)
    assert all(
        map(reopened_table.storage.exists, get_cleanup_paths(report, deleted=False))
    )
    released_files = spark.read.parquet(report.listing).collect()
    assert {file.path for file in released_files} == get_data_file_paths(
        reopened_table, 0
    ) | get_data_file_paths(reopened_table, 1)
    with pytest.raises(TableError):
        reopened_table.delete_own([released_files[0].folder])


def test_vacuum_deletes_orphan_files_but_retains_in_progress_writes(spark, table):
    (orphan_file,) = list_files(
        spark, table.write_files(make_points_df(spark, 1, files=1)).folders
    ).collect()
    base_version = table.append(make_points_df(spark, 2))
    uncommitted_content = table.write_files(make_points_df(spark, 3))
    assert get_cleanup_paths(vacuum(table)) == {orphan_file.path}
    table.commit(base_version, base_version.content.plus(uncommitted_content), "append")
    assert table.read().count() == 5


def test_vacuum_retains_referenced_files_in_partially_replaced_directory(spark, table):
    df = make_points_df(spark, 40).withColumn("part", F.floor(F.col("id") / 10))
    table.append(df, partition_by=["part"], at=START)
    replace_where(table, F.col("id") == 0, df.limit(0), at=START)
    assert vacuum(table, 0, at=START + DAY).deleted == 1
    assert_rows_equal(table.read(), df.filter("id > 0"))


def test_vacuum_never_deletes_or_releases_external_files(spark, table, tmp_path):
    make_points_df(spark, 4).write.parquet(str(tmp_path / "given"))
    table.adopt(str(tmp_path / "given"), at=START)
    compact(table, at=START)
    report = vacuum(table, 0, at=START + DAY)
    assert (list(report.expired), report.deleted, report.released) == ([0], 0, 0)


def test_deep_clone_is_readable_after_source_is_vacuumed(spark, warehouse, table):
    backup = warehouse.table("backup")
    backup.append(create_df(spark, "other string", [("replaced",)]), at=START)
    table.append(make_points_df(spark, 5), at=START)
    assert clone(table, backup, deep=True).details["source_version"] == "0"
    table.overwrite(make_points_df(spark, 1), at=START)
    assert vacuum(table, 0, at=START + DAY).deleted
    assert_rows_equal(backup.read(), make_points_df(spark, 5))


def test_vacuum_retains_files_shared_with_shallow_clones_until_unreferenced(
    spark, warehouse, table
):
    direct_clone = warehouse.table("copy")
    nested_clone = warehouse.table("copy_of_copy")
    table.append(make_points_df(spark, 5), at=START)
    shared_files = get_data_file_paths(table)
    clone(table, direct_clone, at=START)
    clone(direct_clone, nested_clone, at=START)
    assert get_data_file_paths(nested_clone) == shared_files

    table.overwrite(make_points_df(spark, 1), at=START)
    direct_clone.overwrite(make_points_df(spark, 2), at=START)
    nested_clone.append(make_points_df(spark, 3), at=START)
    for tbl in (direct_clone, table):
        assert not vacuum(tbl, 0, at=START + DAY).deleted
    assert [tbl.read().count() for tbl in (table, direct_clone, nested_clone)] == [
        1,
        2,
        8,
    ]

    nested_clone.overwrite(make_points_df(spark, 1), at=START)
    assert not shared_files & get_cleanup_paths(vacuum(nested_clone, 0, at=START + DAY))
    assert get_cleanup_paths(vacuum(table, 0, at=START + DAY)) == shared_files


def test_table_stats_describe_only_latest_version(spark, table, tmp_path):
    table.overwrite(make_points_df(spark, 9), at=START)
    df = make_points_df(spark, 4, files=1).withColumn("odd", F.col("id") % 2)
    table.overwrite(
        df, partition_by=["odd"], at=START + DAY, properties={"owner": "sales"}
    )
    expected = {
        "created_at": START,
        "last_modified": START + DAY,
        "row_count": 4,
        "num_partitions": 2,
        "num_files": 2,
        "size_in_bytes": sum(
            file.stat().st_size for file in tmp_path.rglob("odd=*/*.parquet")
        ),
        "properties": {"owner": "sales"},
    }
    stats = table_stats(table)
    assert {name: stats[name] for name in expected} == expected


def test_maintenance_reports_each_table_and_fails_fast(spark, warehouse):
    for name in ("first", "last"):
        warehouse.table(name).append(make_points_df(spark, 20), at=START)
        warehouse.table(name).overwrite(make_points_df(spark, 40), at=START + DAY)
    policies = {
        "first": MaintenancePolicy(["x", "y"]),
        "last": MaintenancePolicy(retain_hours=720),
    }
    report_df = maintain(warehouse, policies, START + 10 * DAY)
    assert_rows_equal(
        report_df.select(
            "table_name", "row_count", "files_before", "num_files", "versions_expired"
        ),
        [("first", 40, 4, 1, 1), ("last", 40, 4, 1, 0)],
    )
    with pytest.raises(MaintenanceError, match="missing"):
        maintain(
            warehouse, {"missing": MaintenancePolicy(), "last": MaintenancePolicy()}
        )
    assert warehouse.table("last").version().number == 2
