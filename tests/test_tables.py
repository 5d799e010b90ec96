"""Tests for versioned tables: writes, time travel and row replacement."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakekit.operators.joins import KeySet
from lakekit.sources import ranges
from lakekit.sources.catalog import publish_view
from lakekit.sources.table import (
    ConcurrentWriteError,
    NoSuchVersionError,
    VersionedTable,
)
from lakekit.sources.updates import replace_keys, replace_where
from lakekit.sources.versions import Batch
from tests.support import assert_rows_equal, at, create_df, get_data_file_paths

SCHEMA = "id int, part string"


@pytest.fixture
def table(warehouse):
    return warehouse.table("shop.orders")


@pytest.fixture
def three_versions(spark, table):
    table.append(create_df(spark, SCHEMA, [(1, "a")]), at=at("2025-01-01"))
    table.append(
        create_df(spark, SCHEMA, [(1, "a"), (None, None)]), at=at("2025-02-01")
    )
    table.overwrite(create_df(spark, "other boolean", [(True,)]), at=at("2025-03-01"))
    return table


def test_time_travel_by_version_and_timestamp(spark, three_versions):
    reopened_table = VersionedTable(spark, three_versions.location)
    assert_rows_equal(reopened_table.read(), [(True,)])
    assert_rows_equal(reopened_table.read(1), [(1, "a"), (1, "a"), (None, None)])
    assert_rows_equal(reopened_table.read(as_of=at("2025-01-31 23:59")), [(1, "a")])
    assert reopened_table.number_at(at("2025-02-01")) == 1


def test_restore_creates_new_version_and_prefers_version_number_over_timestamp(
    three_versions,
):
    three_versions.restore(0, as_of=at("2025-02-15"), at=at("2025-04-01"))
    assert_rows_equal(three_versions.read(), [(1, "a")])
    assert_rows_equal(three_versions.read(2), [(True,)])
    history_df = three_versions.history(limit=3)
    assert_rows_equal(
        history_df.select(
            "version", "position", "operation", "rows_added", "row_count", "num_files"
        ),
        [
            (3, 1, "restore", 0, 1, 1),
            (2, 2, "overwrite", 1, 1, 1),
            (1, 3, "append", 2, 3, 2),
        ],
    )


def test_restore_requires_existing_version(three_versions):
    for kwargs in ({"number": 3}, {"number": -1}, {"as_of": at("2024-12-31")}):
        with pytest.raises(NoSuchVersionError):
            three_versions.restore(**kwargs)
    with pytest.raises(ValueError):
        three_versions.restore()
    assert three_versions.version().number == 2


def test_distinguishes_missing_table_from_corrupt_table(spark, table):
    assert table.latest() is None
    with pytest.raises(NoSuchVersionError):
        table.read()
    # Simulate a corrupt history record with a deliberately truncated Parquet file.
    table.storage.publish(
        table.control_folder(f"history/{0:012d}.parquet"), b"PAR1 cut off"
    )
    with pytest.raises(ValueError):
        table.latest()


def test_control_record_sequence_is_consistent_across_instances(warehouse):
    writer, reader = (warehouse.records("runs", "number int") for _ in range(2))
    assert reader.rows().isEmpty()
    for number in range(20):
        assert len(warehouse.records("runs", "number int")) == number
        writer.append({"number": number})
        if number % 7 == 0:
            assert reader.last() == {"number": number}
    with pytest.raises(FileExistsError):
        reader.append({"number": -1}, 19)
    assert_rows_equal(reader.rows(), [(number,) for number in range(20)])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(3))
    failing_df = spark.range(100).select(
        F.when(F.col("id") == 99, F.raise_error("no")).cast("bigint")
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df.toDF("id"))
    assert (table.version().number, table.read().count()) == (0, 3)


def test_overwrite_can_read_from_same_table(spark, table):
    table.append(spark.range(3))
    table.overwrite(table.read().filter("id > 0"))
    assert_rows_equal(table.read(), [(1,), (2,)])


def test_commit_on_stale_version_raises_concurrent_write_error(spark, table):
    base_version = table.append(spark.range(1))
    staged_files = table.write_files(spark.range(5))
    VersionedTable(spark, table.location).append(spark.range(2))
    with pytest.raises(ConcurrentWriteError):
        table.commit(base_version, staged_files, "overwrite")
    assert table.read().count() == 3


def test_append_evolves_nested_schema_but_rejects_type_changes(spark, table):
    table.append(
        create_df(spark, "id int, device struct<kind: string>", [(1, {"kind": "pos"})])
    )
    new_schema = "device struct<new: boolean>, note string"
    table.append(create_df(spark, new_schema, [({"new": True}, "hello")]))
    assert_rows_equal(
        table.read().select("id", "device.*", "note"),
        [(1, "pos", None, None), (None, None, True, "hello")],
    )
    with pytest.raises(TypeError, match="id is string"):
        table.append(create_df(spark, "id string", [("x",)]))


def test_append_is_idempotent_for_replayed_batches(spark, table):
    for batch in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("b", 0),
        Batch("a", 1),
        Batch("a", 0),
    ):
        table.append(spark.range(1), batch=batch)
    assert (table.row_count(), table.read().count()) == (3, 3)


def test_empty_append_creates_version_without_files(spark, table):
    version = table.append(spark.range(5).filter("id > 9"))
    assert (version.number, version.content.file_count, table.read().columns) == (
        0,
        0,
        ["id"],
    )


def test_multi_file_write_is_recorded_as_single_folder(spark, table):
    content = table.append(spark.range(40, numPartitions=20)).content
    assert (
        len(content.folders),
        content.file_count,
        len(get_data_file_paths(table)),
    ) == (1, 20, 20)


def test_adopted_files_are_pinned_and_not_modified(spark, table, tmp_path):
    external_dir = str(tmp_path / "given [1]")
    df = create_df(spark, SCHEMA, [(1, "a"), (2, "b")])
    df.write.partitionBy("part").parquet(external_dir)
    table.adopt(external_dir)
    df.write.partitionBy("part").mode("append").parquet(external_dir)
    paths_before = set(Path(external_dir).rglob("*"))
    replace_where(table, F.col("part") == "a", create_df(spark, SCHEMA, [(3, "a")]))
    assert_rows_equal(table.read(), [(3, "a"), (2, "b")])
    assert set(Path(external_dir).rglob("*")) == paths_before


def test_replace_where_rewrites_only_files_with_matching_rows(spark, table):
    special_chars = "a/b=c %20:é"
    rows = [
        (1, special_chars),
        (None, special_chars),
        (2, "kept"),
        (1, None),
        (3, None),
    ]
    table.append(create_df(spark, SCHEMA, rows), partition_by=["part"])
    version = replace_where(
        table, F.col("id") == 1, create_df(spark, SCHEMA, [(9, "new")])
    )
    assert_rows_equal(
        table.read(), [(None, special_chars), (2, "kept"), (3, None), (9, "new")]
    )
    (unchanged_path,) = get_data_file_paths(table, 0) & get_data_file_paths(table)
    assert "part=kept" in unchanged_path
    assert (version.rows_added, version.content.row_count) == (1, 4)


def test_replace_keys_replaces_all_matching_rows_and_preserves_null_keys(spark, table):
    table.append(create_df(spark, SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (None, "d")]))
    updates_df = create_df(spark, SCHEMA, [(1, "x"), (5, "y")])
    replace_keys(table, KeySet.of(updates_df, ["id"]), updates_df)
    assert_rows_equal(table.read(), [(1, "x"), (5, "y"), (2, "c"), (None, "d")])
    assert table.row_count() == 4


def test_key_range_matches_invalid_utf8_strings(spark):
    keys_df = create_df(spark, "id binary", [(b"\x80",), (b"\xff",)]).selectExpr(
        "string(id) AS id"
    )
    assert KeySet.of(keys_df, ["id"]).matching(keys_df).count() == 2
    assert KeySet.of(keys_df.limit(0), ["id"]).matching(keys_df).count() == 0


def test_table_name_resolves_in_warehouse_before_catalog(spark, warehouse):
    spark.range(2).createOrReplaceTempView("`in-catalog`")
    assert warehouse.read("in-catalog").count() == 2
    warehouse.table("in-catalog").append(spark.range(5))
    assert warehouse.read("in-catalog").count() == 5
    with pytest.raises(NoSuchVersionError, match="shop.silver.missing"):
        warehouse.read("shop.silver.missing")


@pytest.mark.parametrize("name", ["", "../other", "a/b", "a..b", "_control"])
def test_table_name_validation_prevents_path_traversal(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table(name)


def test_version_folder_count_is_bounded_regardless_of_file_count(
    spark, table, many_partitions, monkeypatch
):
    monkeypatch.setattr(ranges, "MAX_RANGES", 2)
    assert table.overwrite(spark.range(800), sort_by=["id"]).content.file_count == 8
    replace_where(table, F.col("id") == 5, spark.range(0))
    assert len(table.version().content.folders) == 2
    assert len(get_data_file_paths(table, 0) & get_data_file_paths(table)) == 4
    assert table.read().count() == table.row_count() == 799


def test_sql_view_reads_last_published_version(spark, table):
    def publish_and_read():
        publish_view(table, "shop")
        return spark.sql("SELECT * FROM shop.orders")

    df = create_df(spark, SCHEMA, [(1, "a"), (2, None)])
    table.create(df.schema, partition_by=["part"])
    assert publish_and_read().dtypes == df.dtypes and publish_and_read().isEmpty()
    table.append(df)
    assert_rows_equal(publish_and_read(), df)
    assert table.version().operation == "append"
    replace_where(table, F.col("part") == "a", create_df(spark, SCHEMA, [(3, "b")]))
    assert_rows_equal(spark.table("shop.orders"), df)
    assert_rows_equal(publish_and_read(), [(3, "b"), (2, None)])
