"""Tests for SCD Type 2 merges and the silver job."""

import random
from collections import Counter, namedtuple
from dataclasses import asdict, replace
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakekit.functions.hashing import fingerprint
from lakekit.maintenance.job import MaintenancePolicy, maintain
from lakekit.operators.scd2 import MergeSpec, apply_changes
from lakekit.silver import queries, sql
from lakekit.silver.audit import find_invalid_histories
from lakekit.silver.backlog import iter_batch_cutoffs
from lakekit.silver.job import NIGHTLY_DELAY, SilverJob
from lakekit.silver.merge import merge_into
from tests.support import (
    Crash,
    assert_matches_sql,
    assert_rows_equal,
    at,
    crash,
    parametrize_queries,
    create_df,
    get_data_file_paths,
)

DAY = timedelta(days=1)
START = at("2025-06-01")

Record = namedtuple("Record", "id state age arrival")
Version = namedtuple("Version", [*Record._fields, "start", "end", "current"])
RECORD_SCHEMA = "id string, state string, age int, arrival int"
VERSION_SCHEMA = f"{RECORD_SCHEMA}, _valid_from timestamp_ntz, _valid_to timestamp_ntz, _is_current boolean"
SPEC = MergeSpec(["id"], ["state"], latest_by=["arrival"])


@parametrize_queries(
    {
        queries.latest_events: sql.LATEST_EVENTS,
        queries.standardized_events: sql.STANDARDIZED_EVENTS,
        queries.parsed_signup_dates: sql.PARSED_SIGNUP_DATES,
        queries.event_checksums: sql.EVENT_CHECKSUMS,
        queries.transactions_as_of: sql.TRANSACTIONS_AS_OF,
        queries.broken_customer_histories: sql.INVALID_CUSTOMER_HISTORIES,
        queries.next_event_batch: sql.NEXT_EVENT_BATCH,
        queries.first_event_load: sql.INITIAL_EVENT_LOAD,
        queries.merged_events: sql.MERGED_EVENTS,
        queries.merged_events_in_sender_order: sql.MERGED_EVENTS_BY_UPDATE_TIME,
        queries.rebuilt_event_history: sql.REBUILT_EVENT_HISTORY,
        queries.customer_product_versions: sql.CUSTOMER_PRODUCT_VERSIONS,
        queries.merged_customers: sql.MERGED_CUSTOMERS,
        queries.merged_transactions: sql.MERGED_TRANSACTIONS,
        queries.transaction_merge_counts: sql.TRANSACTION_MERGE_COUNTS,
        queries.caught_up_transactions: sql.CAUGHT_UP_TRANSACTIONS,
        queries.reloaded_transactions: sql.RELOADED_TRANSACTIONS,
    }
)
def test_queries_match_reference_sql(spark, any_dir, query, statement):
    assert_matches_sql(query(spark, any_dir), statement, any_dir)


def run_reference_merge(versions, records, spec, run_time):
    """Run an SCD2 merge in plain Python and return the resulting versions and merge counts."""
    valid_records = sorted(
        (record for record in records if record.id), key=lambda record: record.arrival
    )
    latest_by_id = {record.id: record for record in valid_records}
    counts = Counter(
        source_rows=len(records),
        rejected_rows=len(records) - len(valid_records),
        superseded_rows=len(valid_records) - len(latest_by_id),
    )
    versions = list(versions)
    for record in latest_by_id.values():
        matches = {
            index: v
            for index, v in enumerate(versions)
            if v.current and v.id == record.id
        }
        if spec.stale_by and any(
            (v.age or 0) > (record.age or 0) for v in matches.values()
        ):
            counts["stale"] += 1
            continue
        changed_indices = [
            index for index, version in matches.items() if version.state != record.state
        ]
        for index in changed_indices:
            versions[index] = versions[index]._replace(end=run_time, current=False)
        counts["closed"] += len(changed_indices)
        if len(changed_indices) < len(matches):
            counts["unchanged"] += 1
        else:
            counts["updated" if matches else "inserted"] += 1
            versions.append(Version(*record, run_time, None, True))
    return versions, counts + Counter(target_rows=len(versions))


@pytest.mark.parametrize("stale_by", [None, "age"])
def test_merge_matches_python_reference(spark, warehouse, either_join, stale_by):
    rng = random.Random(4)
    spec = replace(SPEC, stale_by=stale_by)

    def generate_records(count, ids):
        value_pools = (
            [None, "", *map(str, ids)],
            ["a", "A", "", None],
            [None, 1, 2, 3],
        )
        return [
            Record(*map(rng.choice, value_pools), arrival) for arrival in range(count)
        ]

    existing_records = generate_records(150, range(10, 70))
    versions = [
        Version(*record, START, None, rng.random() < 0.7) for record in existing_records
    ]
    table = warehouse.table("versions")
    table.append(create_df(spark, VERSION_SCHEMA, versions).repartition(3), at=START)
    for run_time, ids in (
        (START + DAY, range(40, 99)),
        (START + 2 * DAY, range(20, 50)),
    ):
        records = generate_records(80, ids)
        versions, expected_counts = run_reference_merge(
            versions, records, spec, run_time
        )
        counts = merge_into(
            table, create_df(spark, RECORD_SCHEMA, records), spec, run_time
        )
        assert Counter(asdict(counts)) == expected_counts
    assert_rows_equal(table.read().drop("_checksum"), versions)
    assert table.read().filter(
        F.col("_checksum") == fingerprint(["state"])
    ).count() == len(versions)
    assert table.row_count() == len(versions)


_IDS = st.sampled_from("abc")
_STATES = st.sampled_from(["x", "y", None])


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(_IDS, _STATES, st.booleans())), st.dictionaries(_IDS, _STATES)
)
def test_apply_changes_on_dataframe_matches_python_reference(spark, existing, incoming):
    versions = [
        Version(key, state, 1, 1, START, None, current)
        for key, state, current in existing
    ]
    records = [Record(key, state, 2, 2) for key, state in incoming.items()]
    target_df = create_df(spark, VERSION_SCHEMA, versions)
    source_df = create_df(spark, RECORD_SCHEMA, records)
    expected, _ = run_reference_merge(versions, records, SPEC, START + DAY)
    assert_rows_equal(
        apply_changes(target_df, source_df, SPEC, START + DAY).drop("_checksum"),
        expected,
    )


def test_merge_is_idempotent_and_rewrites_only_affected_files(spark, warehouse):
    table = warehouse.table("versions")
    for key, state in (("a", "x"), ("b", "x"), ("b", "y"), ("b", "y")):
        counts = merge_into(
            table, create_df(spark, RECORD_SCHEMA, [(key, state, 1, 1)]), SPEC, START
        )
    assert (table.version().number, counts.unchanged, counts.target_rows) == (2, 1, 3)
    assert get_data_file_paths(table, 1) & get_data_file_paths(
        table, 2
    ) == get_data_file_paths(table, 0)


def test_files_stay_clustered_by_key_after_merge_and_maintenance(
    spark, warehouse, tmp_path, many_partitions
):
    columns = ("id", "'loaded' AS state", "hash(id) AS age", "0 AS arrival")
    spark.range(200_000).selectExpr(*columns).repartition(8).write.parquet(
        str(tmp_path / "given")
    )
    source_df = spark.read.parquet(str(tmp_path / "given"))
    table = warehouse.table("versions")
    spec = replace(SPEC, tracked=["state", "age"])
    merge_into(
        table, source_df.selectExpr("*", "sha2(string(id), 256) AS note"), spec, START
    )
    for state, first_id in (("merged", 199_950), ("maintained", 70_000)):
        paths_before = get_data_file_paths(table)
        changes_df = source_df.filter(F.col("id").between(first_id, first_id + 49))
        counts = merge_into(
            table, changes_df.withColumn("state", F.lit(state)), spec, START
        )
        rewritten_paths = paths_before - get_data_file_paths(table)
        assert (
            counts.closed == 50
            and len(paths_before) >= 8
            and 1 <= len(rewritten_paths) <= 2
        )
        assert all("_is_current=true" in path for path in rewritten_paths)
        maintain(warehouse, {"versions": MaintenancePolicy(["age", "state"])})
    assert table.read().count() == table.row_count() == 200_100


def test_merge_rejects_invalid_or_lossy_casts_without_closing_versions(
    spark, warehouse
):
    table = warehouse.table("versions")
    spec = MergeSpec(["id"], ["n"], latest_by=["n"])
    merge_into(
        table,
        create_df(spark, "id int, n int", [(key, 1) for key in range(4)]),
        spec,
        START,
    )
    updates = [("0", 5e9), ("1", 1.5), ("02", 7.0), ("3", None), ("x", 1.0)]
    counts = merge_into(
        table, create_df(spark, "id string, n double", updates), spec, START + DAY
    )
    assert (counts.rejected_rows, counts.updated) == (3, 2)
    current_df = table.read().filter("_is_current").select("id", "n")
    assert_rows_equal(current_df, [(0, 1), (1, 1), (2, 7), (3, None)])


def test_merge_evolves_schema_when_no_rows_change(spark, warehouse):
    table = warehouse.table("versions")
    source_df = create_df(spark, RECORD_SCHEMA, [("a", "x", 1, 1)])
    merge_into(table, source_df, SPEC, START)
    merge_into(
        table, source_df.withColumn("gift", F.lit(True)).filter("age > 1"), SPEC, START
    )
    assert_rows_equal(table.read().select("id", "gift"), [("a", None)])
    assert get_data_file_paths(table) == get_data_file_paths(table, 0)


def test_sub_millisecond_change_creates_new_version(spark, warehouse):
    table = warehouse.table("versions")
    spec = MergeSpec(["id"], ["seen"], latest_by=["seen"])
    for seen_at in (START, START + timedelta(microseconds=1)):
        source_df = create_df(spark, "id int, seen timestamp_ntz", [(1, seen_at)])
        counts = merge_into(table, source_df, spec, seen_at)
    assert (counts.updated, counts.closed) == (1, 1)


@pytest.mark.parametrize(
    "size, ends", [(None, [9]), (1, [1, 2, 5, 9]), (3, [2, 9]), (5, [5, 9]), (99, [9])]
)
def test_batch_cutoffs_keep_tied_timestamps_in_same_batch(spark, size, ends):
    rows = [(START + day * DAY,) for day in (9, 2, 2, 1, 5, 2)]
    backlog_df = create_df(spark, "_ingestion_timestamp timestamp_ntz", rows)
    assert list(iter_batch_cutoffs(backlog_df, size)) == [
        START + day * DAY for day in ends
    ]
    assert not list(iter_batch_cutoffs(backlog_df.limit(0), size))


@pytest.fixture
def job(spark, warehouse):
    """Return a silver job over three days of bronze rows in which one record changes and reverts."""
    schema = "id string, amount double, _ingestion_timestamp timestamp_ntz, _ingestion_date date"
    events = [
        ("a", 1, 0),
        ("b", 5, 0),
        (None, 0, 0),
        ("a", 2, 1),
        ("b", 5.001, 1),
        ("a", 1, 2),
    ]
    rows = [
        (key, amount, START + day * DAY, START.date() + day * DAY)
        for key, amount, day in events
    ]
    bronze = warehouse.table("bronze")
    bronze.append(create_df(spark, schema, rows), partition_by=["_ingestion_date"])
    spec = MergeSpec(["id"], ["amount"], latest_by=["_ingestion_timestamp"])
    return SilverJob(bronze, warehouse.table("silver"), spec, batch_size=2)


def test_nightly_catch_up_matches_full_rebuild(job):
    run_times = (START + day * DAY + NIGHTLY_DELAY for day in range(3))
    assert [counts.source_rows for counts in job.catch_up(lambda: next(run_times))] == [
        3,
        2,
        1,
    ]
    incremental_df = job.versions()
    assert (
        incremental_df.count() == 4
        and find_invalid_histories(incremental_df, ["id"]).isEmpty()
    )
    job.rebuild()
    assert_rows_equal(job.versions().select(incremental_df.columns), incremental_df)
    assert (job.mark.read(), job.run(), job.catch_up()) == (START + 2 * DAY, None, [])


def test_crash_before_commit_or_watermark_update_causes_no_loss_or_duplicates(job):
    job.run(START)
    for obj, method, day, row_count in (
        (job.target, "commit", 1, 2),
        (job.mark, "store", 2, 3),
    ):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Crash):
            patch.setattr(obj, method, crash)
            job.run(START + day * DAY)
        assert (job.mark.read(), job.versions().count()) == (START, row_count)
    assert job.run(START + 3 * DAY).added == 0
    assert job.mark.read() == START + DAY
    assert_rows_equal(
        job.versions().select("_valid_from"), [(START,), (START,), (START + 2 * DAY,)]
    )


def test_watermark_tracks_restored_table_version(job):
    def catch_up(first_day):
        run_times = (START + day * DAY + NIGHTLY_DELAY for day in range(first_day, 3))
        return len(job.catch_up(lambda: next(run_times)))

    catch_up(0)
    expected_df = job.versions()
    # Version 3 is created by restoring version 0.
    for version_number, days in ((0, 0), (2, 2), (3, 0)):
        job.target.restore(version_number)
        assert job.mark.read() == START + days * DAY
    assert (catch_up(1), job.run()) == (2, None)
    assert_rows_equal(job.versions(), expected_df)


def test_empty_batch_does_not_create_table(job):
    assert job.run(before=START) is None
    assert (job.target.latest(), job.mark.read(), job.versions().count()) == (
        None,
        None,
        0,
    )
