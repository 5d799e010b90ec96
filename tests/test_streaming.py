"""Tests for streaming jobs with out-of-order input, a restart per batch and one injected crash."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakekit.fraud.model import Trainer, TreeParams
from lakekit.gold.kpis import operational_kpis
from lakekit.gold.sql import OPERATIONAL_KPIS
from lakekit.operators.scd2 import MergeSpec
from lakekit.retail import EVENT_RULES, SNAPSHOT_DATE
from lakekit.sources.datasets import read_dataset
from lakekit.sources.feeds import read_file_stream
from lakekit.sources.table import VersionedTable
from lakekit.streaming.kpis import maintain_kpis
from lakekit.streaming.monitor import monitor_quality
from lakekit.streaming.redeliveries import drop_redeliveries
from lakekit.streaming.revenue import maintain_daily_revenue
from lakekit.streaming.scoring import score_stream
from lakekit.streaming.versions import maintain_versions
from tests.support import (
    Crash,
    assert_matches_sql,
    assert_rows_equal,
    at,
    create_df,
    make_labelled_features,
    get_data_file_paths,
)


class CrashingTable(VersionedTable):
    """Table that raises Crash just before or just after committing its first micro-batch."""

    def __init__(self, spark, location, when):
        super().__init__(spark, location)
        self.when = when

    def commit(self, *args, batch=None, **kwargs):
        if batch and self.when == "before":
            raise Crash
        version = super().commit(*args, batch=batch, **kwargs)
        if batch:
            raise Crash
        return version


@pytest.fixture(params=["before", "after"])
def deliver(spark, warehouse, request):
    """Provide a job runner that returns a table snapshot per batch, crashing once on the second."""
    input_dir, checkpoint, location = map(
        warehouse.folder, ("arrivals", "checkpoint", "target")
    )

    def run_batches(job, *batches):
        def run_stream(target):
            stream_df = read_file_stream(spark, input_dir, batches[0].schema)
            job(stream_df, target, checkpoint, trigger_interval=None).awaitTermination()
            return target.read()

        snapshots = []
        for batch_df in batches:
            batch_df.write.mode("append").parquet(input_dir)
            if len(snapshots) == 1:
                with pytest.raises(StreamingQueryException, match="Crash"):
                    run_stream(CrashingTable(spark, location, request.param))
            snapshots.append(run_stream(VersionedTable(spark, location)))
        return snapshots

    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield run_batches
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def at_hour(hour):
    return at(f"2025-06-01 {hour:02d}:00")


def bronze(spark, schema, *rows):
    """Build a bronze DataFrame from tuples of column values followed by an ingestion hour."""
    timestamped_rows = [(*values, at_hour(hour)) for *values, hour in rows]
    df = create_df(
        spark, f"{schema}, _ingestion_timestamp timestamp_ntz", timestamped_rows
    )
    payload_json = F.to_json(F.struct(*df.columns[:-1]))
    return df.withColumns({"_record_hash": payload_json, "_source_file": F.lit("file")})


def test_late_arriving_row_splits_existing_version(spark, deliver):
    make_batch = partial(bronze, spark, "id int, state string")
    first_df, _, final_df = deliver(
        partial(maintain_versions, spec=MergeSpec(["id"], ["state"])),
        make_batch((1, "a", 1), (1, "a", 5), (2, None, 1), (None, "no key", 1)),
        make_batch((1, "b", 3), (1, "b", 3), (3, "x", 2)),
        make_batch((3, "y", 2), (2, None, 0)),
    )
    columns = ("id", "state", "_valid_from", "_valid_to", "_is_current")
    validity = (at_hour(1), None, True)
    assert_rows_equal(
        first_df.select(*columns), [(1, "a", *validity), (2, None, *validity)]
    )
    assert_rows_equal(
        final_df.select(*columns),
        [
            (1, "a", at_hour(1), at_hour(3), False),
            (1, "b", at_hour(3), at_hour(5), False),
            (1, "a", at_hour(5), None, True),
            (2, None, at_hour(0), None, True),
            (3, "y", at_hour(2), None, True),
        ],
    )


def test_deduplication_keeps_first_delivery(spark, deliver):
    make_batch = partial(bronze, spark, "id string")
    *_, deduplicated_df = deliver(
        partial(drop_redeliveries, identity=["id"]),
        make_batch(("a", 2), ("a", 1), ("a", 1), (None, 3)),
        make_batch(("a", 0), ("A", 4), (None, 4)),
        make_batch(("A", 9), ("", 0)),
    )
    assert_rows_equal(
        deduplicated_df.select("id", "_ingestion_timestamp"),
        [("a", at_hour(1)), (None, at_hour(3)), ("A", at_hour(4)), ("", at_hour(0))],
    )


def test_correction_retracts_previous_row_from_daily_revenue(spark, deliver):
    def make_batch(*rows):
        schema = "transaction_id int, transaction_date date, amount decimal(18,2), customer_id int"
        constant_columns = dict.fromkeys(("region", "channel", "status"), F.lit("same"))
        return bronze(spark, schema, *rows).withColumns(constant_columns)

    monday = date(2025, 6, 2)
    friday = date(2025, 6, 6)
    amount = Decimal(10)
    snapshots = deliver(
        maintain_daily_revenue,
        make_batch(
            (1, monday, amount, 7, 1),
            (2, None, None, 7, 5),
            (None, monday, amount, 7, 1),
        ),
        make_batch((1, friday, amount, 7, 2), (3, friday, amount, 7, 2)),
        make_batch((2, friday, amount, 8, 4), (4, friday, amount, 9, 4)),
    )
    expected = [
        [(monday, 1, 10, 1), (None, 1, None, 1)],
        [(friday, 2, 20, 1), (None, 1, None, 1)],
        [(friday, 3, 30, 2), (None, 1, None, 1)],
    ]
    columns = (
        "transaction_date",
        "transaction_count",
        "total_revenue",
        "unique_customers",
    )
    for snapshot_df, expected_rows in zip(snapshots, expected, strict=True):
        assert_rows_equal(snapshot_df.select(*columns), expected_rows)


def test_final_streaming_kpis_match_batch_kpis(spark, odd_dir, deliver):
    transactions_df = read_dataset(spark, odd_dir, "transactions_silver")
    current_df = transactions_df.filter("_is_current")
    has_even_hash = F.hash("*") % 2 == 0
    first_df, _, final_df = deliver(
        partial(maintain_kpis, snapshot_date=SNAPSHOT_DATE),
        transactions_df.filter("NOT _is_current"),
        current_df.filter(has_even_hash),
        current_df.filter(~has_even_hash),
    )
    internal_columns = ("_totals", "_gold_updated_at")
    assert_rows_equal(
        first_df.drop(*internal_columns), [("2025-06-30", None, 0, 0, None, None)]
    )
    assert_matches_sql(final_df.drop(*internal_columns), OPERATIONAL_KPIS, odd_dir)


def take(job, warehouse, rows):
    """Append an input batch, run the streaming job to completion and return its target table."""
    input_dir = warehouse.folder("arrivals")
    target = warehouse.table("target")
    rows.write.mode("append").parquet(input_dir)
    stream_df = read_file_stream(warehouse.spark, input_dir, rows.schema)
    job(
        stream_df, target, warehouse.checkpoint("target"), trigger_interval=None
    ).awaitTermination()
    return target


def test_streaming_kpis_reflect_snapshot_date_changes(spark, data_dir, warehouse):
    sales_df = read_dataset(spark, data_dir, "transactions_silver").filter(
        "_is_current"
    )
    bucket = F.pmod(F.hash("*"), F.lit(3))
    for batch_index, day in enumerate((15, 30, 30, 1)):
        snapshot_date = date(2025, 6, day)
        job = partial(maintain_kpis, snapshot_date=snapshot_date)
        kpis_df = take(job, warehouse, sales_df.filter(bucket == batch_index)).read()
        expected_df = operational_kpis(
            sales_df.filter(bucket <= batch_index), snapshot_date
        )
        assert_rows_equal(kpis_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize(
    "job, companion",
    [
        (
            partial(maintain_versions, spec=MergeSpec(["transaction_id"], ["amount"])),
            "sightings",
        ),
        (maintain_daily_revenue, "latest"),
    ],
)
def test_small_batch_rewrites_only_files_for_affected_keys_and_dates(
    spark, warehouse, many_partitions, job, companion
):
    def make_batch(ids, amount):
        schema = "transaction_id int, transaction_date date, amount decimal(18,2), customer_id int"
        rows = [
            (key, date(2025, 6, 1 + key // 100), Decimal(amount), 7, amount)
            for key in ids
        ]
        constant_columns = dict.fromkeys(("region", "channel", "status"), F.lit("same"))
        return bronze(spark, schema, *rows).withColumns(constant_columns)

    target = take(job, warehouse, make_batch(range(800), 1))
    paths_before = {
        table: get_data_file_paths(table)
        for table in (target, target.companion(companion))
    }
    take(job, warehouse, make_batch([750], 2))
    for table, paths in paths_before.items():
        assert len(paths) >= 8 and len(paths - get_data_file_paths(table)) <= 1
        assert paths != get_data_file_paths(table)


def test_quality_monitor_includes_late_arriving_rows_in_hourly_counts(spark, deliver):
    make_batch = partial(
        bronze, spark, "id string, event_time timestamp_ntz, amount double"
    )
    on_time_ts = at("2025-06-01 08:30")
    late_ts = at("2025-06-01 08:29:59.999999")
    *_, hourly_df = deliver(
        partial(monitor_quality, rules=EVENT_RULES),
        make_batch(("a", on_time_ts, 0.0, 9), ("", None, float("nan"), 23)),
        make_batch((" ", late_ts, 1.0, 9), (None, on_time_ts, -1.0, 9)),
    )
    assert_rows_equal(
        hourly_df, [(at_hour(9), 3, 1, 0, 1, 2, 1), (at_hour(23), 1, 1, 1, 1, 0, 0)]
    )


def test_streaming_scores_match_batch_scores(spark, deliver):
    df = make_labelled_features(spark, 200).withColumn(
        "_is_current", F.col("transaction_id") > 9
    )
    model = Trainer(df, ["risk", "noise"]).fit(TreeParams(n_estimators=2, max_depth=2))
    *_, scores_df = deliver(
        partial(score_stream, model=model),
        df.filter("noise < 0.5"),
        df.filter("noise >= 0.5"),
    )
    assert_rows_equal(
        scores_df, model.score(df.filter("_is_current")).select(scores_df.columns)
    )
