"""End-to-end CLI tests, from file ingestion to table restore."""

import json

import pytest

from lakekit.cli import main
from lakekit.sources.datasets import dataset_path
from tests.support import assert_rows_equal, make_labelled_features, write_landing_file


@pytest.fixture
def lakekit(warehouse, capsys):
    """Provide a CLI runner that checks the exit code and returns the parsed JSON Lines output."""

    def run_command(command, *extra_args, exit_code=0):
        argv = [
            "--warehouse",
            warehouse.location,
            *command.split(),
            *map(str, extra_args),
        ]
        assert main(argv) == exit_code
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_feed_is_ingested_merged_and_validated(lakekit, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    suite_path = tmp_path / "suite.json"
    for day, amount in enumerate((1.005, 2)):
        write_landing_file(
            landing_dir,
            f"{day}.json",
            {"id": "a", "amount": amount},
            {"id": "b", "amount": -1},
        )
        lakekit("ingest --once --rule", "amount=amount >= 0", landing_dir, "orders")
        lakekit("merge orders_bronze orders_silver --keys id --tracked amount")
    versions_df = (
        warehouse.table("orders_silver")
        .read()
        .selectExpr("string(amount)", "_is_current")
    )
    assert_rows_equal(versions_df, [("1.01", False), ("2.00", True)])

    suite_path.write_text(
        '[{"expectation": "expect_column_values_to_be_unique", "column": "id"}]'
    )
    lakekit("check orders_silver --fail-on-error --suite", suite_path, exit_code=1)
    check_current_command = (
        "check orders_silver --current-only --time-column _valid_from"
    )
    (report,) = lakekit(check_current_command, "--suite", suite_path)
    assert (report["pass_rate"], report["is_fresh"]) == (1, True)
    lakekit("failures orders_silver failed --suite", suite_path)
    lakekit("publish failed --schema reviews")
    assert_rows_equal(
        warehouse.spark.sql("SELECT id, _check_no FROM reviews.failed"), [("a", 1)] * 2
    )
    assert lakekit("replay orders --rule", "amount=amount >= -1") == [{"released": 2}]


def test_tables_are_profiled_cloned_maintained_and_restored(spark, lakekit, warehouse):
    warehouse.table("numbers").append(spark.range(10, numPartitions=3))
    assert lakekit("profile numbers")[0]["mean_value"] == 4.5
    lakekit("clone numbers backup --deep")
    assert lakekit("maintain numbers --cluster-by id")[0]["num_files"] == 1
    lakekit("restore numbers --version 0")
    lakekit("restore numbers --as-of 2001-01-01T00:00+02:00", exit_code=1)
    history = lakekit("history numbers --limit 2")
    assert [row["operation"] for row in history] == ["restore", "cluster"]
    assert [row["row_count"] for row in lakekit("stats numbers backup")] == [10, 10]
    (report,) = lakekit("vacuum numbers --retain-hours 0")
    assert (report["expired"], report["released"]) == ([0, 1], 1)


@pytest.mark.parametrize(
    "command, dataset, settings",
    [
        ("stream-merge", "events_bronze", "--keys id --tracked status"),
        ("stream-dedup", "events_bronze", ""),
        ("stream-monitor", "events_bronze", "--rule amount=amount>=0"),
        ("stream-revenue", "transactions_bronze", ""),
        ("stream-kpis", "transactions_silver", "--snapshot-date 2025-06-30"),
    ],
)
def test_stream_commands_process_available_files(
    lakekit, warehouse, odd_dir, command, dataset, settings
):
    lakekit(
        command, dataset_path(odd_dir, dataset), "target", "--once", *settings.split()
    )
    version = warehouse.table("target").version()
    assert version.content.row_count > 0 and list(version.batches.values()) == [0]


def test_trained_model_gives_same_batch_and_streaming_scores(
    spark, lakekit, warehouse, tmp_path
):
    make_labelled_features(spark, 300).write.parquet(str(tmp_path / "signals"))
    lakekit("adopt signals", tmp_path / "signals")
    assert lakekit("train signals --trials 1")[0]["model_version"] == 1
    lakekit("score signals scores")
    lakekit("stream-score --once", tmp_path / "signals", "live_scores")
    batch_df, stream_df = (
        warehouse.table(name).read() for name in ("scores", "live_scores")
    )
    assert batch_df.filter("score BETWEEN 0 AND 1").count() == 300
    assert_rows_equal(stream_df, batch_df.select(stream_df.columns))
