"""Tests for bronze ingestion. All records, including the malformed ones, are synthetic."""

import gzip
import json
import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from lakekit.bronze import queries, sql
from lakekit.bronze.decoders import JsonDecoder
from lakekit.bronze.fields import get_field_as_type
from lakekit.bronze.job import BronzeJob, ingest
from lakekit.bronze.replay import replay_quarantine
from lakekit.bronze.schema import describe_json_fields
from lakekit.functions.json_values import JSON_SETTINGS
from lakekit.retail import EVENT_FIELDS, EVENT_RULES
from lakekit.session import default_settings
from lakekit.sources.feeds import LineFiles
from lakekit.sources.warehouse import Warehouse
from tests.support import (
    Crash,
    assert_matches_sql,
    assert_rows_equal,
    at,
    crash,
    parametrize_queries,
    create_df,
    write_landing_file,
    get_data_file_paths,
)

VALID_EVENT = {"id": "a", "event_time": "2025-06-18T14:05:00Z", "amount": 1}


@parametrize_queries(
    {
        queries.quarantined_events: sql.QUARANTINED_EVENTS,
        queries.replayed_events: sql.REPLAYED_EVENTS,
        queries.inferred_event_fields: sql.INFERRED_EVENT_FIELDS,
        queries.ingested_activity: sql.INGESTED_ACTIVITY,
        queries.transaction_hashes: sql.TRANSACTION_HASHES,
        queries.invalid_stored_events: sql.INVALID_STORED_EVENTS,
        queries.redelivered_events: sql.REDELIVERED_EVENTS,
    }
)
def test_queries_match_reference_sql(spark, any_dir, query, statement):
    assert_matches_sql(query(spark, any_dir), statement, any_dir)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def drain(warehouse, landing):
    """Provide a function that ingests pending files and returns (bronze_df, quarantine_df)."""

    def run_ingestion(file_format="json", **kwargs):
        query = ingest(
            str(landing),
            warehouse,
            "feed",
            file_format,
            trigger_interval=None,
            **kwargs,
        )
        query.awaitTermination()
        return (
            warehouse.table("feed_bronze").read(),
            warehouse.table("feed_quarantine").read(),
        )

    return run_ingestion


def test_every_non_blank_line_is_accepted_or_quarantined(drain, landing):
    valid_json = json.dumps(VALID_EVENT)
    failed_rules_by_line = {
        valid_json: None,
        json.dumps({**VALID_EVENT, "id": " ", "amount": 0, "status": None}): None,
        '{"amount": "overruled", ' + valid_json[1:]: None,
        valid_json.replace('"id"', r'"id"'): None,
        json.dumps({**VALID_EVENT, "id": "", "amount": -0.01}): ["id", "amount"],
        valid_json.replace('"id"', '"ID"'): ["id"],
        "{}": ["id", "event_time", "amount"],
        json.dumps({**VALID_EVENT, "id": 5}): ["schema"],
        json.dumps({**VALID_EVENT, "amount": "1"}): ["schema"],
        json.dumps({**VALID_EVENT, "amount": float("nan")}): ["schema"],
        json.dumps({**VALID_EVENT, "customer_id": 1.0}): ["schema"],
        json.dumps({**VALID_EVENT, "customer_id": 2**63}): ["schema"],
        json.dumps({**VALID_EVENT, "updated_at": "2025-06-18T14:05:00+00:00"}): [
            "schema"
        ],
        valid_json[:-1]: ["schema"],
        valid_json[:-1] + ",}": ["schema"],
        f"{valid_json} trailing": ["schema"],
        f"[{valid_json}]": ["schema"],
    }
    write_landing_file(
        landing, "till/2025/06/18/events.json", *failed_rules_by_line, "", " \t"
    )
    bronze_df, quarantine_df = drain(rules=EVENT_RULES, schema=EVENT_FIELDS)
    lines = list(enumerate(failed_rules_by_line.items(), start=1))
    assert_rows_equal(
        bronze_df.select("_source_line"),
        [(line_no,) for line_no, (_, failures) in lines if not failures],
    )
    assert_rows_equal(
        quarantine_df.select("_source_line", "raw_payload", "_failed_rules"),
        [
            (line_no, payload, failures)
            for line_no, (payload, failures) in lines
            if failures
        ],
    )


def test_rows_include_source_and_ingestion_metadata(spark, warehouse, landing):
    write_landing_file(landing, "one.json", VALID_EVENT)
    write_landing_file(landing, "deep/er/two.json", dict(reversed(VALID_EVENT.items())))
    feed = LineFiles(str(landing), max_files=1)
    now = at("2025-06-18 12:00")
    job = BronzeJob(feed, JsonDecoder(), warehouse, "events", clock=lambda: now)
    job.drain()
    rows = job.bronze.read().collect()
    assert {row._source_file.rpartition("landing/")[2] for row in rows} == {
        "one.json",
        "deep/er/two.json",
    }
    assert len({row._record_hash for row in rows}) == 1
    assert len({row._ingestion_timestamp for row in rows}) == 2
    assert {(row._source_name, row._ingestion_date) for row in rows} == {
        ("events", now.date())
    }
    assert all(
        "/_ingestion_date=2025-06-18/" in path
        for path in get_data_file_paths(job.bronze)
    )


def test_new_fields_evolve_schema_and_conflicting_values_are_rescued(
    drain, warehouse, landing
):
    write_landing_file(
        landing, "1.json", {"id": "old", "count": 1, "device": {"kind": "till"}}
    )
    drain()
    initial_files = get_data_file_paths(warehouse.table("feed_bronze"))
    write_landing_file(
        landing,
        "2.json",
        {"id": "wider", "device": {"kind": "phone", "trusted": True}, "a.b c": [1.5]},
        {"id": "misfit", "count": "many", "_record_hash": "the sender's own"},
    )
    bronze_df, quarantine_df = drain()
    assert_rows_equal(
        bronze_df.select("id", "count", "device.*", "`a.b c`", "_rescued"),
        [
            ("old", 1, "till", None, None, None),
            ("wider", None, "phone", True, [1.5], None),
            (
                "misfit",
                *[None] * 4,
                """{"_record_hash":"the sender's own","count":"many"}""",
            ),
        ],
    )
    assert_rows_equal(
        bronze_df.select(get_field_as_type(bronze_df, "string", "count")),
        [(None,), (None,), ("many",)],
    )
    assert quarantine_df.isEmpty() and initial_files < get_data_file_paths(
        warehouse.table("feed_bronze")
    )


def test_infers_common_type_for_each_field(spark):
    cases = {
        "whole": ("1", "-9223372036854775808", "bigint"),
        "point": ("1", "1.0", "double"),
        "exponent": ("1", "1e2", "double"),
        "huge": ("1", "9223372036854775808", "double"),
        "flag": ("true", "null", "boolean"),
        "object": ("{}", '{"a": 1}', "struct"),
        "list": ("[1]", '["a"]', "array"),
        "mixed": ("1", '"1"', "string"),
        "Mixed": ("[]", "{}", "string"),
        "time": ('"2025-06-18T14:05:00Z"', "null", "string"),
        "never": ("null", "null", "string"),
    }
    lines = [
        (f'{{"{name}": {text}}}', None)
        for name, case in cases.items()
        for text in case[:2]
    ]
    landing_df = create_df(
        spark, "_line string, _arrived_at timestamp_ntz", lines
    ).repartition(3)
    with default_settings(spark, JSON_SETTINGS):
        inferred_df = describe_json_fields(landing_df).select("field_name", "data_type")
        assert_rows_equal(
            inferred_df, [(name, case[2]) for name, case in cases.items()]
        )


@pytest.mark.parametrize("dies_at", ["quarantine", "bronze", "progress"])
def test_restart_after_crash_writes_each_record_exactly_once(
    spark, warehouse, landing, monkeypatch, dies_at
):
    def create_job():
        target = Warehouse(spark, warehouse.location)
        decoder = JsonDecoder(EVENT_FIELDS)
        return BronzeJob(
            LineFiles(str(landing)), decoder, target, "events", EVENT_RULES
        )

    create_job().drain()
    write_landing_file(landing, "18/first.json", VALID_EVENT, VALID_EVENT, "cut off")
    job = create_job()
    if dies_at == "progress":
        original_append = job.bronze.append
        monkeypatch.setattr(
            job.bronze,
            "append",
            lambda *args, **kwargs: crash(original_append(*args, **kwargs)),
        )
    else:
        monkeypatch.setattr(getattr(job, dies_at), "commit", crash)
    with pytest.raises(StreamingQueryException):
        job.drain()

    write_landing_file(landing, "17/late.json", {**VALID_EVENT, "id": "late"})
    job = create_job()
    job.drain()
    assert_rows_equal(job.bronze.read().select("id"), [("a",), ("a",), ("late",)])
    assert_rows_equal(job.quarantine.read().select("raw_payload"), [("cut off",)])
    version = job.bronze.version().number
    create_job().drain()
    assert job.bronze.version().number == version


def test_files_are_ingested_regardless_of_modification_time(drain, landing):
    write_landing_file(landing, "new.txt", "new")
    drain("text")
    write_landing_file(landing, "old.txt", "old")
    os.utime(landing / "old.txt", (0, 86_400))
    bronze_df, _ = drain("text")
    assert_rows_equal(
        bronze_df.filter("value = 'old'").select("_arrived_at"), [(at("1970-01-02"),)]
    )


def test_running_stream_ingests_new_files(warehouse, landing):
    query = ingest(str(landing), warehouse, "feed", trigger_interval="100 milliseconds")
    try:
        assert warehouse.table("feed_bronze").read().isEmpty()
        write_landing_file(landing, "events.json", VALID_EVENT)
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.table("feed_bronze").row_count() == 1


def test_line_numbers_are_preserved_across_input_splits(spark, drain, landing):
    write_landing_file(landing, "long.txt", *map(str, range(1, 2001)))
    (landing / "packed.txt.gz").write_bytes(gzip.compress(b"1\n2\n"))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        bronze_df, _ = drain("text")
    expected = [(str(line_no), line_no) for line_no in (1, 2, *range(1, 2001))]
    assert_rows_equal(bronze_df.select("value", "_source_line"), expected)


def test_csv_lines_are_validated_against_declared_schema(drain, landing, either_join):
    invalid_lines = ["x,a,", "2,a", "3,a,,extra", '4,"open,', "5,a,2025-02-30"]
    write_landing_file(
        landing,
        "a.csv",
        "id,name,since",
        '+1,"Doe, ""J""",2025-02-28',
        " ",
        *invalid_lines,
    )
    write_landing_file(landing, "b.csv", "id,name,since", ", kept ,")
    bronze_df, quarantine_df = drain("csv", schema="id bigint, name string, since date")
    assert_rows_equal(
        bronze_df.select("id", "name", "since"),
        [(1, 'Doe, "J"', date(2025, 2, 28)), (None, " kept ", None)],
    )
    assert_rows_equal(
        quarantine_df.select("raw_payload"), [(line,) for line in invalid_lines]
    )


def test_csv_without_schema_uses_per_file_headers(drain, landing):
    write_landing_file(
        landing, "a.csv", "id,zip,price", "1,01234,2", "2,99999,2.5", "3,short"
    )
    drain("csv")
    write_landing_file(landing, "b.csv", "gift,price,id", "TRUE,free,4")
    bronze_df, quarantine_df = drain("csv")
    assert_rows_equal(
        bronze_df.select("id", "zip", "price", "gift", "_rescued"),
        [
            (1, "01234", 2.0, None, None),
            (2, "99999", 2.5, None, None),
            (4, None, None, True, '{"price":"free"}'),
        ],
    )
    assert_rows_equal(quarantine_df.select("raw_payload"), [("3,short",)])


def test_customer_columns_are_inferred_from_header(spark, odd_dir):
    non_null_counts = {
        "customer_id": 12,
        "full_name": 14,
        "email": 12,
        "region": 12,
        "tier": 14,
        "signup_date": 14,
        "credit_amount": 12,
    }
    expected = [(name, "string", count) for name, count in non_null_counts.items()]
    assert_rows_equal(queries.inferred_customer_columns(spark, odd_dir), expected)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "xml"])
def test_typed_formats_support_schema_evolution(spark, drain, landing, file_format):
    options = {"rowTag": "event"} if file_format == "xml" else {}
    batches = (
        create_df(spark, "id bigint, code string", [(1, "x"), (2, "7")]),
        create_df(spark, "id bigint, code bigint, gift boolean", [(3, 8, True)]),
    )
    for batch_df in batches:
        batch_df.write.format(file_format).options(**options).mode("append").save(
            str(landing)
        )
        bronze_df, quarantine_df = drain(
            file_format, options=options, rules=[("code", "code > 0")]
        )
    assert_rows_equal(
        bronze_df.select("id", "code", "gift"), [(2, "7", None), (3, "8", True)]
    )
    assert_rows_equal(quarantine_df.select("id", "_failed_rules"), [(1, ["code"])])


def test_quarantine_without_rules_is_empty_with_full_schema(spark, drain, landing):
    write_landing_file(landing, "empty.parquet")
    drain("parquet")
    spark.range(3).write.mode("append").parquet(str(landing))
    bronze_df, quarantine_df = drain("parquet")
    assert (bronze_df.count(), quarantine_df.count()) == (3, 0)
    quarantine_columns = {
        "_failed_rules",
        "_quarantine_reason",
        "_quarantine_timestamp",
    }
    assert set(quarantine_df.columns) == {*bronze_df.columns, *quarantine_columns}


def test_only_line_feeds_delimit_records(drain, landing):
    (landing / "events.json").write_bytes(
        b'{"id": "a",\r"n": 1}\r\ncut\roff\r\n{"id": "b"}'
    )
    bronze_df, quarantine_df = drain()
    assert_rows_equal(
        bronze_df.select("id", "n", "_source_line"), [("a", 1, 1), ("b", None, 3)]
    )
    assert_rows_equal(quarantine_df.select("raw_payload"), [("cut\roff",)])


def test_schema_inference_has_no_column_limit(drain, landing):
    write_landing_file(
        landing, "wide.json", {f"f{i:04}": "x" for i in range(1000)}, {"last": "y"}
    )
    bronze_df, _ = drain()
    assert_rows_equal(
        bronze_df.select("f0999", "last", "_rescued"),
        [("x", None, None), (None, "y", None)],
    )


def test_value_overflowing_declared_type_is_quarantined(drain, landing):
    write_landing_file(landing, "events.json", {"n": 5}, {"n": 2**31})
    bronze_df, quarantine_df = drain(schema="n int")
    assert_rows_equal(bronze_df.select("n"), [(5,)])
    assert_rows_equal(quarantine_df.select("_failed_rules"), [(["schema"],)])


def test_batches_can_be_limited_by_bytes(drain, landing):
    for name in "abcd":
        write_landing_file(landing, f"{name}.txt", name * 99)
    bronze_df, _ = drain("text", max_bytes=250)
    assert_rows_equal(
        bronze_df.groupBy("_ingestion_timestamp").count().select("count"), [(2,), (2,)]
    )


def test_replay_releases_valid_records_exactly_once_after_crash(
    drain, warehouse, landing
):
    refund_event = {**VALID_EVENT, "amount": -1, "note": "kept"}
    empty_id_event = {**VALID_EVENT, "id": "", "amount": -1}
    write_landing_file(
        landing,
        "events.json",
        VALID_EVENT,
        refund_event,
        refund_event,
        empty_id_event,
        "cut off",
    )
    (initial_row,) = drain(rules=EVENT_RULES, schema=EVENT_FIELDS)[0].collect()
    tables = quarantine, bronze = warehouse.table("feed_quarantine"), warehouse.table(
        "feed_bronze"
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Crash):
        patch.setattr(quarantine, "commit", crash)
        replay_quarantine(*tables, EVENT_RULES[:2], at("2001-01-01"))
    assert replay_quarantine(*tables, EVENT_RULES[:2]) == 0

    released_rows = bronze.read().filter("_released_at IS NOT NULL").collect()
    assert [(row.amount, row.note) for row in released_rows] == [(-1, "kept")] * 2
    assert all(
        row._ingestion_timestamp > initial_row._ingestion_timestamp
        for row in released_rows
    )
    assert_rows_equal(
        quarantine.read().select("raw_payload", "_failed_rules"),
        [(json.dumps(empty_id_event), ["id"]), ("cut off", ["schema"])],
    )
    versions = [table.version().number for table in tables]
    replay_quarantine(*tables, EVENT_RULES[:2])
    assert [table.version().number for table in tables] == versions
