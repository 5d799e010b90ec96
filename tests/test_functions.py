"""Tests for column expressions. All malformed strings and email addresses are synthetic."""

import csv
import hashlib
import io
import itertools
import math
from datetime import UTC, date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lakekit.functions import csv_values, json_values, times
from lakekit.functions.hashing import fingerprint
from lakekit.functions.parsing import finite, normalize_email, parse_money, parse_time
from tests.support import at, create_df, evaluate_column_function


def test_parse_time_requires_exact_format_and_valid_timestamp(spark, other_time_zone):
    expected = {
        "2024-02-29 23:59:59": at("2024-02-29 23:59:59"),
        "2025-03-09 02:30:00": at("2025-03-09 02:30:00"),
        "1582-10-10 00:00:00": at("1582-10-10"),
        "2025-02-29 00:00:00": None,
        "2025-06-01 24:00:00": None,
        "2025-06-01 23:59:60": None,
        "0000-01-01 00:00:00": None,
        "2025-6-1 00:00:00": None,
        "2025-06-01": None,
        " 2025-06-01 00:00:00": None,
        "2025-06-01 00:00:00\n": None,
        "٢٠٢٥-06-01 00:00:00": None,
        "": None,
        None: None,
    }
    assert evaluate_column_function(spark, parse_time, expected) == expected


def test_parse_time_supports_reordered_fields_and_fractional_seconds(spark):
    def parse(text):
        return parse_time(text, "dd/MM/yyyy'T'HH:mm:ss.SSS")

    expected = {
        "31/01/2025T01:02:03.450": at("2025-01-31 01:02:03.45"),
        "31/01/2025": None,
    }
    assert evaluate_column_function(spark, parse, expected) == expected


@pytest.mark.parametrize("time_format", ["yy-MM-dd", "yyyy-MM", "dd MMM yyyy"])
def test_parse_time_rejects_unsupported_formats(spark, time_format):
    with pytest.raises(ValueError):
        parse_time(F.lit(""), time_format)


def test_parse_money_rounds_half_away_from_zero_and_returns_null_if_invalid(spark):
    expected = {
        "1.005": Decimal("1.01"),
        " -1.005 ": Decimal("-1.01"),
        "+.5": Decimal("0.50"),
        "7.": Decimal("7.00"),
        "1.5e3": Decimal("1500.00"),
        "1e-999999999": Decimal("0.00"),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
        "1e999999999": None,
        "1,50": None,
        "$5": None,
        "5\t": None,
        "5d": None,
        "NaN": None,
        "": None,
        None: None,
    }
    assert evaluate_column_function(spark, parse_money, expected) == expected


def test_normalize_email_only_trims_spaces_and_lowercases(spark):
    expected = {
        "  ÁNA@Shop.Example ": "ána@shop.example",
        "\tA@b.example": "\ta@b.example",
    }
    assert evaluate_column_function(spark, normalize_email, expected) == expected


def test_finite_returns_null_for_nan_and_infinity(spark):
    actual = evaluate_column_function(
        spark, finite, [1.5, math.inf, -math.inf, math.nan, None], "double"
    )
    assert [value for value in actual.values() if value is not None] == [1.5]


def test_time_arithmetic_ignores_session_time_zone(spark, other_time_zone):
    start = times.time_literal(at("2025-03-09 01:59:59.999999"))
    end = times.time_literal(at("2025-03-09 02:30:00"))
    result_df = spark.range(1).select(
        times.micros_between(start, end),
        times.start_of_hour(end),
        times.to_utc_ntz(F.lit(at("2025-03-09 02:30").replace(tzinfo=UTC))),
        times.year_month(F.lit(date(2024, 12, 31))),
    )
    assert result_df.first() == (
        1_800_000_001,
        at("2025-03-09 02"),
        at("2025-03-09 02:30"),
        "2024-12",
    )


def test_fingerprint_is_sha256_of_compact_json_without_nulls(spark, other_time_zone):
    json_by_row = {
        ('é"\n\x1f', Decimal("12.50"), at("2025-03-09 02:30:00.123999")): (
            r'{"a.b":"é\"\n\u001F","amount":12.50,"at":"2025-03-09T02:30:00.123Z"}'
        ),
        ("", Decimal("0.00"), None): '{"a.b":"","amount":0.00}',
        (None, None, None): "{}",
    }
    df = create_df(
        spark, "`a.b` string, amount decimal(18,2), at timestamp_ntz", json_by_row
    )
    actual = [row[0] for row in df.select(fingerprint(df.columns)).collect()]
    assert actual == [
        hashlib.sha256(text.encode()).hexdigest() for text in json_by_row.values()
    ]


def test_split_fields_round_trips_csv_writer_output(spark):
    expected = {}
    for fields in itertools.product(
        ["", "a", " b ", 'x"y', "1,2", '"', "\\", '","'], repeat=3
    ):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = [field or None for field in fields]
    assert (
        evaluate_column_function(spark, csv_values.split_fields, expected) == expected
    )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    long_field = "x," * 200_000
    expected = {
        '1,"cut off': None,
        '1,"closed"early,2': None,
        '1,"a""': None,
        '1,in"side,""': ["1", 'in"side', None],
        f'"{long_field}",': [long_field, None],
    }
    assert (
        evaluate_column_function(spark, csv_values.split_fields, expected) == expected
    )


def test_json_record_must_be_a_single_complete_object(spark):
    def is_record(text):
        return json_values.is_object(
            F.schema_of_variant(json_values.parse_json_strict(text))
        )

    valid = ["{}", ' {"a": [1, {"b": null}]} ', r'{"a": "]}\""}']
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{},1]",
        "{'a': 1}",
        "[{}]",
        "1",
        "null",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        [*invalid, '{"a": NaN}', None], False
    )
    assert evaluate_column_function(spark, is_record, expected) == expected


def test_shape_matches_type_requires_known_fields_and_compatible_types(spark):
    schema = DataType.fromDDL(
        "n bigint, x double, `a: STRING, b` string, tags array<string>, "
        "device struct<kind: string>, counts map<string,int>"
    )

    def matches_schema(text):
        return json_values.shape_matches_type(
            F.schema_of_variant(F.parse_json(text)), schema
        )

    expected = {
        "{}": True,
        '{"x": 1, "n": -9223372036854775808, "a: STRING, b": ""}': True,
        '{"x": 1e3, "n": null, "tags": [], "device": {}}': True,
        '{"x": 0.5, "tags": ["a", null], "counts": {"a b": 1, "c`": 2, "d": null}}': True,
        '{"n": 9223372036854775808}': False,
        '{"n": 1.0}': False,
        '{"x": "1"}': False,
        '{"N": 1}': False,
        '{"a": "", "b": ""}': False,
        '{"tags": ["a", 1]}': False,
        '{"device": {"kind": "phone", "new": true}}': False,
        '{"counts": {"a": "b"}}': False,
    }
    assert evaluate_column_function(spark, matches_schema, expected) == expected
