"""Tests for reusable DataFrame operators against Python or single-partition Spark references."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import groupby, zip_longest

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakekit.operators.cleanse import has_key, standardize_types, with_parsed_time
from lakekit.operators.dedup import latest_per_key
from lakekit.operators.history import (
    state_as_of,
    build_versions_from_observations,
    join_version_as_of_day,
)
from lakekit.operators.ranking import Ranking, nth_smallest, with_tiles
from lakekit.operators.rules import split_by_rules
from lakekit.operators.scd2 import MergeSpec
from lakekit.operators.zorder import with_z_value
from tests.support import assert_rows_equal, at, create_df

NOON = at("2025-06-01 12:00")


def test_split_by_rules_rejects_rows_when_rule_evaluates_to_null(spark):
    df = create_df(
        spark, "id string, amount double", [("a", 1.0), ("b", None), (None, -1.0)]
    )
    rules = [("has_id", "id IS NOT NULL"), ("positive", "amount >= 0")]
    valid_df, rejected_df = split_by_rules(df, rules, NOON)
    assert_rows_equal(valid_df, [("a", 1.0)])
    assert_rows_equal(
        rejected_df,
        [
            ("b", None, ["positive"], "Failed validation rules", NOON),
            (None, -1.0, ["has_id", "positive"], "Failed validation rules", NOON),
        ],
    )
    all_valid_df, empty_rejected_df = split_by_rules(df, [], NOON)
    assert (
        all_valid_df.count(),
        empty_rejected_df.count(),
        empty_rejected_df.dtypes,
    ) == (3, 0, rejected_df.dtypes)


def test_latest_per_key_returns_entire_latest_row(spark):
    rows = [
        ("a", 1, "x", "old"),
        ("a", 2, "x", "loses the tie"),
        ("a", 2, "y", None),
        ("a", 2, "y", None),
        ("A", None, None, "only"),
        ("", None, "z", "no time"),
        ("", 0, "a", "has a time"),
        (None, 5, "x", "null is a key"),
    ]
    df = create_df(
        spark, "id string, time int, tie string, note string", rows
    ).repartition(3)
    assert_rows_equal(
        latest_per_key(df, ["id"], ["time", "tie"], count_as="copies"),
        [(*rows[2], 4), (*rows[4], 1), (*rows[6], 2), (*rows[7], 1)],
    )


def test_latest_per_key_breaks_ties_by_value_and_preserves_maps(spark):
    rows = [(1, 5, note, [{note: 1}]) for note in "bca"]
    for input_rows in (rows, rows[::-1]):
        df = create_df(
            spark,
            "id int, time int, note string, by array<map<string,int>>",
            input_rows,
        )
        assert_rows_equal(latest_per_key(df, ["id"], ["time"]), [rows[1]])


def test_standardize_types_infers_roles_from_column_name_and_type(spark):
    schema = """
        Signup_DATE string, load_date date, amount double, face_value float, tax_amount string,
        has_value boolean, Email string, email_count int
    """
    load_date = date(2025, 1, 1)
    # The email address is synthetic test data.
    rows = [
        (
            "2025-06-01 12:00:00",
            load_date,
            2.675,
            0.145,
            " 3 ",
            True,
            " A@B.example",
            1,
        ),
        ("soon", None, math.nan, 1e30, "3 €", None, None, None),
    ]
    standardized_df = standardize_types(create_df(spark, schema, rows))
    expected = [
        (
            NOON,
            load_date,
            Decimal("2.68"),
            Decimal("0.15"),
            Decimal("3.00"),
            True,
            "a@b.example",
            1,
        ),
        (None,) * 8,
    ]
    assert_rows_equal(standardized_df, expected)
    assert_rows_equal(standardize_types(standardized_df), expected)


def test_explicit_roles_override_name_based_inference(spark):
    df = create_df(spark, "updated_by string, price string", [("ana", "1.5")])
    standardized_df = standardize_types(
        df, roles={"updated_by": "keep", "price": "money"}
    )
    assert_rows_equal(standardized_df, [("ana", Decimal("1.50"))])
    with pytest.raises(ValueError, match="cash"):
        standardize_types(df, roles={"price": "cash"})


def test_with_parsed_time_uses_first_matching_format(spark):
    df = create_df(
        spark,
        "text string",
        [("01/02/2025",), ("01/13/2025",), ("13/13/2025",), (None,)],
    )
    assert_rows_equal(
        with_parsed_time(df, "text", ["dd/MM/yyyy", "MM/dd/yyyy"], "time", "format"),
        [
            ("01/02/2025", at("2025-02-01"), 1),
            ("01/13/2025", at("2025-01-13"), 2),
            ("13/13/2025", None, None),
            (None, None, None),
        ],
    )


def test_has_key_rejects_null_or_empty_key_columns(spark):
    df = create_df(
        spark, "a string, b int", [("x", 0), (" ", 1), ("", 1), (None, 1), ("x", None)]
    )
    assert_rows_equal(df.filter(has_key(df, ["a", "b"])), [("x", 0), (" ", 1)])


@pytest.mark.parametrize("count, tiles", [(0, 4), (3, 4), (1003, 4), (50, 7)])
def test_with_tiles_matches_global_ntile(spark, many_partitions, count, tiles):
    rng = random.Random(count)
    rows = [
        (row_id or None, rng.choice([None, 1, 1, 1, 2]), rng.random())
        for row_id in range(count)
    ]
    df = create_df(spark, "id int, tied int, spread double", rows).repartition(3)
    ranking_cols = ("tied", "spread")
    tiled_df = with_tiles(
        df, ["id"], {f"by_{n}": Ranking(F.col(n)) for n in ranking_cols}, tiles
    )
    expected_cols = [
        F.ntile(tiles).over(Window.orderBy(name, "id")) for name in ranking_cols
    ]
    assert_rows_equal(tiled_df, df.select("*", *expected_cols))


def test_with_tiles_returns_null_for_rows_excluded_from_ranking(spark):
    rankings = {
        "all": Ranking(F.col("id")),
        "some": Ranking(F.col("id"), F.col("id") >= 2),
    }
    tiled_df = with_tiles(spark.range(4), ["id"], rankings, 2)
    assert_rows_equal(tiled_df, [(0, 1, None), (1, 1, None), (2, 2, 1), (3, 2, 2)])


def test_nth_smallest_is_exact_across_distributions(spark):
    rng = random.Random(1)
    groups = {
        "wide": [
            -(2**63),
            2**63 - 1,
            *(rng.getrandbits(64) - 2**63 for _ in range(300)),
        ],
        "crowded": [2**62, -(2**62), *(rng.randint(-20, 20) for _ in range(300))],
        "constant": [7] * 9,
        None: [3, 1, 2],
        "too small": [1],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_df(spark, "name string, value bigint", rows)
    actual = nth_smallest(df, F.col("value"), lambda count: count // 3, F.col("name"))
    del groups["too small"]
    assert actual == {
        name: sorted(group)[len(group) // 3 - 1] for name, group in groups.items()
    }


def test_state_as_of_uses_inclusive_start_and_exclusive_end(spark):
    before = NOON - timedelta(microseconds=1)
    after = NOON + timedelta(microseconds=1)
    active_rows = [(NOON, None), (before, after)]
    rows = [*active_rows, (before, NOON), (after, None), (NOON, NOON)]
    history_df = create_df(
        spark, "_valid_from timestamp_ntz, _valid_to timestamp_ntz", rows
    )
    assert_rows_equal(state_as_of(history_df, NOON), active_rows)


@pytest.mark.parametrize("split", [True, False])
def test_scd2_versions_start_when_tracked_values_change(spark, many_partitions, split):
    rng = random.Random(2)
    observations, expected = [], []
    for key in range(120):
        minutes = sorted(rng.sample(range(600), rng.choice([1, 2, 5, 20, 80])))
        states = rng.choice(
            [["a"], ["a", None], ["a"] * 12 + ["b"], ["a", "b", "", None]]
        )
        key_observations = [
            (key, NOON + timedelta(minutes=m), rng.choice(states)) for m in minutes
        ]
        changes = [
            next(group)
            for _, group in groupby(key_observations, key=lambda row: row[2])
        ]
        observations += key_observations
        for row, next_row in zip_longest(changes, changes[1:]):
            expected.append((*row, next_row and next_row[1], next_row is None))

    df = create_df(
        spark, "id int, _valid_from timestamp_ntz, state string", observations
    )
    history_df = build_versions_from_observations(
        df, MergeSpec(["id"], ["state"]), split
    )
    assert_rows_equal(history_df.drop("_checksum"), expected)


def test_as_of_join_matches_each_fact_to_one_version_active_at_end_of_day(spark):
    rng = random.Random(3)
    times_of_day = [time(0), time(12), time(23, 59, 59), time(23, 59, 59, 1)]

    def generate_date():
        return date(1969, 11, 1) + timedelta(days=5 * rng.randrange(40))

    def generate_timestamp():
        return datetime.combine(generate_date(), rng.choice(times_of_day))

    versions = [
        (
            rng.choice([None, *range(30)]),
            generate_timestamp(),
            end,
            rng.choice(["a", "b", None]),
        )
        for end in [None] * 15 + [generate_timestamp() for _ in range(150)]
    ]
    facts = [(rng.choice([None, *range(33)]), generate_date()) for _ in range(1500)] + [
        (1, None)
    ]

    def get_expected_version(key, day):
        as_of = day and datetime.combine(day, time(23, 59, 59))
        active_versions = [
            (start, tier)
            for version_key, start, end, tier in versions
            if day
            and key is not None
            and version_key == key
            and start <= as_of < (end or datetime.max)
        ]
        return max(
            active_versions, key=lambda v: (v[0], v[1] or ""), default=(None, None)
        )

    schema = "id int, _valid_from timestamp_ntz, _valid_to timestamp_ntz, tier string"
    facts_df = create_df(spark, "id int, day date", facts)
    history_df = create_df(spark, schema, versions)
    joined_df = join_version_as_of_day(
        facts_df, history_df, "id", "day", ["tier"], "found"
    )
    expected = [(*fact, *get_expected_version(*fact)) for fact in facts]
    assert_rows_equal(joined_df.select("id", "day", "found.*"), expected)


def test_z_order_preserves_locality_across_types_and_scales(spark):
    cells = [(x, y, 10**x, "abcdefgh"[y]) for x in range(8) for y in range(8)]
    grid_df = create_df(spark, "x int, y int, skewed bigint, letter string", cells)
    sorted_cells = (
        with_z_value(grid_df, ["skewed", "letter"], len(cells)).orderBy("_z").collect()
    )
    blocks_by_chunk = defaultdict(set)
    for index, cell in enumerate(sorted_cells):
        blocks_by_chunk[index // 4].add((cell.x // 2, cell.y // 2))
    assert [len(blocks) for blocks in blocks_by_chunk.values()] == [1] * 16
