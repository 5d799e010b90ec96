"""Tests for substring deduplication."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakekit.llm import queries, sql, substrings
from lakekit.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.support import documents, make_edge_case_rows, generate_passage
from tests.support import assert_matches_sql, assert_rows_equal, sort_rows


def assert_matches_brute_force(spark, rows, window):
    result_rows = remove_repeated_passages(documents(spark, rows), window).collect()
    expected = [
        (
            doc_id,
            retained_words,
            len(brute_force.split_words(text)),
            len(brute_force.split_words(text)) - len(retained_words),
        )
        for (doc_id, text), retained_words in zip(
            rows, brute_force.deduplicate_substrings(rows, window)
        )
    ]
    actual = [
        (row.doc_id, brute_force.split_words(row.text), *row[2:4])
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, data_dir), sql.REPEATED_PASSAGES, data_dir
    )


def test_edge_cases_and_high_frequency_passage_match_brute_force(spark):
    overlapping_rows = [
        (n, f"{generate_passage(n, n)} {generate_passage('shared', 49 + n % 3)} {n}")
        for n in range(90)
    ]
    assert_matches_brute_force(spark, make_edge_case_rows() + overlapping_rows, 50)


@pytest.mark.parametrize("window", [1, 7])
def test_graphs_with_branches_and_cycles_match_brute_force(
    spark, many_partitions, window
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(120)]
    assert_matches_brute_force(
        spark, [(rng.randrange(100), text) for text in texts], window
    )


def test_preserves_whitespace_in_retained_text(spark):
    rows = [(1, "b c d b c d"), (2, " a\n\nb  c\td e\nf b c d\n"), (3, "b c")]
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows), window=3),
        [
            (1, "b c d b c d", 6, 0, []),
            (2, " a\n\ne\nf ", 9, 6, [(1, 4), (6, 9)]),
            (3, "b c", 2, 0, []),
        ],
    )


def test_hash_collisions_do_not_remove_text(spark, monkeypatch):
    original_walks = substrings._walks

    def colliding_walks(window, batch):
        columns = original_walks(window, batch)
        count = len(columns["edge"])
        return {
            **columns,
            "edge": np.zeros(count, np.int64),
            "previous": [None] * count,
        }

    monkeypatch.setattr(substrings, "_walks", colliding_walks)
    shared_passage = generate_passage("common", 5)
    rows = [(doc_id, f"{doc_id} {shared_passage} {doc_id}") for doc_id in range(9)]
    deduplicated_df = remove_repeated_passages(documents(spark, rows), window=6)
    assert deduplicated_df.agg(F.sum("n_removed")).first()[0] == 0


def test_empty_input_returns_no_rows_and_zero_window_raises(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), window=0)
