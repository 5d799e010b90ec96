"""Test detection of benchmark contamination in documents, using synthetic questions."""

import re

import pytest

from lakekit.llm import queries, staging
from lakekit.llm.decontamination import drop_contaminated, flag_contamination, template
from lakekit.sources.datasets import read_dataset
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_passage,
    load_sample_rows,
)
from tests.support import assert_rows_equal, create_df, evaluate_column_function

QUESTION_TEMPLATE = (
    "{0} walks {4} {6} each morning while {1} cycles {5} {6} along the river. "
    "If {2} keeps that up for {7} weeks and {3} rests, how much further does {2} get than {3} does?"
)
QUESTION = QUESTION_TEMPLATE.format("Ann", "Bob", "Ann", "Bob", 3, 12, "miles", "two")
RENAMED_QUESTION = QUESTION_TEMPLATE.format(
    "Mary Lou", "Émile", "Mary Lou", "Émile", 4.5, "1,200", "km", 9
)
INCONSISTENTLY_RENAMED_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", "Ann", "Eve", "Eve", 3, 12, "miles", "two"
)
SHORT_QUESTION = "what colour is the mane of a grown zebra"
REPETITIVE_ROW = (1007, "la " * 3000)


@pytest.fixture
def benchmark(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, SHORT_QUESTION),
        (3, None),
        (4, ""),
        (5, "la la la"),
    ]
    items.append((6, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"))
    return create_df(spark, "item_id bigint, text string", items)


def test_numbers_names_and_units_become_placeholders(spark):
    text = "Mary Ann paid $1,200.50 for THREE kg of rice, I think."
    expected = "<name> paid <unit> <number> for <number> <unit> of rice i think".split()
    assert evaluate_column_function(spark, template, [text, None]) == {
        text: expected,
        None: None,
    }


@pytest.mark.parametrize("broadcast_limit", [staging.BROADCAST_LIMIT_BYTES, -1])
def test_flags_only_copies_and_template_variants(
    spark, benchmark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(staging, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    contaminated_texts = [
        QUESTION,
        RENAMED_QUESTION,
        f"{generate_passage(1, 20_000)}\n{QUESTION} {generate_passage(2, 30)}",
        f"{RENAMED_QUESTION} {QUESTION}",
        QUESTION.upper(),
        re.sub(r"\W+", "\n", QUESTION.lower()),
        QUESTION.replace("along the", "along the old"),
        f"so, {SHORT_QUESTION}?",
        " ".join(map(str, range(40))),
    ]
    clean_texts = [
        INCONSISTENTLY_RENAMED_QUESTION,
        QUESTION[:50],
        " ".join(map(str, range(2, 42))),
        "la la lo " * 1000,
    ]
    contaminated_rows = [
        *enumerate(contaminated_texts),
        (0, QUESTION),
        (None, QUESTION),
        REPETITIVE_ROW,
    ]
    clean_rows = [
        *(row for row in make_edge_case_rows() if row != REPETITIVE_ROW),
        *enumerate(clean_texts),
    ]
    result_df = flag_contamination(
        documents(spark, contaminated_rows + clean_rows), benchmark
    )
    expected = [(row[0], True) for row in contaminated_rows] + [
        (row[0], False) for row in clean_rows
    ]
    assert_rows_equal(result_df.select("doc_id", "contaminated"), expected)
    leaks = dict(result_df.filter("contaminated").select("doc_id", "leaks").collect())
    (exact,), (renamed,) = leaks[0], leaks[1]
    assert (exact.item_id, exact.coverage, exact.changed_slots) == (1, 1, 0)
    assert (renamed.item_id, renamed.coverage, renamed.changed_slots) == (1, 1, 11)


def test_items_with_too_few_literal_words_are_matched_verbatim(spark):
    items = [
        "What is the capital of New South Wales?",
        "What is 15% of 240 dollars?",
        "Ann 3 kg, Bob 12 kg, Eve 7 kg, Joe 9 kg, Sue 4 kg",
        "Now sort these numbers: " + " ".join(map(str, range(50, 20, -1))),
        "Photosynthesis",
    ]
    benchmark_df = create_df(
        spark, "item_id bigint, text string", [*enumerate(items), (9, "?!")]
    )
    contaminated_rows = [
        (item_id, text)
        for item_id, item in enumerate(items)
        for text in (
            item,
            item.upper(),
            f"{generate_passage(1, 40)} Quiz {item} {generate_passage(2, 9)} {item}",
        )
    ]
    clean_texts = [
        "What is 15% of 240",
        items[2].replace("4 kg", "5 kg"),
        "photosynthesise",
        None,
    ]
    rows = contaminated_rows + [(-1, text) for text in clean_texts]
    result_df = flag_contamination(documents(spark, rows), benchmark_df)
    expected = [(item_id, [item_id], [1.0]) for item_id, _ in contaminated_rows] + [
        (-1, [], [])
    ] * len(clean_texts)
    assert_rows_equal(
        result_df.select("doc_id", "leaks.item_id", "leaks.coverage"), expected
    )


def test_drop_contaminated_preserves_clean_rows(spark, benchmark):
    clean_df = drop_contaminated(
        documents(spark, [*make_edge_case_rows(), (1001, RENAMED_QUESTION)]), benchmark
    )
    assert_rows_equal(
        clean_df,
        documents(
            spark, [row for row in make_edge_case_rows() if row != REPETITIVE_ROW]
        ),
    )


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert flag_contamination(documents(spark, []), benchmark).count() == 0
    result_df = flag_contamination(
        documents(spark, [(1, QUESTION)]), benchmark.limit(0)
    )
    assert_rows_equal(result_df, [(1, False, [])])


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [row.text for row in read_dataset(spark, data_dir, "benchmark").collect()]
    rows = load_sample_rows(spark, data_dir)
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in rows]
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert_rows_equal(result_df.select("doc_id", "contaminated"), expected)
