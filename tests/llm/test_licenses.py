"""Tests for license scanning."""

import re

import pytest

from lakekit.llm import queries
from lakekit.llm.license_templates import NOTICES, LicenseTemplate
from lakekit.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_passage,
    generate_words,
    load_sample_rows,
)
from tests.support import assert_rows_equal, get_physical_plan


def test_query_finds_all_key_phrase_occurrences(spark, data_dir, tmp_path):
    texts = [
        "CC BY cc-by cc_by CC\nBy cc",
        "general public general PUBLIC license; all rights reserved",
        "cc byé, occ by, all rights\u00a0reserved, general publİc license",
        f"{generate_passage(0, 20_000)} cc by",
        "cc by " * 3000,
    ]
    rows = [
        *load_sample_rows(spark, data_dir),
        *make_edge_case_rows(),
        *enumerate(texts),
        (None, texts[0]),
    ]
    rows.append((0, texts[0]))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.license_mentions(spark, str(tmp_path))
    expected = [
        (doc_id, *brute_force.find_license_phrases(text)) for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select(result_df.columns[:6]), expected)
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (0 < row.score <= 1) if row.labels else row.score == 0
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_alignment_merges_nearby_diagonals_and_respects_word_order(spark):
    words = generate_words("terms", 40)
    cases = {
        "whole": words,
        "inserted": [*words[:20], "two", "more", *words[20:]],
        "missing": [*words[:12], *words[14:28], *words[30:]],
        "twice": words * 2,
        "halves swapped": words[20:] + words[:20],
        "half": words[:20],
        "torn apart": [*words[:20], *generate_words("between", 30), *words[20:]],
    }
    rows = list(
        enumerate(" ".join(["first", *case_words]) for case_words in cases.values())
    )
    result_df = scan_licenses(
        documents(spark, rows), [LicenseTemplate("terms", " ".join(words), 0.7)]
    )
    spans = [
        [(span.start, span.end, span.score) for span in row.spans]
        for row in sorted(result_df.collect())
    ]
    assert dict(zip(cases, spans)) == {
        "whole": [(1, 41, 1)],
        "inserted": [(1, 43, 40 / 42)],
        "missing": [(1, 37, 36 / 40)],
        "twice": [(1, 41, 1), (41, 81, 1)],
        "halves swapped": [],
        "half": [],
        "torn apart": [],
    }


def test_detects_each_notice_in_comment_with_one_word_changed(spark):
    def to_edited_comment(text):
        words = text.split()
        return "\n * ".join([*words[:5], "changed", *words[6:]])

    rows = [
        (doc_id, to_edited_comment(notice.text))
        for doc_id, notice in enumerate(NOTICES)
    ]
    result_df = scan_licenses(documents(spark, rows), NOTICES).select(
        "doc_id", "spans.label"
    )
    assert_rows_equal(
        result_df, [(doc_id, [notice.label]) for doc_id, notice in enumerate(NOTICES)]
    )


def test_empty_input_returns_no_rows_and_empty_templates_raise(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    for templates in ([], [LicenseTemplate("blank", "...")]):
        with pytest.raises(ValueError):
            scan_licenses(documents(spark, []), templates)
