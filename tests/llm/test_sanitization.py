"""Tests for PII detection and redaction. All addresses, numbers and names here are synthetic."""

import math
import random

import pytest

from lakekit.llm import queries
from lakekit.llm.identifiers import MAIN_KINDS
from lakekit.llm.sanitization import find_personal_data, sanitize
from tests.llm import brute_force
from tests.llm.support import digest, documents, make_edge_case_rows, load_sample_rows
from tests.support import assert_rows_equal, sort_rows

EDGE_CASE_TEXTS = [
    "a@b.c_d@e.f and a@b@c.d and x@y and .@a.b.",
    "😀é 10.0.0.255, 10.0.0.256, 1.2.3.4.5.6.7.8, 999.1.1.1.1 and 0000000000001.2.3.4",
    "4111 1111-1111 1111, 4111111111111112, 4111111111111111 7 and 4111  1111 1111 1111",
    "+1 (555) 010-9999 +12345 +44 20 7946 0000. +1.2.3.4 567890 +1234567890123456",
    "4111111111111111@1.2.3.4",
    "1-" * 30_000,
    "a@" + "b." * 30_000,
    " ".join(f"user{i}@example.org" for i in range(3000)),
]


def test_detected_identifiers_match_brute_force(spark):
    rng = random.Random(3)
    parts = [
        "1",
        "25",
        "4111111111111111",
        ".",
        ".",
        " ",
        "-",
        "+",
        "@",
        "a",
        "(",
        "é",
        "\n",
    ]
    fuzz_texts = ["".join(rng.choices(parts, k=60)) for _ in range(400)]
    rows = [
        *make_edge_case_rows(),
        *enumerate(EDGE_CASE_TEXTS + fuzz_texts),
        (0, EDGE_CASE_TEXTS[0]),
        (None, EDGE_CASE_TEXTS[1]),
    ]
    result_rows = find_personal_data(documents(spark, rows)).collect()
    spans = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind in MAIN_KINDS])
        for row in result_rows
    ]
    assert sort_rows(spans) == sort_rows(
        (doc_id, brute_force.find_pii_spans(text)) for doc_id, text in rows
    )
    unchanged = [(row.doc_id, row.text) for row in result_rows if not row.spans]
    assert sort_rows(unchanged) == sort_rows(
        row for row in rows if brute_force.is_pii_free(row[1])
    )


def test_quasi_identifiers_are_generalised_or_redacted(spark):
    background_rows = [
        (doc_id, "write to the doctor at the hospital today") for doc_id in range(100)
    ]
    rows = [
        (100, "write to doctor Zyx at jo@example.org today"),
        (101, "\ufeff😀 the Hospice Qwertz: JO@example.org,\ufeff 10.0.0.1@a.b"),
        (102, "+1 (555) 010-9999 4111111111111111 at 4111 1111 1111 1111"),
        (None, None),
    ]
    expected = [
        (100, "write to doctor [REMOVED] at [EMAIL] today"),
        (101, "\ufeff😀 the Hos* [REMOVED]: [EMAIL],\ufeff [EMAIL]"),
        (102, "[NUMBER] [NUMBER] at [CARD]"),
        (None, None),
    ]
    sanitized_df = sanitize(documents(spark, background_rows + rows))
    assert sanitized_df.dtypes == documents(spark, []).dtypes
    assert_rows_equal(sanitized_df, documents(spark, background_rows + expected))


def test_quasi_identifier_is_counted_and_masked_throughout_its_document(spark):
    filler = "write to the doctor at the hospital today " * 3
    template = "😀 {1}, " + filler + "{0} at {2} " + (filler + "{0}! ") * 20
    background_rows = [(doc_id, filler) for doc_id in range(100)] + [
        (100, "doctor Zyx")
    ]
    rows = [(100, template.format("Zyx", "ZYX", "jo@example.org"))] * 2
    expected = [(100, template.format("[REMOVED]", "[REMOVED]", "[EMAIL]"))] * 2
    assert_rows_equal(
        sanitize(documents(spark, background_rows + rows)),
        documents(spark, background_rows + expected),
    )


@pytest.mark.parametrize(
    "margin, expected", [(-1e-6, "[REMOVED] [IP]"), (1e-6, "ada [IP]")]
)
def test_disclosure_threshold_applies_to_pmi_divided_by_information_content(
    spark, margin, expected
):
    rows = [(1, "ada 1.2.3.4"), (1, "ada 1.2.3.4"), (2, "ada"), (3, "other " * 89)]
    # Of 100 terms, 2 co-occur with the IP address; they are 2 of the 3 occurrences of the name.
    disclosure = math.log((2 / 100) / (2 / 100 * 3 / 100)) / -math.log(2 / 100)
    result_df = find_personal_data(
        documents(spark, rows), max_disclosure=disclosure + margin
    )
    assert_rows_equal(
        result_df.filter("doc_id < 3").select("text"),
        [(expected,), (expected,), ("ada",)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).count() == 0


def test_query_returns_identifier_counts_and_digest(spark, data_dir):
    def summarize_spans(text):
        spans = brute_force.find_pii_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return *(sum(span[0] == kind for span in spans) for kind in MAIN_KINDS), digest(
            serialized
        )

    result_df = queries.personal_data(spark, data_dir)
    expected = [
        (doc_id, *summarize_spans(text))
        for doc_id, text in load_sample_rows(spark, data_dir)
    ]
    assert_rows_equal(result_df.select(result_df.columns[:6]), expected)
