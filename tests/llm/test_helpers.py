"""Tests for word hashing, sampling, scratch tables, connected components and the optimiser."""

import random
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakekit.llm import staging
from lakekit.llm.components import connected_components
from lakekit.llm.corpus import in_fold, sample_labelled_documents
from lakekit.llm.fitting import minimize
from lakekit.llm.tasks import WordCache
from lakekit.llm.words import Words
from tests.llm import brute_force
from tests.llm.support import documents, generate_passage
from tests.support import assert_rows_equal, create_df


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("ab\x00é \n\x0b", max_size=40), max_size=5))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts):
    words = Words([text.encode() for text in texts])
    tokenized = [brute_force.split_words(text) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized]
    bigrams = brute_force.ngrams([word for tokens in tokenized for word in tokens], 2)
    hashes = words.run_hashes(np.arange(len(bigrams)), 2).tolist()
    assert len(set(bigrams)) == len(set(hashes)) == len(set(zip(bigrams, hashes)))


def test_full_word_cache_evicts_long_words_and_newest_entries():
    misses, long_word = [], b"x" * 100
    cache = WordCache(lambda words: misses.extend(words) or map(len, words), capacity=2)
    for text in (long_word, long_word, b"a a", b"a bb", b"bb ccc", b"a bb"):
        assert cache(text.split()) == [len(word) for word in text.split()]
    assert misses == [long_word, long_word, b"a", b"bb", b"ccc", b"bb"]


def test_minimize_solves_least_squares():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(40, 8)) * np.logspace(0, 1.5, 8)
    targets = rng.normal(size=40)

    def squared_error(weights):
        error = matrix @ weights - targets
        return error @ error, 2 * error @ matrix

    expected = np.linalg.lstsq(matrix, targets)[0]
    assert minimize(squared_error, 8, 200, tolerance=0) == pytest.approx(
        expected, abs=1e-5
    )


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids_df = create_df(
        spark, "doc_id bigint", [(None,), *((doc_id,) for doc_id in range(-3, 30))]
    )
    expected = [(n, zlib.crc32(str(n).encode()) % 4 == 2) for n in range(-3, 30)]
    assert_rows_equal(
        ids_df.select("doc_id", in_fold(2, 4)), [*expected, (None, False)]
    )


def test_sample_respects_limits_and_excludes_invalid_labels(spark):
    rows = [(doc_id, generate_passage(doc_id, 9)) for doc_id in range(30)]
    docs_df = documents(spark, [*rows, *rows[:9], (None, "no id")])
    label_rows = [
        (0, None),
        (1, 7),
        (2, 0),
        (None, 1),
        *((doc_id, 1) for doc_id in range(2, 20)),
    ]
    labels_df = create_df(spark, "doc_id bigint, label int", label_rows)
    assert_rows_equal(
        sample_labelled_documents(docs_df, labels_df, 99, 10**6).select(
            "key.doc_id", "text"
        ),
        rows[3:20],
    )
    sample_df = sample_labelled_documents(docs_df, labels_df, 5, 10**6)
    assert sample_df.count() == 5
    assert_rows_equal(
        sample_labelled_documents(docs_df.repartition(3), labels_df, 5, 10**6),
        sample_df,
    )
    assert (
        0
        < sum(
            len(row.text)
            for row in sample_labelled_documents(docs_df, labels_df, 5, 150).collect()
        )
        <= 150
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with staging.scratch_tables(spark) as materialize:
        scratch_df = materialize(spark.range(3))
        stored_df = staging.stored(scratch_df)
    assert not any(
        Path(urlparse(file).path).exists() for file in scratch_df.inputFiles()
    )
    assert stored_df.count() == 3


def test_broadcasts_only_dataframes_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_LIMIT_BYTES", 1000)
    small_df = spark.range(5)
    large_df = spark.range(500)
    assert (
        staging.broadcast_staged_if_small(small_df) is not small_df
        and staging.broadcast_staged_if_small(large_df) is large_df
    )


def test_connected_components_contracts_chain_and_star_across_tasks(spark):
    chain = [(node, node + 1) for node in range(400)]
    star = [(-1, leaf) for leaf in range(1000, 1300)]
    edges = [*chain, *star, *star[:9], (5000, 5000), (6000, 6001)]
    random.Random(0).shuffle(edges)
    edges_df = create_df(spark, "a bigint, b bigint", edges)
    with staging.scratch_tables(spark) as materialize:
        assignments = connected_components(
            edges_df, materialize, links_per_task=120
        ).collect()
    roots = {root for _, root in assignments}
    components = sorted(
        sorted(node for node, node_root in assignments if node_root == root)
        for root in roots
    )
    assert components == [
        [-1, *range(1000, 1300)],
        list(range(401)),
        [5000],
        [6000, 6001],
    ]
