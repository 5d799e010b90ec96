"""Tests for lattice likelihoods, checked against a brute-force enumeration of segmentations."""

import math
import zlib

import numpy as np
import pytest

from lakekit.llm import queries
from lakekit.llm.language_model import fit_language_model, score_likelihood
from lakekit.llm.lattice import END, Lattice, PieceTrie, read_pieces
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_passage,
    load_sample_rows,
)
from tests.support import assert_rows_equal

WORDS = [
    word.encode() for word in ("a", "there", "reading", "größe", "😀x", "\x00", "there")
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.tokenizer_path(queries.SUBWORD_VOCABULARY)


def enumerate_segmentations(text, piece_ids):
    """Return every segmentation of the byte string, each as a list of piece ids."""
    if not text:
        return [[]]
    return [
        [piece_ids[text[:end]], *rest]
        for end in range(1, len(text) + 1)
        if text[:end] in piece_ids
        for rest in enumerate_segmentations(text[end:], piece_ids)
    ]


def test_lattice_matches_sums_over_all_segmentations(vocabulary):
    pieces, probabilities = read_pieces(vocabulary)
    assert probabilities.sum() == pytest.approx(1) and pieces[END] == b""
    piece_ids = {piece: i for i, piece in enumerate(pieces)}
    counts = np.arange(len(WORDS)) + 1
    log_likelihoods = []
    expected_counts = np.zeros(len(pieces))
    for word, count in zip(WORDS, counts):
        segmentations = enumerate_segmentations(b" " + word, piece_ids)
        weights = [probabilities[segmentation].prod() for segmentation in segmentations]
        log_likelihoods.append(math.log(sum(weights)))
        for segmentation, weight in zip(segmentations, weights):
            np.add.at(expected_counts, segmentation, count * weight / sum(weights))
    lattice = Lattice(PieceTrie(pieces), WORDS)
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        log_likelihoods
    )
    assert lattice.expected_counts(np.log(probabilities), counts) == pytest.approx(
        expected_counts
    )


def test_edge_case_scores_are_independent_of_broadcast_limit(spark, vocabulary):
    rows = make_edge_case_rows()
    train_rows = rows[:7] + rows[9:11]
    model = fit_language_model(documents(spark, train_rows), vocabulary)

    def log10_likelihood(text):
        words = [
            word.encode()
            for word in brute_force.split_words(brute_force.ascii_lower(text))
        ]
        total = (
            model.subwords.log_likelihoods(words).sum()
            + model.subwords.log_probabilities[END]
        )
        return float(total) / math.log(10)

    unigram_scores = brute_force.compute_unigram_scores(train_rows, rows)
    expected = [
        (*scores, log10_likelihood(text))
        for scores, (_, text) in zip(unigram_scores, rows)
    ]
    for broadcast_limit in (0, 600, 10**6):
        assert_rows_equal(
            score_likelihood(documents(spark, rows), model, broadcast_limit), expected
        )


def test_training_increases_likelihood_of_unseen_in_domain_text(spark, vocabulary):
    train_df = documents(
        spark, [(doc_id, generate_passage(doc_id, 500)) for doc_id in range(40)]
    )
    unseen_df = documents(
        spark, [(1, generate_passage("unseen", 100)), (2, "an English sentence " * 30)]
    )

    def fit_and_score(df):
        scores_df = score_likelihood(unseen_df, fit_language_model(df, vocabulary))
        return dict(scores_df.select("doc_id", "score").collect())

    untrained = fit_and_score(train_df.limit(0))
    trained = fit_and_score(train_df)
    assert untrained[1] < trained[1] < 0 and trained[2] < untrained[2] < 0


def test_handles_empty_training_and_scoring_input(spark, vocabulary):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df, vocabulary)
    assert score_likelihood(empty_df, model).count() == 0
    rows = [(1, "never seen")]
    scores_df = score_likelihood(documents(spark, rows), model)
    assert_rows_equal(
        scores_df.drop("score"), brute_force.compute_unigram_scores([], rows)
    )


def test_query_trains_on_six_of_seven_folds(spark, data_dir):
    rows = load_sample_rows(spark, data_dir)
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scored_rows = zip(rows, brute_force.compute_unigram_scores(train_rows, rows))
    expected = [
        (row[0], row not in train_rows, *scores[1:]) for row, scores in scored_rows
    ]
    assert_rows_equal(
        queries.likelihoods(spark, data_dir).filter("score < 0").drop("score"), expected
    )
