"""Tests for toxicity scoring. The insulting sentences and their obfuscated variants are synthetic."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lakekit.llm import queries, toxicity
from lakekit.llm.corpus import sample_labelled_documents
from lakekit.llm.subsequence_kernel import DECAY, DEGREE, MAX_GAP, SubsequenceKernel
from tests.llm.support import (
    documents,
    get_holdout_predictions,
    make_edge_case_rows,
    generate_passage,
)
from tests.support import assert_rows_equal, create_df, pairwise_auc

INSULTS = ("idiot", "stupid", "worthless", "moron")
LABEL_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return three-sentence documents and labels. Every fourth document has an insult in its middle sentence."""

    def make_text(n):
        word = (
            INSULTS[n // 4 % 4] if n % 4 == 0 else ("idiom", "student", "worth")[n % 3]
        )
        return f"{generate_passage((n, 0), 8)}. {generate_passage((n, 1), 4)} {word} there!\n{generate_passage((n, 2), 8)}"

    labels_df = create_df(
        spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(240)]
    )
    return documents(spark, [(n, make_text(n)) for n in range(240)]), labels_df


def test_kernel_matches_brute_force_subsequence_counts():
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for a, b, c in combinations(range(len(padded)), 3):
            if max(b - a, c - b) <= MAX_GAP + 1:
                weights[padded[a] + padded[b] + padded[c]] += DECAY ** (c - a - 2)
        return {
            key: value / math.hypot(*weights.values()) for key, value in weights.items()
        }

    def kernel(a, b):
        return (
            sum(
                value * extract_features(b).get(key, 0)
                for key, value in extract_features(a).items()
            )
            ** DEGREE
        )

    landmarks = ["idiot", "a", "banana", "été"]
    words = ["idxiot", "banana", "a", "😀t", "nanana"]
    expected = [[kernel(word, landmark) for landmark in landmarks] for word in words]
    assert SubsequenceKernel(landmarks)(words) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_only_insulting_sentences_are_labelled_toxic(labelled):
    sentences_df = toxicity.label_sentences(
        sample_labelled_documents(*labelled, 1000, 10**6)
    )
    toxic_df = sentences_df.filter("label = 1").select(
        "key.doc_id", "sentence", "words"
    )
    assert_rows_equal(
        toxic_df, [(n, 1, [INSULTS[n // 4 % 4]]) for n in range(0, 240, 4)]
    )
    assert sentences_df.filter("label = 0").count() == 3 * 180


def test_flags_obfuscated_insults_but_not_similar_words_or_edge_cases(spark, labelled):
    toxic_words = ["idiot", "IDIOT!", "i.d.i.o.t", "i d i o t"]
    toxic_words += ["idiiot", "stuxpid", "wort-hlesss", "mor0on"]
    clean_words = ["idiom", "student", "worth", "morning", "studio", "wordless"]
    rows = [
        (n, f"{generate_passage(n, 6)} {word} there")
        for n, word in enumerate(toxic_words + clean_words)
    ]
    rows += [(-1, f"{generate_passage(0, 30_000)} moron"), (None, "you moron"), rows[0]]
    expected = [
        (doc_id, doc_id is None or doc_id < len(toxic_words)) for doc_id, _ in rows
    ]
    model = toxicity.fit_toxicity_model(*labelled)
    scores_df = toxicity.score_toxicity(
        documents(spark, rows + make_edge_case_rows()), model
    )
    assert_rows_equal(
        scores_df.filter("score BETWEEN 0 AND 1").selectExpr("doc_id", "score >= 0.3"),
        expected + [(doc_id, False) for doc_id, _ in make_edge_case_rows()],
    )


def test_chunking_long_token_keeps_insult_intact_at_any_offset():
    classifier = toxicity.InsultClassifier(
        SubsequenceKernel(["worthless"]), np.ones(1), 0.0
    )
    margins = classifier.margins(
        [("z" * offset + "worthless").ljust(96, "z") for offset in range(8, 72)]
    )
    unchunked_margins = classifier.margins(
        [("z" * offset + "worthless").ljust(32, "z") for offset in range(24)]
    )
    assert margins.min() >= unchunked_margins.min() > 0


@pytest.mark.parametrize("max_insults, known", [(2, 2), (None, 4)])
def test_fit_respects_vocabulary_limits(labelled, max_insults, known):
    model = toxicity.fit_toxicity_model(
        *labelled, max_insults=max_insults, max_clean_words=10
    )
    landmarks = set(model.machine.kernel.landmarks)
    assert (len(landmarks & set(INSULTS)), len(landmarks - set(INSULTS))) == (known, 10)


@pytest.mark.parametrize("marks", [[], [(-5, 1), (1001, 0), (1003, 0), (1005, 0)]])
def test_model_trained_without_insults_returns_constant_score(spark, marks):
    docs_df = documents(spark, make_edge_case_rows())
    model = toxicity.fit_toxicity_model(docs_df, create_df(spark, LABEL_SCHEMA, marks))
    assert (
        toxicity.score_toxicity(docs_df, model).select("score").distinct().count() == 1
    )
    assert toxicity.score_toxicity(docs_df.limit(0), model).count() == 0


def test_holdout_predictions_meet_auc_and_accuracy_thresholds(spark, samples):
    data_dir = str(samples / "sf0.1")
    predictions = get_holdout_predictions(
        spark, data_dir, queries.toxicity_scores(spark, data_dir), "toxic"
    )
    assert pairwise_auc((label, score) for label, score, _ in predictions) >= 0.97
    assert np.mean([label == predicted for label, _, predicted in predictions]) >= 0.98
