"""Tests for quality scoring. The junk lines are synthetic, deliberately corrupted text."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakekit.llm import quality, queries
from lakekit.llm.corpus import in_fold
from lakekit.llm.line_features import FEATURE_COUNT, Lines
from lakekit.sources.datasets import read_dataset
from tests.llm.support import (
    documents,
    get_holdout_predictions,
    make_edge_case_rows,
    generate_passage,
    generate_words,
)
from tests.support import assert_rows_equal, create_df

PARAMETERS = np.random.default_rng(0).normal(size=FEATURE_COUNT + 4) / 2
TEXTS = [
    b"One line.\n\n  two | two | 2\nTHREE!!\r\nand the fourth",
    b"",
    b"alone",
    b"a\nb",
]


def good_line(seed):
    return generate_passage(seed, 12).capitalize() + "."


def junk_line(seed):
    return " | ".join(generate_words(seed, 12))


def compute_label_sequence_weights(model, text):
    """Return the unnormalised weight of every possible label sequence for the lines of a text."""
    emission_scores = Lines([text]).features @ model.weights
    return {
        states: np.exp(
            emission_scores @ states
            + sum(model.transitions[pair] for pair in pairwise(states))
        )
        for states in product((0, 1), repeat=len(emission_scores))
    }


@pytest.fixture(scope="module")
def model(spark):
    line_generators = (junk_line, good_line)
    rows = [
        (n, "\n".join(line_generators[n % 2]((n, i)) for i in range(1 + n % 7)))
        for n in range(200)
    ]
    labels_df = create_df(
        spark, "doc_id bigint, label int", [(n, n % 2) for n in range(-5, 200)]
    )
    return quality.fit_line_model(
        documents(spark, rows + make_edge_case_rows()), labels_df
    )


def test_marginals_and_scores_match_sums_over_all_label_sequences():
    model = quality.LineModel.unpacked(PARAMETERS)
    marginals = []
    scores = []
    for text in TEXTS:
        weights = compute_label_sequence_weights(model, text)
        line_marginals = np.average(
            list(weights), axis=0, weights=list(weights.values())
        )
        lengths = [len(line.strip()) for line in text.split(b"\n") if line.strip()]
        marginals.extend(line_marginals)
        scores.append(np.average(line_marginals, weights=lengths) if lengths else 0)
    assert model.marginals(Lines(TEXTS)) == pytest.approx(marginals)
    assert model.scores(TEXTS) == pytest.approx(scores)


def test_loss_matches_sequence_likelihood_and_gradient_matches_finite_differences():
    lines, states = Lines(TEXTS[:1]), (1, 0, 0, 1)

    def loss(parameters, states=states):
        inputs = (lines.features, np.array(states), lines.counts)
        return quality.negative_log_likelihood(*inputs, parameters)

    weights = compute_label_sequence_weights(
        quality.LineModel.unpacked(PARAMETERS), TEXTS[0]
    )
    loss_delta = loss(PARAMETERS, (0, 0, 0, 0))[0] - loss(PARAMETERS)[0]
    assert loss_delta == pytest.approx(np.log(weights[states] / weights[0, 0, 0, 0]))
    steps = np.eye(len(PARAMETERS)) * 1e-6
    numerical_gradient = [
        (loss(PARAMETERS + step)[0] - loss(PARAMETERS - step)[0]) / 2e-6
        for step in steps
    ]
    assert loss(PARAMETERS)[1] == pytest.approx(numerical_gradient, abs=1e-5)


def test_distinguishes_good_and_junk_lines_within_document(spark, model):
    lines = [*map(good_line, "abcde"), "", *map(junk_line, "fghij")]
    docs_df = documents(spark, [(1, "\n".join(lines))])
    line_scores = dict(
        quality.label_lines(docs_df, model).select("line", "good").collect()
    )
    assert sorted(line_scores) == [0, 1, 2, 3, 4, 6, 7, 8, 9, 10]
    assert (
        min(line_scores[i] for i in range(4))
        > 0.9
        > 0.1
        > max(line_scores[i] for i in range(7, 11))
    )
    assert 0.3 < quality.score_quality(docs_df, model).first().score < 0.7


def test_scores_edge_cases_and_filters_by_score(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, good_line(1)),
        (2, junk_line(2)),
        (3, "Line.\n" * 20_000),
    ]
    scores = model.scores([(text or "").encode() for _, text in rows])
    assert ((scores >= 0) & (scores <= 1)).all() and not scores[:4].any()
    docs_df = documents(spark, rows)
    assert_rows_equal(
        quality.score_quality(docs_df, model),
        zip((row[0] for row in rows), scores.tolist()),
    )
    passing_rows = [row for row, score in zip(rows, scores) if score >= 0.3]
    assert rows[-3] in passing_rows and rows[-2] not in passing_rows
    assert_rows_equal(
        quality.filter_by_quality(docs_df, model), documents(spark, passing_rows)
    )


def test_empty_training_set_gives_neutral_score(spark):
    empty_df = documents(spark, [])
    model = quality.fit_line_model(
        empty_df, create_df(spark, "doc_id bigint, label int", [(1, 1)])
    )
    assert model.scores([b"any text"]) == [0.5]
    assert quality.score_quality(empty_df, model).count() == 0


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, samples, tmp_path
):
    data_dir = str(samples / "sf0.01")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label = F.when(in_fold(*queries.QUALITY_HOLDOUT), 1 - F.col("quality"))
    labels_df = read_dataset(spark, data_dir, "labels")
    flipped_df = labels_df.withColumn("quality", F.coalesce(flipped_label, "quality"))
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    scores_df = queries.quality_scores(spark, data_dir)
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), scores_df)
    predictions = get_holdout_predictions(spark, data_dir, scores_df, "quality")
    assert np.mean([label == predicted for label, _, predicted in predictions]) >= 0.97
