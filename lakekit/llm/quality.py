"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its emission score comes from its own features and those of its
neighbours, and transition weights model dependencies between adjacent lines. A document's score is
the length-weighted mean of its lines' forward-backward marginals. Scoring requires no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.llm.corpus import KEY_FIELD, select_keyed_texts, sample_labelled_documents
from lakekit.llm.fitting import minimize, sigmoid
from lakekit.llm.line_features import FEATURE_COUNT, Lines
from lakekit.llm.tasks import (
    Columns,
    iter_bounded_slices,
    map_batches,
    prepare_workers,
    encode_utf8,
)
from lakekit.llm.words import lengths_to_offsets
from lakekit.session import rebalance_if_needed

MIN_SCORE = 0.3

_TRAINING_CHAIN_LINES = 32
_REGULARIZATION = 0.05
_TRAINING_STEPS = 120


@dataclass(frozen=True)
class LineModel:
    """A line-level CRF. `weights` give the log-odds of good; `transitions[s, t]` scores s -> t."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def unpacked(cls, parameters: np.ndarray) -> "LineModel":
        return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

    def beliefs(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each line's forward message, emission score and backward message as log-odds.

        `counts` holds the number of lines in each chain.
        """
        emissions = features @ self.weights
        backward = _compute_forward_messages(
            emissions[::-1], counts[::-1], self.transitions.T
        )[::-1]
        return (
            _compute_forward_messages(emissions, counts, self.transitions),
            emissions,
            backward,
        )

    def marginals(self, lines: Lines) -> np.ndarray:
        """Return the marginal probability that each line is good, given its full document."""
        return sigmoid(sum(self.beliefs(lines.features, lines.counts)))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        lines = Lines(texts)
        doc_indices = np.repeat(np.arange(len(texts)), lines.counts)
        weighted_sums = np.bincount(
            doc_indices, lines.lengths * self.marginals(lines), len(texts)
        )
        return weighted_sums / np.maximum(
            np.bincount(doc_indices, lines.lengths, len(texts)), 1
        )


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_bytes: int = 16 * 1024**2,
    max_lines: int = 200_000,
) -> LineModel:
    """Fit the CRF on a bounded sample from `sample_labelled_documents`.

    Each line inherits its document's label, where 1 means good. The documents are concatenated and
    split into fixed-length chains, so the model sees state changes and learns to distinguish lines
    within a text. With no labelled lines, the model gives every line a probability of 0.5.
    """
    sample = sample_labelled_documents(documents, labels, max_documents, max_bytes)
    schema = f"{KEY_FIELD}, line int, label int, features array<double>"
    lines = map_batches(sample, _extract_labelled_lines, schema)
    table = (
        lines.orderBy("key.text_hash", "line").limit(max_lines).drop("key").toArrow()
    )
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_COUNT)
    )
    counts = np.diff(np.arange(0, len(table), _TRAINING_CHAIN_LINES), append=len(table))
    objective = partial(
        negative_log_likelihood, features, table["label"].to_numpy(), counts
    )
    return LineModel.unpacked(
        minimize(objective, FEATURE_COUNT + 4, _TRAINING_STEPS, tolerance=1e-5)
    )


def score_quality(documents: DataFrame, model: LineModel) -> DataFrame:
    """Return each row's `doc_id` and full-text quality `score`, from 0 (all bad) to 1 (all good).

    A null or blank text scores 0. IDs are passed through, so they may be null or duplicated.
    """
    prepare_workers(documents.sparkSession)
    return select_keyed_texts(rebalance_if_needed(documents)).select(
        "key.doc_id", _quality_score(model).alias("score")
    )


def filter_by_quality(
    documents: DataFrame, model: LineModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least `min_score` under `score_quality`, preserving all columns."""
    prepare_workers(documents.sparkSession)
    return documents.filter(_quality_score(model) >= min_score)


def label_lines(documents: DataFrame, model: LineModel) -> DataFrame:
    """Return `doc_id`, the zero-based `line` and the `good` probability for each non-blank line."""

    def label_batch(batch: pa.RecordBatch) -> Columns:
        lines = Lines(encode_utf8(batch["text"]))
        doc_indices = np.repeat(np.arange(len(batch)), lines.counts)
        doc_ids = batch["key"].field("doc_id").take(doc_indices)
        return {
            "doc_id": doc_ids,
            "line": lines.numbers,
            "good": model.marginals(lines),
        }

    return map_batches(
        select_keyed_texts(documents),
        label_batch,
        "doc_id bigint, line int, good double",
    )


def negative_log_likelihood(
    features: np.ndarray, states: np.ndarray, counts: np.ndarray, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised loss and gradient for true `states` and chain lengths `counts`."""
    model = LineModel.unpacked(parameters)
    forward, emissions, backward = model.beliefs(features, counts)
    chain_starts = lengths_to_offsets(counts)[:-1]
    successors = np.delete(np.arange(len(states)), chain_starts)
    # Pairwise marginals: the joint state distribution of each line and its predecessor.
    left = (forward + emissions)[successors - 1]
    right = (emissions + backward)[successors]
    log_joint = np.stack([np.zeros(len(successors)), right, left, left + right])
    log_joint += model.transitions.reshape(4, 1)
    log_joint -= log_joint.max(axis=0)
    log_joint -= np.log(np.exp(log_joint).sum(axis=0))
    observed_transitions = 2 * states[successors - 1] + states[successors]

    # A chain's likelihood factorises as P(first state) times each P(state | previous state).
    log_odds = forward + emissions + backward
    log_unary = -np.logaddexp(0, np.where(states == 1, -log_odds, log_odds))
    log_pairwise = log_joint[observed_transitions, np.arange(len(successors))]
    log_likelihood = (
        log_unary[chain_starts].sum() + (log_pairwise - log_unary[successors - 1]).sum()
    )
    weight_grad = (sigmoid(log_odds) - states) @ features
    transition_grad = np.exp(log_joint).sum(axis=1) - np.bincount(
        observed_transitions, minlength=4
    )
    loss = _REGULARIZATION / 2 * (parameters @ parameters) - log_likelihood
    return (
        loss,
        np.concatenate([weight_grad, transition_grad]) + _REGULARIZATION * parameters,
    )


def _compute_forward_messages(
    emissions: np.ndarray, counts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run the forward algorithm in log-odds space, advancing all chains one line per step."""
    messages = np.zeros(len(emissions))
    offsets = lengths_to_offsets(counts)
    line_indices, ends = offsets[:-1] + 1, offsets[1:]
    while (active := line_indices < ends).any():
        line_indices = line_indices[active]
        ends = ends[active]
        belief = (messages[line_indices - 1] + emissions[line_indices - 1])[:, None]
        log_bad, log_good = np.logaddexp(transitions[0], belief + transitions[1]).T
        messages[line_indices] = log_good - log_bad
        line_indices = line_indices + 1
    return messages


def _extract_labelled_lines(batch: pa.RecordBatch) -> Columns:
    lines = Lines(encode_utf8(batch["text"]))
    doc_indices = np.repeat(np.arange(len(batch)), lines.counts)
    feature_offsets = np.arange(len(doc_indices) + 1) * FEATURE_COUNT
    return {
        "key": batch["key"].take(doc_indices),
        "line": lines.numbers,
        "label": batch["label"].take(doc_indices),
        "features": pa.ListArray.from_arrays(feature_offsets, lines.features.ravel()),
    }


def _quality_score(model: LineModel) -> Column:
    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = [
            model.scores(encode_utf8(chunk))
            for chunk in iter_bounded_slices(texts.fill_null(""))
        ]
        return pa.array(np.concatenate([[], *scores]))

    return score_texts(F.col("text").cast("string"))
