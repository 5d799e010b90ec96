"""Score documents by their marginal probability under a subword unigram model.

The pieces come from a fixed, pretrained vocabulary. Its scores serve as a prior on the piece
probabilities, which are then fitted to the training texts. A document's probability is the sum over
all its segmentations, computed with the forward algorithm in log space. A word-level unigram model
with add-one smoothing provides a baseline score.

Word counts cover all training texts and are stored in a table. A bounded number of the most
frequent words is broadcast. The rest are joined against the table, so the join has no hot keys.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.llm.corpus import select_keyed_texts
from lakekit.llm.lattice import END, Lattice, PieceTrie, read_pieces
from lakekit.llm.staging import stored
from lakekit.llm.tasks import Columns, map_batches, prepare_workers, encode_utf8
from lakekit.llm.words import lengths_to_offsets
from lakekit.operators.ranking import nth_smallest
from lakekit.session import rebalance_if_needed

MAX_BROADCAST_WORDS = 250_000

_MAX_BROADCAST_WORD_BYTES = 64
_MAX_BUFFERED_WORDS = 500_000
# Strength of the vocabulary prior, as a total pseudo-count of training pieces.
_PRIOR_PIECES = 10_000
_PARTIAL_SCORES_SCHEMA = """doc_id bigint, n_tokens bigint, n_frequent bigint, log_counts double,
    score double, rare_words array<binary>"""


@dataclass(frozen=True)
class Subwords:
    """A subword vocabulary and the natural log-probability of each piece."""

    trie: PieceTrie
    log_probabilities: np.ndarray

    def log_likelihoods(self, words: list[bytes]) -> np.ndarray:
        return Lattice(self.trie, words).log_likelihoods(self.log_probabilities)


@dataclass(frozen=True)
class LanguageModel:
    """A subword model and the word counts (`word`, `count`) of its training documents."""

    subwords: Subwords
    word_counts: DataFrame
    documents: int


def fit_language_model(
    documents: DataFrame, vocabulary_path: str, passes: int = 1
) -> LanguageModel:
    """Count the words in all documents and fit SentencePiece probabilities to the counts.

    Runs `passes` iterations of expectation maximisation (EM) over the distinct words. With zero
    passes or no documents, the vocabulary's scores are unchanged. Duplicate rows are all counted.
    """
    prepare_workers(documents.sparkSession)
    texts = select_keyed_texts(rebalance_if_needed(documents)).select("text")
    partial_counts = texts.mapInArrow(_count_words, "word binary, count bigint")
    word_counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    pieces, prior = read_pieces(vocabulary_path)
    subwords = Subwords(PieceTrie(pieces), np.log(prior))
    n_documents = documents.count()
    for _ in range(passes):
        piece_counts = (
            _compute_expected_counts(word_counts, subwords) + _PRIOR_PIECES * prior
        )
        piece_counts[END] += n_documents
        subwords = replace(
            subwords, log_probabilities=np.log(piece_counts / piece_counts.sum())
        )
    return LanguageModel(subwords, word_counts, n_documents)


def score_likelihood(
    documents: DataFrame,
    model: LanguageModel,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return each full text's log10 probability by subwords (`score`) and words (`base_score`).

    Texts are split on ASCII whitespace with A-Z lowercased, and one end token is appended.
    Also returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and `train_tokens`.
    A null or empty text contains only the end token. IDs are passed through, so they may be null or
    duplicated. `max_broadcast_words` affects the query plan, not the result.
    """
    counts = model.word_counts
    n_words, n_distinct = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    train_tokens = n_words + model.documents
    has_end = int(model.documents > 0)
    scorer = _Scorer(model.subwords, _get_frequent_words(counts, max_broadcast_words))
    broadcast_scorer = documents.sparkSession.sparkContext.broadcast(scorer)
    partial_scores = map_batches(
        select_keyed_texts(rebalance_if_needed(documents)),
        lambda batch: broadcast_scorer.value.score(batch),
        _PARTIAL_SCORES_SCHEMA,
    )
    staged_scores = stored(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_word_stats = (
        staged_scores.select("row", F.explode("rare_words").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    numerators = (
        F.col("log_counts")
        + F.zeroifnull("rare_logs")
        + math.log10(model.documents + 1)
    )
    denominator = math.log10(train_tokens + n_distinct + has_end + 1)
    return staged_scores.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.zeroifnull("n_rare") + has_end).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (numerators - F.col("n_tokens") * denominator).alias("base_score"),
        "score",
    )


class _Scorer:
    """Computes subword scores and partial baseline scores, and emits rare words for the join."""

    def __init__(self, subwords: Subwords, frequent_words: pa.Table):
        self._subwords = subwords
        self._numbers = {
            word: i for i, word in enumerate(frequent_words["word"].to_pylist())
        }
        word_batches = (
            batch["word"].to_pylist() for batch in frequent_words.to_batches(20_000)
        )
        # The trailing zero is a sentinel for rare words, which map to index -1.
        self._likelihoods = np.concatenate(
            [*map(subwords.log_likelihoods, word_batches), [0.0]]
        )
        self._log_counts = np.append(
            np.log10(frequent_words["count"].to_numpy() + 1), 0
        )

    def score(self, batch: pa.RecordBatch) -> Columns:
        tokenized = [text.lower().split() for text in encode_utf8(batch["text"])]
        words = list(chain.from_iterable(tokenized))
        counts = np.array([len(doc) for doc in tokenized])
        word_ids = np.fromiter(
            map(self._numbers.get, words, repeat(-1)), np.int64, len(words)
        )
        rare_indices = np.flatnonzero(word_ids < 0)
        rare_words = [words[i] for i in rare_indices.tolist()]
        log_likelihoods = self._likelihoods[word_ids]
        log_likelihoods[rare_indices] = self._subwords.log_likelihoods(rare_words)
        doc_indices = np.repeat(np.arange(len(batch)), counts)
        end_log_probability = self._subwords.log_probabilities[END]
        totals = (
            np.bincount(doc_indices, log_likelihoods, len(batch)) + end_log_probability
        )
        rare_offsets = np.searchsorted(rare_indices, lengths_to_offsets(counts))
        return {
            "doc_id": batch["key"].field("doc_id"),
            "n_tokens": counts + 1,
            "n_frequent": counts - np.diff(rare_offsets),
            "log_counts": np.bincount(
                doc_indices, self._log_counts[word_ids], len(batch)
            ),
            "score": totals / math.log(10),
            "rare_words": pa.ListArray.from_arrays(
                rare_offsets, pa.array(rare_words, pa.binary())
            ),
        }


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for a partition, flushing whenever the buffer exceeds its limit."""
    counter: Counter = Counter()

    def flush() -> pa.RecordBatch:
        words = pa.array(list(counter), pa.binary())
        counts = pa.array(counter.values(), pa.int64())
        counter.clear()
        return pa.record_batch({"word": words, "count": counts})

    for batch in batches:
        for text in encode_utf8(batch["text"]):
            counter.update(text.lower().split())
        if len(counter) > _MAX_BUFFERED_WORDS:
            yield flush()
    yield flush()


def _compute_expected_counts(word_counts: DataFrame, subwords: Subwords) -> np.ndarray:
    """Return each piece's expected count over all segmentations of the words (the E-step)."""
    broadcast_subwords = word_counts.sparkSession.sparkContext.broadcast(subwords)

    def compute_batch_counts(batch: pa.RecordBatch) -> Columns:
        lattice = Lattice(broadcast_subwords.value.trie, batch["word"].to_pylist())
        counts = lattice.expected_counts(
            broadcast_subwords.value.log_probabilities, batch["count"].to_numpy()
        )
        return {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}

    partial_counts = map_batches(
        word_counts, compute_batch_counts, "piece int, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    vocabulary_size = len(subwords.log_probabilities)
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), vocabulary_size
    )


def _get_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` of the most frequent short words, without sorting."""
    short_words = word_counts.filter(F.length("word") <= _MAX_BROADCAST_WORD_BYTES)
    cutoff = nth_smallest(
        short_words, F.col("count"), lambda n_words: n_words - limit
    ).get(None, 0)
    return short_words.filter(F.col("count") > cutoff).toArrow()
