"""Score toxicity with a support vector machine (SVM) over a subsequence string kernel.

A sentence is as toxic as its most toxic word, so training uses multiple-instance learning with each
labelled sentence as a bag of words: a clean sentence has no insults and a toxic sentence has one.
The kernel uses a Nystroem approximation and is robust to characters inserted into an insult.
Punctuation and spaces between the letters of a word are removed first. Logistic regression
calibrates the highest margins of a text into its score. Scoring does not require a shuffle.
"""

import math
import random
import string
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.llm.corpus import select_keyed_texts, sample_labelled_documents
from lakekit.llm.expressions import matches
from lakekit.llm.fitting import minimize, sigmoid
from lakekit.llm.staging import scratch_tables
from lakekit.llm.subsequence_kernel import SubsequenceKernel
from lakekit.llm.tasks import Columns, WordCache, map_batches, encode_utf8
from lakekit.llm.words import lengths_to_offsets
from lakekit.session import rebalance_if_needed

MIN_SCORE = 0.3

# Longer words are scored in chunks of this length, with 50% overlap.
_WORD_CHARACTERS = 32
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Expected probability that a text containing an insult is labelled toxic.
_INSULT_PRECISION = 0.95
_SVM_REGULARIZATION = 0.05
_CALIBRATION_REGULARIZATION = 0.3
_TRAINING_STEPS = 150
_MARGIN_FEATURES = ("highest", "worst_mean", "chances")


class InsultClassifier:
    """A kernel SVM whose margin is positive for insults and negative for all other words."""

    def __init__(
        self, kernel: SubsequenceKernel, coefficients: np.ndarray, bias: float
    ):
        self.kernel = kernel
        self.coefficients = coefficients.astype(np.float32)
        self.bias = bias

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's margin (the maximum over its chunks), clipped to [-1, 1]."""
        size = _WORD_CHARACTERS
        step = _WORD_CHARACTERS // 2
        starts = [range(0, max(len(word) - step, 1), step) for word in words]
        chunks = [
            word[i : i + size]
            for word, word_starts in zip(words, starts)
            for i in word_starts
        ]
        margins = np.empty(len(chunks))
        for indices, block in self.kernel.blocks(chunks):
            margins[indices] = (
                np.einsum("wl,l->w", block, self.coefficients) + self.bias
            )
        offsets = lengths_to_offsets([len(word_starts) for word_starts in starts])[:-1]
        return np.maximum.reduceat(margins, offsets).clip(-1, 1)

    def measures(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's max margin, mean of its top 1% of margins and log distinct word count.

        The mean covers at least two words, padded with -1 for shorter texts. The word count is
        included because each distinct word is another opportunity for a false positive.
        """
        tokenized = [text.split() for text in texts]
        margins = np.array(self._known(list(chain.from_iterable(tokenized))))
        by_text = np.split(
            margins, lengths_to_offsets([len(words) for words in tokenized])[1:-1]
        )
        top_margins = (
            np.sort(np.append(m, [-1, -1]))[-2 - len(m) // 100 :] for m in by_text
        )
        vocab_sizes = [
            len(set(words)) if self.kernel.landmarks else 0 for words in tokenized
        ]
        return np.column_stack(
            [[(m[-1], m.mean()) for m in top_margins], np.log1p(vocab_sizes) / 4]
        )

    @cached_property
    def _known(self) -> WordCache:
        return WordCache(
            lambda words: self.margins([word.decode() for word in words]).tolist()
        )


class ToxicityModel(NamedTuple):
    """The insult classifier (`machine`) and its calibration weights and intercept (`curve`)."""

    machine: InsultClassifier
    curve: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    num_landmarks: int = 256,
    max_documents: int = 8_000,
    max_bytes: int = 32 * 1024**2,
    max_insults: int | None = 5_000,
    max_clean_words: int | None = 20_000,
) -> ToxicityModel:
    """Fit the model on a bounded sample from `sample_labelled_documents`; label 1 means toxic.

    Up to half of the landmarks are the most frequent insults, and the rest are the most similar
    clean words. Unless both labels occur, the model learns no insults and returns a constant score.

    The classifier is trained on the sample's `max_insults` most frequent insults and the
    `max_clean_words` clean words most similar to them. Pass None to disable either limit.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        sample = materialize(
            sample_labelled_documents(documents, labels, max_documents, max_bytes)
        )
        words = label_sentences(sample).select(
            "label", F.explode("words").alias("word")
        )
        word_counts = words.groupBy("label", "word").count().toArrow()
        classifier = _fit_insult_classifier(
            word_counts, num_landmarks, max_insults, max_clean_words
        )
        margins = _with_margins(sample.select("label", "text"), classifier).toArrow()
    return ToxicityModel(classifier, _fit_calibration(margins))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 (clean) to 1 (toxic) for each row's full text.

    Null texts and texts without words score like short clean texts. IDs are passed through
    unchanged, so they may be null or duplicated.
    """
    texts = select_keyed_texts(rebalance_if_needed(documents)).select(
        "key.doc_id", "text"
    )
    *weights, intercept = model.curve.tolist()
    log_odds = intercept + sum(
        weight * F.col(name) for weight, name in zip(weights, _MARGIN_FEATURES)
    )
    score = 1 / (1 + F.exp(-log_odds))
    return _with_margins(texts, model.machine).select("doc_id", score.alias("score"))


def label_sentences(sample: DataFrame) -> DataFrame:
    """Infer each sentence's `label`, and the `words` it applies to, from the document label.

    Clean documents contribute all their sentences and words. In a toxic document, each sentence is
    represented by the word whose stem has the strongest evidence of toxicity. It is labelled toxic
    if that evidence is at least half the document's maximum; other sentences are dropped.
    """
    sentences = sample.select(
        "key",
        "label",
        F.posexplode(F.split("text", r"[.!?]\s|\n")).alias("sentence", "text"),
    ).select("key", "label", "sentence", F.array_distinct(_words()).alias("words"))
    top_word = F.max(F.struct("evidence", "word"))
    toxic_sentences = (
        sentences.where("label = 1")
        .withColumn("word", F.explode("words"))
        .select(
            "key",
            "label",
            "sentence",
            "word",
            F.explode(_extract_stems(F.col("word"))).alias("stem"),
        )
        .join(_compute_stem_evidence(sample), "stem")
        .groupBy("key", "label", "sentence")
        .agg(
            top_word["evidence"].alias("evidence"),
            F.array(top_word["word"]).alias("words"),
        )
        .withColumn("strongest", F.max("evidence").over(Window.partitionBy("key")))
        .where(F.col("evidence") >= F.col("strongest") / 2)
    )
    return sentences.where("label = 0").unionByName(
        toxic_sentences.select(sentences.columns)
    )


def _normalize_text() -> Column:
    """Lowercase `text`, strip punctuation and symbols, and join spaced-out letters."""
    stripped = F.regexp_replace(F.lower("text"), r"[^\p{L}\s\p{N}]++", "")
    return F.regexp_replace(stripped, r" (?=\S(?!\S))(?<=(?<!\S)\S )", "")


def _words() -> Column:
    return matches(_normalize_text(), rf"\S{{1,{_WORD_CHARACTERS}}}")


def _extract_stems(word: Column) -> Column:
    padded = F.concat(word, F.lit(" "))
    return F.array(
        padded, *(F.substring(padded, 1, length) for length in _STEM_LENGTHS)
    )


def _compute_stem_evidence(sample: DataFrame) -> DataFrame:
    """Compute each stem's log-likelihood ratio (insult vs. base rate), keeping positive values."""
    num_texts, num_toxic = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (
        min(num_toxic / num_texts, _INSULT_PRECISION)
        if num_toxic
        else _INSULT_PRECISION
    )
    toxic_log_ratio = math.log(_INSULT_PRECISION / base_rate)
    clean_log_ratio = math.log((1 - _INSULT_PRECISION) / (1 - base_rate))
    stems = F.array_distinct(
        F.flatten(F.transform(F.array_distinct(_words()), _extract_stems))
    )
    evidence = (
        F.sum("label") * toxic_log_ratio + F.sum(1 - F.col("label")) * clean_log_ratio
    )
    return (
        sample.select("label", F.explode(stems).alias("stem"))
        .groupBy("stem")
        .agg(evidence.alias("evidence"))
        .where("evidence > 0")
    )


def _with_margins(texts: DataFrame, classifier: InsultClassifier) -> DataFrame:
    """Replace the `text` column with the classifier's margin features."""
    broadcast_classifier = texts.sparkSession.sparkContext.broadcast(classifier)
    passthrough = texts.drop("text")
    columns = passthrough.columns

    def compute_features(batch: pa.RecordBatch) -> Columns:
        features = broadcast_classifier.value.measures(encode_utf8(batch["text"])).T
        return {name: batch[name] for name in columns} | dict(
            zip(_MARGIN_FEATURES, features)
        )

    schema = ", ".join(
        [
            *map(" ".join, passthrough.dtypes),
            *(f"{name} double" for name in _MARGIN_FEATURES),
        ]
    )
    return map_batches(
        texts.withColumn("text", _normalize_text()), compute_features, schema
    )


def _fit_insult_classifier(
    word_counts: pa.Table,
    num_landmarks: int,
    max_insults: int | None,
    max_clean_words: int | None,
) -> InsultClassifier:
    """Train the SVM with squared hinge loss on words with a `label` and a `count`."""
    words = word_counts.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).to_pandas()
    insults = words[words["label"] == 1][:max_insults]
    clean = words[words["label"] == 0]
    if insults.empty or clean.empty:
        return InsultClassifier(SubsequenceKernel([]), np.zeros(0), -1.0)
    # Clean words unlike any insult lie outside the margin and would not become support vectors.
    top_insults = insults["word"][: num_landmarks // 2].tolist()
    similarity = np.empty(len(clean))
    for indices, block in SubsequenceKernel(top_insults).blocks(clean["word"].tolist()):
        similarity[indices] = block.max(axis=1)
    clean = clean.iloc[np.argsort(-similarity, kind="stable")[:max_clean_words]]
    kernel = SubsequenceKernel(
        list(dict.fromkeys([*top_insults, *clean["word"]]))[:num_landmarks]
    )

    counts = [*clean["count"], *insults["count"]]
    examples = list(zip([*clean["word"], *insults["word"]], np.sqrt(counts)))
    examples += _augment_with_insertions(examples[len(clean) :][: len(top_insults)])
    labels = np.where(np.arange(len(examples)) < len(clean), -1, 1)
    sample_weights = np.array([weight for _, weight in examples])
    projection = _nystroem_projection(kernel)
    features = kernel([word for word, _ in examples]) @ projection

    def squared_hinge_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = parameters[:-1], parameters[-1]
        slack = np.maximum(1 - labels * (features @ weights + bias), 0)
        margin_grad = -2 * sample_weights * slack * labels
        loss = sample_weights @ slack**2 + _SVM_REGULARIZATION / 2 * (weights @ weights)
        return loss, np.append(
            margin_grad @ features + _SVM_REGULARIZATION * weights, margin_grad.sum()
        )

    parameters = minimize(squared_hinge_loss, features.shape[1] + 1, _TRAINING_STEPS)
    return InsultClassifier(kernel, projection @ parameters[:-1], float(parameters[-1]))


def _augment_with_insertions(
    insults: Sequence[tuple[str, float]],
) -> list[tuple[str, float]]:
    """Generate one variant of each insult per interior position by inserting a random letter.

    The variants' sample weights sum to the weight of the original insult.
    """
    rng = random.Random(0)
    return [
        (
            word[:i] + rng.choice(string.ascii_lowercase) + word[i:],
            weight / (len(word) - 1),
        )
        for word, weight in insults
        for i in range(1, len(word))
    ]


def _nystroem_projection(kernel: SubsequenceKernel) -> np.ndarray:
    """Return the matrix that maps kernel values at the landmarks to Nystroem features.

    Inner products of these features approximate the kernel.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel(kernel.landmarks).astype(float))
    is_stable = eigenvalues > 1e-6
    return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])


def _fit_calibration(margins: pa.Table) -> np.ndarray:
    """Fit a logistic regression of `label` on the margin features, adding one clean empty text."""
    columns = [*_MARGIN_FEATURES, "label"]
    sorted_margins = margins.sort_by([(name, "ascending") for name in columns])
    rows = np.vstack(
        [np.column_stack([sorted_margins[name] for name in columns]), [-1, -1, 0, 0]]
    )
    features = np.column_stack([rows[:, :-1], np.ones(len(rows))])
    labels = rows[:, -1]

    def log_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        loss = np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
        gradient = (sigmoid(log_odds) - labels) @ features
        return (
            loss + _CALIBRATION_REGULARIZATION / 2 * (weights @ weights),
            gradient + _CALIBRATION_REGULARIZATION * weights,
        )

    return minimize(log_loss, features.shape[1], _TRAINING_STEPS)
