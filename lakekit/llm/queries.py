"""Queries that run each corpus operator on a full dataset and summarise the results per row.

The data directory contains `documents`, `labels`, `benchmark` and `embeddings`. Tokenizer files are
read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm import bpe, quality, toxicity
from lakekit.llm.corpus import in_fold
from lakekit.llm.decontamination import flag_contamination
from lakekit.llm.identifiers import MAIN_KINDS
from lakekit.llm.language_model import fit_language_model, score_likelihood
from lakekit.llm.license_templates import KEY_PHRASES
from lakekit.llm.licenses import scan_licenses
from lakekit.llm.near_duplicates import cluster_near_duplicates
from lakekit.llm.sanitization import find_personal_data
from lakekit.llm.substrings import remove_repeated_passages
from lakekit.llm.vector_search import build_approximations, top_k
from lakekit.sources.datasets import read_dataset

BPE_TOKENIZER = "word_bpe_49k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"

# Holdout split for each model, as (held-out fold, number of folds).
QUALITY_HOLDOUT = (0, 5)
TOXICITY_HOLDOUT = (2, 4)
LIKELIHOOD_HOLDOUT = (2, 7)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to the named tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def training_labels(
    spark: SparkSession, data_dir: str, label_column: str, holdout: tuple[int, int]
) -> DataFrame:
    """Return `doc_id` and the given column as `label`, excluding the held-out fold."""
    labels = read_dataset(spark, data_dir, "labels").filter(~in_fold(*holdout))
    return labels.select("doc_id", F.col(label_column).alias("label"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and return word counts and a hash of each remaining text."""
    cleaned = remove_repeated_passages(
        read_dataset(spark, data_dir, "documents"), window=50
    )
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(single_spaced, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum coverage."""
    documents = read_dataset(spark, data_dir, "documents")
    flagged = flag_contamination(documents, read_dataset(spark, data_dir, "benchmark"))
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_items"),
        F.zeroifnull(F.array_max("leaks.coverage")).alias("coverage"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, redaction spans and sanitised text hash."""
    pii = find_personal_data(read_dataset(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in MAIN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*MAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("sanitized_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on four of five folds."""
    documents = read_dataset(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT)
    scores = quality.score_quality(documents, quality.fit_line_model(documents, labels))
    return _build_predictions(scores, QUALITY_HOLDOUT, quality.MIN_SCORE)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each id divisible by 20.

    Embeddings are first quantised to integers in steps of 1/64.
    """

    def quantize(value: Column) -> Column:
        return F.when(F.abs(value) < float("inf"), F.floor(64 * value.cast("double")))

    embeddings = read_dataset(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    index = build_approximations(vectors)
    return top_k(index, index.rows.filter(F.col("vec_id") % 20 == 0), k=20)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the license key phrase positions and detected licenses for each document."""
    scanned = scan_licenses(read_dataset(spark, data_dir, "documents"))
    phrases = F.filter("spans", lambda span: span["template"] < len(KEY_PHRASES))

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(phrases["start"]).cast("bigint").alias("first_word"),
        F.array_max(phrases["start"]).cast("bigint").alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.zeroifnull(F.array_max("spans.score")).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    documents = read_dataset(spark, data_dir, "documents")
    return cluster_near_duplicates(documents, shingle_words=2, threshold=0.8)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three of four folds."""
    documents = read_dataset(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT)
    scores = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity_model(documents, labels)
    )
    return _build_predictions(scores, TOXICITY_HOLDOUT, toxicity.MIN_SCORE)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    path = tokenizer_path(BPE_TOKENIZER, tokenizer_dir)
    documents = read_dataset(spark, data_dir, "documents")
    return bpe.encode(documents, path, ["n_tokens", "packed", "decoded"]).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood with language models trained on six of seven folds."""
    documents = read_dataset(spark, data_dir, "documents")
    held_out = in_fold(*LIKELIHOOD_HOLDOUT)
    path = tokenizer_path(SUBWORD_VOCABULARY, tokenizer_dir)
    scores = score_likelihood(
        documents, fit_language_model(documents.filter(~held_out), path)
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def _build_predictions(
    scores: DataFrame, holdout: tuple[int, int], min_score: float
) -> DataFrame:
    predicted = (F.col("score") >= min_score).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(*holdout).alias("held_out"), "score", predicted
    )
