"""Corpus pipeline: quality filtering, deduplication, decontamination, PII masking, tokenization.

Each stage takes the session, the previous stage's output, and the data directory containing
`documents`, `labels` and `benchmark`. Every stage except the last preserves its input columns,
regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm import bpe
from lakekit.llm.decontamination import drop_contaminated
from lakekit.llm.near_duplicates import drop_near_duplicates
from lakekit.llm.quality import fit_line_model, filter_by_quality
from lakekit.llm.queries import (
    BPE_TOKENIZER,
    QUALITY_HOLDOUT,
    tokenizer_path,
    training_labels,
)
from lakekit.llm.sanitization import sanitize
from lakekit.llm.staging import scratch_tables, stored
from lakekit.sources.datasets import read_dataset


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality model fitted on the labelled documents; always drop null or blank text.

    If no documents are labelled, all other text is kept. Null ids and duplicate rows pass through.
    """
    labels = training_labels(spark, sf_dir, "quality", QUALITY_HOLDOUT)
    return filter_by_quality(docs, fit_line_model(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Null and blank texts never match as near duplicates. Identical rows are deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and words that reveal them, and recompute `n_chars` if present.

    No rows are dropped. Null text remains null and has a null `n_chars`.
    """
    sanitized_df = sanitize(docs)
    if "n_chars" not in docs.columns:
        return sanitized_df
    return sanitized_df.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, token `ids` and the SHA-256 of the decoded text for each row.

    Null or empty text produces no tokens.
    """
    encoded_df = bpe.encode(
        docs, tokenizer_path(BPE_TOKENIZER), ["n_tokens", "ids", "decoded"]
    )
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", hide_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next to read."""
    docs = read_dataset(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
