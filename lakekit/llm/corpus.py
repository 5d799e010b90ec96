"""Document keys and projections for the operators, and training data sampling for their models.

Only `doc_id` and `text` are read from a document table, so other columns may have any name. Null
text is treated as empty. Results are joined back to rows on `key`, a composite of the id and a
hash of the text. Ids may therefore be null or shared by different texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
KEY_FIELD = f"key {_KEY_TYPE}"


def _document_text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _document_key() -> Column:
    """Build the join key in its exact stored type, to avoid an implicit cast and extra shuffle."""
    return F.struct("doc_id", F.xxhash64(_document_text())).cast(_KEY_TYPE).alias("key")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select a non-null `key` and `text` for each document."""
    return documents.select(_document_key(), _document_text().alias("text"))


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select `key` and the full `row`, nested in a struct to avoid name collisions in joins."""
    return documents.select(_document_key(), F.struct("*").alias("row"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample labelled documents within both limits, returning `key`, full `text` and `label`.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, as are texts with
    conflicting labels. Texts are deduplicated, and those with the smallest hashes are selected,
    so the sample is independent of partitioning.
    """
    texts = select_keyed_texts(documents)
    valid_labels = labels.filter(F.col("label").isin(0, 1)).select(
        "doc_id", F.col("label").cast("int")
    )
    sort_columns = ["text_hash", "bytes"]
    sampled_labels = (
        texts.select("key.*", F.octet_length("text").alias("bytes"))
        .filter(F.col("bytes") <= max_bytes)
        .join(valid_labels.distinct(), "doc_id")
        .groupBy(*sort_columns)
        .agg(F.min("doc_id").alias("doc_id"), F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .orderBy(*sort_columns)
        .limit(max_documents)
        .withColumn("total", F.sum("bytes").over(Window.orderBy(*sort_columns)))
        .filter(F.col("total") <= max_bytes)
        .select(
            F.struct("doc_id", "text_hash").alias("key"), F.col("label").cast("int")
        )
    )
    return texts.join(F.broadcast(sampled_labels), "key").distinct()
