"""Cluster near-duplicate documents using LSH forest candidates and exact Jaccard verification.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Similar sets in an LSH bucket are linked into candidate groups (families). Hot buckets are linked
   in full.
3. The `families` module computes exact clusters within each group from the full shingle sets, so
   no edges are lost to hot buckets.
"""

from functools import partial
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.llm.components import connected_components, replace_with_roots
from lakekit.llm.corpus import KEY_FIELD, select_keyed_rows, select_keyed_texts
from lakekit.llm.families import SimilarityVerifier
from lakekit.llm.lsh_forest import LSHForest
from lakekit.llm.shingles import shingle_sets
from lakekit.llm.staging import (
    skew_join_aggregates,
    scratch_tables,
    broadcast_staged_if_small,
    stored,
)
from lakekit.llm.tasks import Columns, map_batches
from lakekit.session import rebalance_if_needed

BLOCK_SHINGLES = 400_000

_SKETCH_SCHEMA = (
    f"{KEY_FIELD}, n_shingles bigint, digest binary, signature array<bigint>"
)


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace with A-Z lowercased. A text shorter than `shingle_words`
    becomes a single shingle. Returns one row per input row: `doc_id`, `n_shingles`, `component_id`
    (the smallest ID in its connected component) and `kept` (whether the two IDs are equal).

    A null or blank text has no shingles and matches nothing. Rows are matched on text regardless
    of ID; a cluster with only null IDs has a null `component_id`. `block_shingles` controls how
    much data a task holds in memory and does not affect the result.
    """
    clusters = _assign_clusters(documents, shingle_words, threshold, block_shingles)
    doc_id = F.col("key.doc_id")
    component_id = F.col("keeper.doc_id")
    is_representative = doc_id.eqNullSafe(component_id).alias("kept")
    return clusters.select(
        doc_id, "n_shingles", component_id.alias("component_id"), is_representative
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster (see `cluster_near_duplicates`).

    The row with the smallest ID is kept, with nulls ordered last. Repeated rows are deduplicated.
    """
    clusters = _assign_clusters(documents, shingle_words, threshold, BLOCK_SHINGLES)
    representatives = (
        clusters.filter(F.col("key") == F.col("keeper")).select("key").distinct()
    )
    rows = select_keyed_rows(documents).dropDuplicates(["key"])
    return rows.join(representatives, "key", "left_semi").select("row.*")


def _assign_clusters(
    documents: DataFrame, width: int, threshold: float, block_shingles: int
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and its cluster representative's key (`keeper`)."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    texts = select_keyed_texts(documents)
    forest = LSHForest(threshold)
    with scratch_tables(documents.sparkSession) as store:
        sketches = map_batches(
            rebalance_if_needed(texts),
            partial(_compute_sketches, forest, width),
            _SKETCH_SCHEMA,
        )
        # Give empty sets a per-key digest so they match nothing, including each other.
        empty_set_digest = F.when(
            F.col("n_shingles") == 0, F.to_json("key").cast("binary")
        )
        sketches = store(
            sketches.withColumn("digest", F.coalesce(empty_set_digest, "digest"))
        )
        unique_sets = store(
            sketches.groupBy("digest", "n_shingles", "signature")
            .agg(_min_key().alias("key"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        candidate_groups = connected_components(
            forest.candidate_links(unique_sets, store), store
        )
        candidates = store(
            unique_sets.join(candidate_groups, "node").selectExpr(
                "key", "node", "root AS family", "n_shingles"
            )
        )
        candidate_texts = store(
            texts.join(broadcast_staged_if_small(candidates), "key").drop("key")
        )
        roots = SimilarityVerifier(width, threshold, block_shingles, store).roots(
            candidate_texts
        )
        clustered = replace_with_roots(
            unique_sets.select("digest", "key", "node"), "node", roots
        )
        representatives = clustered.groupBy("node").agg(_min_key().alias("keeper"))
        digest_lookup = skew_join_aggregates(clustered, representatives, "node").select(
            "digest", "keeper"
        )
        return stored(
            sketches.join(digest_lookup, "digest").select("key", "n_shingles", "keeper")
        )


def _min_key() -> Column:
    return F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]


def _compute_sketches(forest: LSHForest, width: int, batch: pa.RecordBatch) -> Columns:
    sets = shingle_sets(batch["text"], width)
    return {
        "key": batch["key"],
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [blake2b(shingles, digest_size=16).digest() for shingles in sets],
        "signature": forest.signatures(sets),
    }
