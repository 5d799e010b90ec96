"""Deduplicates passages across documents using De Bruijn graph compaction.

Each sequence of `window` words (a k-mer) is an edge, and each document is a walk along these edges.

1. A prefilter keeps only k-mers whose minimizer also occurs in another text. Equal k-mers have
   equal minimizers, so there are no false negatives, and most of the corpus never enters the graph.
2. Edges shared by multiple documents are compacted into nonbranching paths. Each path is
   represented by its first and last edge, regardless of its length.
3. These endpoints are joined back to the walks to locate every occurrence of a path. Occurrences
   are compared by a digest of their actual words, so k-mer hash collisions cause no false removals.

Frequent k-mers and paths are only aggregated and joined to their aggregates; their occurrences are
never self-joined or collected.
"""

from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.llm.corpus import KEY_FIELD, select_keyed_texts
from lakekit.llm.staging import Store, skew_join_aggregates, scratch_tables, stored
from lakekit.llm.tasks import Columns, map_batches, encode_utf8
from lakekit.llm.words import Words, concat_ranges, sliding_extreme
from lakekit.session import rebalance_if_needed

_MINIMIZER_SCHEMA = f"{KEY_FIELD}, minimizer bigint, start int, length int"
_WALK_SCHEMA = f"{KEY_FIELD}, position int, edge bigint, previous bigint"
_OCCURRENCE_SCHEMA = f"{KEY_FIELD}, start int, end int, digest binary"
_RESULT_SCHEMA = """doc_id bigint, text string, n_words bigint, n_removed bigint,
    removed array<struct<start: int, end: int>>"""


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Matches are based on the original
    input, and repeats within a single document are kept. Returns one row per input row: `doc_id`,
    the remaining `text` with its original whitespace, `n_words` (before removal), `n_removed`, and
    the `removed` word ranges (zero-based, end exclusive).

    Null text is treated as empty, and text shorter than the window is unchanged. Rows with the same
    id are not deduplicated against each other. Rows with a null id are excluded from matching.
    """
    if window < 1:
        raise ValueError("the window must hold at least one word")
    texts = select_keyed_texts(rebalance_if_needed(documents))
    duplicates = stored(_find_exact_duplicates(texts))
    with scratch_tables(documents.sparkSession) as store:
        candidates = stored(
            _find_candidate_ranges(texts, window, store).join(
                duplicates, "key", "left_anti"
            )
        )
    # Keep the remaining steps in one plan so the joins can reuse a single shuffle of `texts`.
    walks = map_batches(
        texts.join(candidates, "key"), partial(_walks, window), _WALK_SCHEMA
    )
    paths = _locate_paths(walks, _find_path_endpoints(walks))
    occurrences = map_batches(
        texts.join(paths, "key"), partial(_compute_digests, window), _OCCURRENCE_SCHEMA
    )
    removals = _collect_duplicate_spans(occurrences).unionByName(
        duplicates, allowMissingColumns=True
    )
    return map_batches(
        texts.join(removals, "key", "left"),
        partial(_remove_spans_from_batch, window),
        _RESULT_SCHEMA,
    )


def _find_duplicates_by_digest(rows: DataFrame) -> DataFrame:
    """Return the rows whose `digest` also occurs with a smaller id."""
    min_ids = rows.groupBy("digest").agg(F.min("key.doc_id").alias("first_id"))
    return skew_join_aggregates(rows, min_ids, "digest").filter(
        F.col("key.doc_id") > F.col("first_id")
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Find exact duplicates of earlier texts. All their windows match, so they skip the graph."""
    digests = texts.select("key", F.unhex(F.sha2("text", 256)).alias("digest"))
    return (
        _find_duplicates_by_digest(digests)
        .select("key", F.lit(True).alias("is_copy"))
        .distinct()
    )


def _find_candidate_ranges(texts: DataFrame, window: int, store: Store) -> DataFrame:
    """Return each document's k-mer ranges whose minimizer also occurs in a different text."""
    texts_with_id = texts.filter(F.col("key.doc_id").isNotNull())
    runs = store(
        map_batches(
            texts_with_id, partial(_compute_minimizers, window), _MINIMIZER_SCHEMA
        )
    )
    is_shared = F.min("key.text_hash") != F.max("key.text_hash")
    shared_minimizers = (
        runs.groupBy("minimizer").agg(is_shared.alias("differ")).filter("differ")
    )
    return (
        skew_join_aggregates(runs, shared_minimizers, "minimizer", "left_semi")
        .groupBy("key")
        .agg(_collect_sorted_set(F.struct("start", "length")).alias("stretches"))
    )


def _find_path_endpoints(walks: DataFrame) -> DataFrame:
    """Return the first and last `edge` of each repeated nonbranching path; `opens` marks the first.

    Two edges are merged if the second is always preceded by the first and both have the same
    traversal count. Any walk that enters a path therefore follows it to the end.
    """
    has_single_predecessor = (F.count("previous") == F.count("edge")) & (
        F.min("previous") == F.max("previous")
    )
    repeated_edges = (
        walks.groupBy("edge")
        .agg(
            F.count("edge").alias("walked"),
            F.when(has_single_predecessor, F.min("previous")).alias("previous"),
            (F.min("key.doc_id") < F.max("key.doc_id")).alias("repeated"),
        )
        .filter("repeated")
    )
    # Edges without a single predecessor get `traffic` 0: it never matches and avoids null-key skew.
    edge_sides = repeated_edges.selectExpr(
        "edge",
        """stack(2, true, coalesce(previous, edge), if(previous IS NULL, 0, walked),
                    false, edge, walked) AS (inward, joint, traffic)""",
    )
    entries = edge_sides.filter("inward").select(
        "joint", "traffic", F.col("edge").alias("entered")
    )
    exits = edge_sides.filter("NOT inward").select(
        "joint", "traffic", F.col("edge").alias("left")
    )
    return (
        entries.join(exits, ["joint", "traffic"], "full")
        .filter(F.col("entered").isNull() | F.col("left").isNull())
        .select(
            F.coalesce("entered", "left").alias("edge"), F.isnull("left").alias("opens")
        )
    )


def _locate_paths(walks: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return the positions of the first and last k-mers of the paths in each document."""
    return (
        walks.join(endpoints, "edge")
        .groupBy("key")
        .agg(
            _collect_sorted_set(F.when(F.col("opens"), F.col("position"))).alias(
                "firsts"
            ),
            _collect_sorted_set(F.when(~F.col("opens"), F.col("position"))).alias(
                "lasts"
            ),
        )
    )


def _collect_duplicate_spans(occurrences: DataFrame) -> DataFrame:
    spans = _collect_sorted_set(F.array("start", "end")).alias("spans")
    return _find_duplicates_by_digest(occurrences).groupBy("key").agg(spans)


def _collect_sorted_set(values: Column) -> Column:
    return F.sort_array(F.collect_set(values))


def _compute_minimizers(window: int, batch: pa.RecordBatch) -> Columns:
    """Return runs of consecutive k-mers with the same minimizer (smallest seed n-gram hash)."""
    words = Words(encode_utf8(batch["text"]))
    seed_size = max(window // 3, 1)
    seed_hashes = words.run_hashes(np.arange(len(words) - seed_size + 1), seed_size)
    counts = np.maximum(words.counts - window + 1, 0)
    rows = np.repeat(np.arange(len(batch)), counts)
    positions = concat_ranges(0, counts)
    minimizers = sliding_extreme(np.minimum, seed_hashes, window - seed_size + 1)[
        words.bounds[rows] + positions
    ]
    run_starts = np.flatnonzero(
        (positions == 0) | (minimizers != np.roll(minimizers, 1))
    )
    return {
        "key": batch["key"].take(rows[run_starts]),
        "minimizer": minimizers[run_starts],
        "start": positions[run_starts],
        "length": np.diff(run_starts, append=len(minimizers)),
    }


def _walks(window: int, batch: pa.RecordBatch) -> Columns:
    """Return each k-mer in the candidate ranges with its immediate predecessor, if any."""
    words = Words(encode_utf8(batch["text"]))
    starts, lengths = (
        field.to_numpy() for field in batch["stretches"].flatten().flatten()
    )
    parent_rows = np.repeat(np.arange(len(batch)), batch["stretches"].value_lengths())
    rows = np.repeat(parent_rows, lengths)
    positions = concat_ranges(starts, lengths)
    edges = words.run_hashes(words.bounds[rows] + positions, window)
    has_predecessor = (positions == np.roll(positions, 1) + 1) & (
        rows == np.roll(rows, 1)
    )
    return {
        "key": batch["key"].take(rows),
        "position": positions,
        "edge": edges,
        "previous": pa.array(np.roll(edges, 1), mask=~has_predecessor),
    }


def _compute_digests(window: int, batch: pa.RecordBatch) -> Columns:
    """Compute a cryptographic digest of the actual words at each occurrence of a path."""
    first_positions = batch["firsts"]
    last_positions = batch["lasts"]
    digests = []
    for text, starts, ends in zip(
        encode_utf8(batch["text"]),
        first_positions.to_pylist(),
        last_positions.to_pylist(),
    ):
        words = text.split()
        for first, last in zip(starts, ends, strict=True):
            passage = b" ".join(words[first : last + window])
            digests.append(blake2b(passage, digest_size=16).digest())
    return {
        "key": batch["key"].take(
            np.repeat(np.arange(len(batch)), first_positions.value_lengths())
        ),
        "start": first_positions.flatten(),
        "end": last_positions.flatten().to_numpy() + window,
        "digest": digests,
    }


def _remove_spans_from_batch(window: int, batch: pa.RecordBatch) -> Columns:
    texts = encode_utf8(batch["text"])
    words = Words(texts)
    removals = zip(
        batch["is_copy"].to_pylist(), batch["spans"].to_pylist(), words.counts.tolist()
    )
    removed_spans = [
        (
            [(0, n_words)]
            if is_duplicate and n_words >= window
            else _merge_spans(spans or [])
        )
        for is_duplicate, spans, n_words in removals
    ]
    for row, spans in enumerate(removed_spans):
        if spans:
            starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
            texts[row] = _remove_word_spans(
                texts[row], starts - words.text_starts[row], spans
            )
    return {
        "doc_id": batch["key"].field("doc_id"),
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": [
            sum(end - start for start, end in spans) for spans in removed_spans
        ],
        "removed": removed_spans,
    }


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. Starts and ends must be in ascending order."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], end
        else:
            merged.append((start, end))
    return merged


def _remove_word_spans(
    text: bytes, word_starts: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove the given word ranges and their trailing whitespace from the text."""
    offsets = [0, *np.append(word_starts, len(text))[np.ravel(spans)], len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
