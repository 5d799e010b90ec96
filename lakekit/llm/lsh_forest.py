"""MinHash signatures for shingle sets, and an LSH forest for finding similar sets.

A signature has one label per tree, made of eight one-byte MinHash values. Sorting a tree's labels
gives the order of its prefix tree, so labels with the longest common prefixes are adjacent.
See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.llm.components import find_local_roots
from lakekit.llm.staging import Store
from lakekit.llm.tasks import Columns, map_batches, map_groups
from lakekit.llm.words import mix64, lengths_to_offsets, sliding_extreme

DEPTH = 8

_SEED = 20_050_510
# Probability that a pair at the threshold shares no sufficiently long prefix in any tree.
_FALSE_NEGATIVE_RATE = 1e-5
# Standard deviations by which the signatures may underestimate the similarity of such a pair.
_LEEWAY = 5
_BUCKET_KEYS = ["tree", "prefix"]
_EDGE_SCHEMA = "a bigint, b bigint"


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest tuned to find pairs with a Jaccard similarity of at least `threshold`.

    Buckets of up to `crowd_size` sets are compared by signature in a single task. All sets in a
    larger bucket become candidates, so the limit defers work without losing any pairs.
    """

    threshold: float = 0.8
    trees: int = 24
    leaf_size: int = 4
    crowd_size: int = 512

    @property
    def min_depth(self) -> int:
        """The longest prefix that a pair at the threshold is almost sure to share in some tree."""
        depths = range(1, DEPTH + 1)
        valid_depths = [
            d
            for d in depths
            if (1 - self.threshold**d) ** self.trees <= _FALSE_NEGATIVE_RATE
        ]
        return max(valid_depths, default=1)

    def signatures(self, sets: Sequence[np.ndarray]) -> pa.ListArray:
        """Return the MinHash signature of each set of 64-bit hashes. Empty sets get no labels."""
        sizes = np.array([len(hashes) for hashes in sets])
        values = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
        factors = mix64(_SEED + np.arange(self.trees * DEPTH)).astype(
            np.uint32
        ) | np.uint32(1)
        minhashes = np.stack(
            [np.minimum.reduceat(values * factor, starts) for factor in factors], 1
        )
        labels = (
            mix64(minhashes.astype(np.uint64)).astype(np.uint8).ravel().view(np.int64)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets((sizes > 0) * self.trees), labels
        )

    def candidate_links(self, sets: DataFrame, store: Store) -> DataFrame:
        """Return edges (`a`, `b`) connecting sets that share a bucket and have similar signatures.

        `sets` has a unique `node` and its `signature`. A bucket holds the sets sharing a prefix of
        length `min_depth` in one tree. If it exceeds `leaf_size`, dissimilar sets may sort between
        similar ones, so all its pairs are compared. Above `crowd_size`, all its sets are connected.
        """
        entries = sets.select("node", F.posexplode("signature").alias("tree", "label"))
        entries = entries.withColumn(
            "prefix", F.shiftright("label", 8 * (DEPTH - self.min_depth))
        )
        large_buckets = store(
            entries.groupBy(*_BUCKET_KEYS)
            .agg(F.count("*").alias("size"), F.min("node").alias("first"))
            .filter(F.col("size") > self.leaf_size)
        )
        is_hot = F.col("size") > self.crowd_size
        hot_buckets = large_buckets.filter(is_hot)
        hot_bucket_edges = entries.join(hot_buckets, _BUCKET_KEYS).select(
            "first", "node"
        )
        bucket_members = entries.join(
            large_buckets.filter(~is_hot), _BUCKET_KEYS, "left_semi"
        )
        bucket_members = bucket_members.join(sets.select("node", "signature"), "node")
        bucket_edges = map_groups(
            bucket_members, _BUCKET_KEYS, self._alike_in_branch, _EDGE_SCHEMA
        )
        leaf_edges = self._leaf_links(
            entries.join(hot_buckets, _BUCKET_KEYS, "left_anti"), sets
        )
        return leaf_edges.union(bucket_edges).union(hot_bucket_edges).distinct()

    def neighbours(
        self, trees: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs of sorted entries that are adjacent in a bucket or share a leaf.

        A leaf is the shallowest subtree with at most `leaf_size` sets. Its depth is `min_depth`
        where labels are sparse, and increases as needed in dense regions.
        """
        diff_bits = (labels[1:] ^ labels[:-1]).view(np.uint64)
        prefix_lengths = sum(diff_bits < 256**byte for byte in range(DEPTH)) * (
            trees[1:] == trees[:-1]
        )
        window_depths = sliding_extreme(
            np.minimum, np.pad(prefix_lengths, self.leaf_size), self.leaf_size
        )
        overflow_depth = sliding_extreme(np.maximum, window_depths, self.leaf_size + 1)
        leaf_depth = np.maximum(overflow_depth + 1, self.min_depth)
        left_indices = [np.flatnonzero(prefix_lengths >= self.min_depth)]
        for offset in range(2, self.leaf_size):
            left_indices.append(
                np.flatnonzero(
                    sliding_extreme(np.minimum, prefix_lengths, offset)
                    >= leaf_depth[:-offset]
                )
            )
        right_indices = [left + offset for offset, left in enumerate(left_indices, 1)]
        return np.concatenate(left_indices), np.concatenate(right_indices)

    def _leaf_links(self, entries: DataFrame, sets: DataFrame) -> DataFrame:
        """Return `neighbours` with similar full signatures. Each bucket stays in one partition."""
        pairs = (
            entries.repartition(*_BUCKET_KEYS)
            .sortWithinPartitions("tree", "label", "node")
            .mapInArrow(self._walk, _EDGE_SCHEMA)
            .distinct()
        )
        for side in ("a", "b"):
            pairs = pairs.join(
                sets.select("node", "signature").toDF(side, f"signature_{side}"), side
            )
        return map_batches(pairs, self._alike, _EDGE_SCHEMA)

    def _walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.empty((3, 0), np.int64)
        for batch in batches:
            batch_rows = np.stack([batch["tree"], batch["label"], batch["node"]])
            rows = np.hstack([rows[:, -self.leaf_size :], batch_rows])
            trees, labels, nodes = rows
            a, b = (nodes[indices] for indices in self.neighbours(trees, labels))
            yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    def _alike(self, pairs: pa.RecordBatch) -> Columns:
        a, b = (
            pairs[f"signature_{side}"].flatten().to_numpy().view(np.uint8)
            for side in "ab"
        )
        agreement = (a == b).reshape(len(pairs), -1).mean(axis=1)
        similar_pairs = pairs.filter(agreement >= self._min_agreement)
        return {"a": similar_pairs["a"], "b": similar_pairs["b"]}

    def _alike_in_branch(self, bucket: pa.Table) -> Columns:
        """Return a minimal set of edges connecting the sets in a bucket with similar signatures."""
        nodes = bucket["node"].to_numpy()
        labels = bucket["signature"].combine_chunks().flatten().to_numpy()
        minhashes = labels.view(np.uint8).reshape(len(nodes), -1)
        agreement = [
            (minhashes[:i] == minhashes[i]).mean(axis=1) for i in range(1, len(nodes))
        ]
        is_similar = np.concatenate(agreement) >= self._min_agreement
        a, b = np.tril_indices(len(nodes), -1)
        roots = nodes[find_local_roots(len(nodes), a[is_similar], b[is_similar])]
        return {"a": nodes[nodes != roots], "b": roots[nodes != roots]}

    @property
    def _min_agreement(self) -> float:
        std_dev = math.sqrt(
            self.threshold * (1 - self.threshold) / (self.trees * DEPTH)
        )
        return self.threshold - _LEEWAY * std_dev
