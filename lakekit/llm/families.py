"""Find exact near-duplicate clusters within candidate groups (families) of any size.

Each family is partitioned into blocks. A task compares the full shingle sets within a tile of at
most two blocks and emits only a spanning forest of the resulting similarity edges.

1. Compare adjacent blocks, which is enough to connect a highly similar family.
2. In large families, prune texts with too many unique shingles to match any other text, such as
   pages generated from the same template.
3. Compare the remaining texts with the family's most representative ones (hubs), which are the
   closest match for most edited copies.
4. Compare texts still outside the family's largest cluster (stragglers) with all of its blocks,
   so no edge is missed.

Steps 1 to 3 are linear and leave little work for step 4, which is O(stragglers * family size).
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.llm.components import (
    connected_components,
    find_local_roots,
    replace_with_roots,
)
from lakekit.llm.shingles import intersection_sizes, shingle_sets
from lakekit.llm.staging import Store, skew_join_aggregates
from lakekit.llm.tasks import Columns, map_batches, map_groups

# Minimum weight of a shingle set, which limits the number of sets per block.
_MIN_WEIGHT = 500
# Up to this many blocks, it is cheaper to skip steps 2 and 3. The resulting clusters are the same.
_FEW_BLOCKS = 8
# Maximum fraction of a block that a family's hubs may occupy.
_HUB_SHARE = 1 / 8


class SimilarityVerifier:
    """Clusters family members: rows with `family`, a unique `node`, `n_shingles` and `text`."""

    def __init__(self, width: int, threshold: float, block_shingles: int, store: Store):
        self._width = width
        self._share = Fraction(threshold).limit_denominator(10_000)
        self._block_shingles = block_shingles
        self._store = store

    def roots(self, members: DataFrame) -> DataFrame:
        """Return each `node` with its cluster's `root`. Members without edges may be omitted."""
        weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT))
        members = members.withColumns({"weight": weight, "root": F.col("node")})
        block_counts = members.groupBy("family").agg(
            self._blocks(F.sum("weight")).alias("blocks")
        )
        block_counts = self._store(block_counts)
        members = members.join(block_counts, "family")
        roots = self._linked(_build_adjacent_block_tiles(members))
        max_blocks = block_counts.agg(F.max("blocks")).first()[0] or 0
        if max_blocks <= 2:
            return roots
        clusters = replace_with_roots(members.select("node", "root"), "root", roots)
        candidates = self._store(
            replace_with_roots(
                members.filter("blocks > 2").drop("blocks"), "root", roots
            )
        )
        if max_blocks > _FEW_BLOCKS:
            candidates = self._store(self.linkable(candidates))
            merged_roots = self._linked(self._hub_tiles(candidates))
            clusters = replace_with_roots(clusters, "root", merged_roots)
            candidates = self._store(
                replace_with_roots(candidates, "root", merged_roots)
            )
        merged_roots = self._linked(self._straggler_tiles(candidates))
        return self._store(replace_with_roots(clusters, "root", merged_roots))

    def linkable(self, members: DataFrame) -> DataFrame:
        """Prune members that cannot match any other, and add a `reach` column to the rest.

        Shingles unique to one text cannot be part of an intersection. A set's remaining shingles
        therefore give an upper bound, `reach`, on the size of any set similar to it. Two sets can
        match only if each one's size is at most the other's `reach`.
        """
        schema = "shingle bigint, node bigint, holders bigint"
        unique_shingle_counts = (
            map_batches(
                members.select("node", "text"),
                partial(_count_shingle_frequencies, self._width),
                schema,
            )
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), F.sum("holders").alias("holders"))
            .filter("holders = 1")
            .groupBy("node")
            .agg(F.count("*").alias("alone"))
        )
        size, (numerator, denominator) = (
            F.col("n_shingles"),
            self._share.as_integer_ratio(),
        )
        max_match_size = (
            F.floor(
                (size - F.zeroifnull("alone")) * (numerator + denominator) / numerator
            )
            - size
        )
        members = members.join(
            self._store(unique_shingle_counts), "node", "left"
        ).withColumn("reach", max_match_size)
        candidates = skew_join_aggregates(
            members, _compute_max_reaches(members), ["family", "reach"]
        )
        return candidates.filter(F.col("furthest") >= size).drop("alone", "furthest")

    def _hub_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles pairing each block with its family's hubs (texts with least unique content)."""
        layouts = members.groupBy("family").agg(
            self._blocks(F.sum("weight")).alias("blocks"),
            F.floor(self._block_shingles * _HUB_SHARE / F.max("weight")).alias("hubs"),
        )
        members = skew_join_aggregates(members, layouts, "family")
        hub_score = F.struct(F.col("reach") - F.col("n_shingles"), "node")
        block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        hubs = (
            members.groupBy("family", "blocks", _assign_block("hubs"))
            .agg(F.max_by(F.struct("root", "text"), hub_score).alias("hub"))
            .select("family", block_ids.alias("tile"), "hub.*")
        )
        return (
            members.withColumn("tile", _assign_block("blocks"))
            .select(hubs.columns)
            .union(hubs)
        )

    def _straggler_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles pairing each text outside the largest cluster with the rest of its family."""
        cluster_weights = members.groupBy("family", "root").agg(
            F.sum("weight").alias("weight")
        )
        layouts = cluster_weights.groupBy("family").agg(
            F.max(F.struct("weight", "root"))["root"].alias("core"),
            self._blocks(F.max("weight")).alias("inner"),
            self._blocks(F.sum("weight") - F.max("weight")).alias("outer"),
        )
        # Straggler blocks are numbered first, followed by those of the largest cluster (`core`).
        in_core = F.col("root") == F.col("core")
        num_outer_blocks = F.col("outer")
        block_id = F.when(in_core, num_outer_blocks + _assign_block("inner")).otherwise(
            _assign_block("outer")
        )
        num_paired_blocks = F.when(in_core, num_outer_blocks).otherwise(
            num_outer_blocks + F.col("inner")
        )
        return (
            skew_join_aggregates(
                members, layouts.filter(num_outer_blocks > 0), "family"
            )
            .withColumn(
                "partner", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
            )
            .filter(F.col("partner") != block_id)
            .withColumn("tile", F.sort_array(F.array(block_id, "partner")))
        )

    def _linked(self, tiled_members: DataFrame) -> DataFrame:
        tiles = tiled_members.select("family", "tile", "root", "text")
        find_edges = partial(_find_spanning_edges, self._width, self._share)
        edges = map_groups(tiles, ["family", "tile"], find_edges, "a bigint, b bigint")
        return connected_components(edges, self._store)

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self._block_shingles)


def _assign_block(block_count_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.greatest(block_count_column, F.lit(1)))


def _build_adjacent_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing adjacent blocks within each family."""
    block_id = _assign_block("blocks")
    last_tile = F.greatest(F.col("blocks") - 2, F.lit(0))
    tile_ids = F.sequence(
        F.greatest(block_id - 1, F.lit(0)), F.least(block_id, last_tile)
    )
    return members.withColumn("tile", F.explode(tile_ids))


def _compute_max_reaches(members: DataFrame) -> DataFrame:
    """For each `family` and `reach`, compute the maximum reach (`furthest`) of sets up to that size.

    The window runs over distinct sizes, so it is bounded by the longest text, not the family size.
    """
    set_sizes = members.selectExpr("family", "n_shingles AS reach", "reach AS furthest")
    lookup_keys = members.selectExpr("family", "reach", "NULL AS furthest")
    cumulative_window = Window.partitionBy("family").orderBy("reach")
    return (
        set_sizes.union(lookup_keys)
        .groupBy("family", "reach")
        .agg(F.max("furthest").alias("furthest"))
        .withColumn("furthest", F.max("furthest").over(cumulative_window))
    )


def _count_shingle_frequencies(width: int, batch: pa.RecordBatch) -> Columns:
    """Return each distinct shingle in a batch, one node containing it, and its document frequency."""
    sets = shingle_sets(batch["text"], width)
    nodes = np.repeat(batch["node"].to_numpy(), [len(shingles) for shingles in sets])
    shingles, first_indices, counts = np.unique(
        np.concatenate(sets), return_index=True, return_counts=True
    )
    return {"shingle": shingles, "node": nodes[first_indices], "holders": counts}


def _find_spanning_edges(width: int, share: Fraction, tile: pa.Table) -> Columns:
    """Return a spanning forest of the similar texts in a tile, as edges between their roots."""
    sets = shingle_sets(tile["text"], width)
    sizes = np.array([len(shingles) for shingles in sets])
    overlap = intersection_sizes(np.concatenate(sets), sizes)
    # Jaccard threshold in integer arithmetic: overlap / (size_a + size_b - overlap) >= share.
    overlap *= share.numerator + share.denominator
    is_similar = overlap >= np.add.outer(
        sizes * share.numerator, sizes * share.numerator
    )
    roots = tile["root"].to_numpy()
    merged_roots = roots[
        find_local_roots(len(sets), *np.nonzero(np.tril(is_similar, -1)))
    ]
    return {"a": roots[roots != merged_roots], "b": merged_roots[roots != merged_roots]}
