"""Exact top-k inner product search using a vector-approximation file (VA-file).

Each dimension is quantized into roughly equal-frequency cells, and a vector is approximated by its
cell indices, which give lower and upper bounds on its score. A search scans those bounds, then
scores exact vectors by descending upper bound until no remaining candidate can reach the top k.
See Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search
Methods in High-Dimensional Spaces" (1998).

Query blocks are cogrouped with vector blocks to bound task size. Rows are assigned to blocks by a
hash of both ID and vector, so a vector shared by many IDs does not cause skew.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lakekit.llm.staging import scratch_tables, stored
from lakekit.llm.tasks import Columns, arrow_schema, map_batches
from lakekit.llm.words import concat_ranges

BLOCK_VALUES = 2**20

_BOUNDS_BATCH_SIZE = 2**20
# Widens the bounds by far more than the rounding error in a sum of doubles.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QuantizationGrid:
    """Cell boundaries: cell c in dimension d spans `marks[c, d]` to `marks[c + 1, d]`."""

    marks: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.marks.shape[1]

    def approximated(self, batch: pa.RecordBatch) -> Columns:
        """Quantize the batch's vectors, adding a `cells` column with one byte per dimension."""
        vectors = _to_matrix(batch["vector"], self.dimensions)
        cells = np.stack(
            list(map(np.searchsorted, self.marks[1:-1].T, vectors.T)), axis=1
        )
        codes = [row.tobytes() for row in cells.astype(np.uint8)]
        return {"vec_id": batch["vec_id"], "vector": batch["vector"], "cells": codes}

    def boxes(self, codes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and per-dimension half-width of each vector's bounding box."""
        cells = np.frombuffer(b"".join(codes), np.uint8).reshape(
            len(codes), self.dimensions
        )
        low = np.take_along_axis(self.marks[:-1], cells, axis=0)
        high = np.take_along_axis(self.marks[1:], cells, axis=0)
        return (low + high) / 2, (high - low) / 2 + _ROUNDING_TOLERANCE * (
            np.abs(low) + np.abs(high)
        )


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index: materialized `rows` (`vec_id`, `vector`, `cells`) and their `grid`."""

    rows: DataFrame
    grid: QuantizationGrid


def build_approximations(
    vectors: DataFrame, bits: int = 6, sample_size: int = 4096
) -> ApproximationFile:
    """Build a VA-file by quantizing `vectors` (`vec_id`, `vector`) to `bits` per dimension.

    Interior cell boundaries are quantiles of `sample_size` rows; they affect speed, never results.
    Rows with a null ID, a null vector, or a null or non-finite component are dropped, and the rest
    are deduplicated. Vectors shorter than the longest are treated as zero-padded.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell number must take 1 to 8 bits")
    with scratch_tables(vectors.sparkSession) as materialize:
        df = materialize(_prepare_vectors(vectors))
        aggs = (
            F.max(F.size("vector")),
            F.min(F.array_min("vector")),
            F.max(F.array_max("vector")),
        )
        dimensions, min_value, max_value = (
            value or 0 for value in df.agg(*aggs).first()
        )
        sample = (
            df.orderBy(_row_hash())
            .limit(sample_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
        edges = np.zeros((2**bits + 1, max(dimensions, 1)))
        if len(sample):
            probs = np.linspace(0, 1, len(edges))
            edges[:] = np.quantile(
                _to_matrix(sample, edges.shape[1]), probs, axis=0, method="lower"
            )
        edges[0], edges[-1] = min(min_value, 0), max(max_value, 0)
        grid = QuantizationGrid(edges)
        schema = f"vec_id bigint, vector array<{_infer_numeric_type(df)}>, cells binary"
        return ApproximationFile(
            stored(map_batches(df, grid.approximated, schema)), grid
        )


def top_k(
    index: ApproximationFile,
    queries: DataFrame,
    k: int,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find the `k` rows with the highest inner product for each query (`vec_id`, `vector`).

    Returns up to `k` rows per query, with `query_id`, `rank` (1-based), `vec_id` and `score`.
    Ties go to the smaller ID, and rows with the query's own ID are excluded. Queries are cleaned as
    in `build_approximations`; different queries that share an ID are ranked independently.
    Scores of integer vectors are exact 64-bit integers and must not overflow. `block_values`
    sets how many vector components a task holds from each side.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    grid, queries = index.grid, stored(_prepare_vectors(queries))
    is_integral = {_infer_numeric_type(index.rows), _infer_numeric_type(queries)} == {
        "bigint"
    }
    score_type = "bigint" if is_integral else "double"
    schema = f"query_id bigint, query bigint, vec_id bigint, score {score_type}"
    pa_schema = arrow_schema(schema)

    def search(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(row_block):
            return pa_schema.empty_table()
        return pa.Table.from_pydict(
            _search_block(grid, k, query_block, row_block), pa_schema
        )

    num_query_blocks, num_row_blocks = (
        max(math.ceil(df.count() * grid.dimensions / block_values), 1)
        for df in (queries, index.rows)
    )
    query_blocks = queries.select(
        "*",
        _row_hash().alias("query"),
        F.pmod(_row_hash(), F.lit(num_query_blocks)).alias("query_block"),
        _explode_block_ids(num_row_blocks).alias("row_block"),
    )
    row_blocks = index.rows.select(
        "*",
        _explode_block_ids(num_query_blocks).alias("query_block"),
        F.pmod(_row_hash(), F.lit(num_row_blocks)).alias("row_block"),
    )
    block_keys = ["query_block", "row_block"]
    rank_window = Window.partitionBy("query_id", "query").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        query_blocks.groupBy(*block_keys)
        .cogroup(row_blocks.groupBy(*block_keys))
        .applyInArrow(search, schema)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def refine_candidates(
    query: np.ndarray, vectors: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact scores of the top-k candidates left after pruning by bounds.

    Rows with an upper bound of negative infinity are never scored.
    """
    threshold = np.partition(lower, -k)[-k] if len(lower) >= k else -np.inf
    indices = np.flatnonzero(upper >= max(threshold, np.finfo(float).min))
    indices = indices[np.argsort(-upper[indices])]
    scores = vectors[indices[:k]] @ query
    while (
        len(scores) < len(indices)
        and upper[indices[len(scores)]] >= np.partition(scores, -k)[-k]
    ):
        next_batch = indices[len(scores) : math.ceil(1.5 * len(scores))]
        scores = np.concatenate([scores, vectors[next_batch] @ query])
    return indices[: len(scores)], scores


def _search_block(
    grid: QuantizationGrid, k: int, query_block: pa.Table, row_block: pa.Table
) -> Columns:
    ids = row_block["vec_id"].to_numpy()
    query_ids = query_block["vec_id"].to_numpy()
    vectors = _to_matrix(row_block["vector"].combine_chunks(), grid.dimensions)
    queries = _to_matrix(query_block["vector"].combine_chunks(), grid.dimensions)
    centres, half_widths = grid.boxes(row_block["cells"].to_pylist())
    batch_size = max(_BOUNDS_BATCH_SIZE // len(row_block), 1)
    result_ids, result_scores = [], []
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        estimates = batch @ centres.T
        error_bounds = np.abs(batch) @ half_widths.T
        estimates[query_ids[start : start + batch_size, None] == ids] = -np.inf
        for query, estimate, error in zip(batch, estimates, error_bounds):
            indices, scores = refine_candidates(
                query, vectors, estimate - error, estimate + error, k
            )
            top_positions = np.lexsort([ids[indices], -scores])[:k]
            result_ids.append(ids[indices[top_positions]])
            result_scores.append(scores[top_positions])
    counts = [len(top_ids) for top_ids in result_ids]
    return {
        "query_id": np.repeat(query_ids, counts),
        "query": np.repeat(query_block["query"].to_numpy(), counts),
        "vec_id": np.concatenate(result_ids),
        "score": np.concatenate(result_scores),
    }


def _infer_numeric_type(vectors: DataFrame) -> str:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    return "bigint" if is_integral else "double"


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    vector = F.col("vector").cast(f"array<{_infer_numeric_type(vectors)}>")
    valid_df = vectors.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(F.col("vec_id").cast("bigint"), vector).distinct()


def _row_hash() -> Column:
    return F.xxhash64("vec_id", "vector")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_blocks - 1)))


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to `dimensions`.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)), values.dtype)
    matrix[np.repeat(np.arange(len(vectors)), lengths), concat_ranges(0, lengths)] = (
        values
    )
    return matrix[:, :dimensions]
