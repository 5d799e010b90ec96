"""Tests for exact top-k search using a vector approximation file (VA-file)."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from lakekit.llm import queries, sql
from lakekit.llm.vector_search import (
    QuantizationGrid,
    build_approximations,
    refine_candidates,
    top_k,
)
from tests.llm import brute_force
from tests.support import assert_matches_sql, assert_rows_equal, create_df

INTEGER_VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, data_dir), sql.NEAREST_VECTORS, data_dir
    )


@pytest.mark.parametrize("bits", [1, 6])
def test_top_k_handles_ties_duplicates_and_outliers_across_blocks(spark, bits):
    rng = random.Random(bits)
    vectors = [[rng.randint(-3, 3) for _ in range(6)] for _ in range(200)]
    vectors += [vectors[0]] * 100 + [
        [0] * 6,
        [],
        [5, 5],
        [10**9 + 1] * 6,
        [-(10**9)] * 6,
    ]
    rows = list(enumerate(vectors))
    query_rows = [*rows[:-5:7], *rows[-5:], (-1, [1] * 9)]
    va_file = build_approximations(
        create_df(spark, INTEGER_VECTOR_SCHEMA, rows + rows[:20]), bits, sample_size=50
    )
    result_df = top_k(
        va_file,
        create_df(spark, INTEGER_VECTOR_SCHEMA, query_rows),
        k=5,
        block_values=240,
    )
    assert_rows_equal(result_df, brute_force.top_k_inner_products(rows, query_rows, 5))


def test_top_k_handles_float_vectors_and_fewer_than_k_rows(spark):
    rows = [(1, [0.5, 0.25]), (2, [-1.5, 4.0]), (2, [1.0, 1.0]), (3, [1e-3, 0.0])]
    invalid_rows = [
        (None, [1.0, 1.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
    ]
    vectors_df = create_df(
        spark, "vec_id bigint, vector array<double>", rows + invalid_rows
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS cells", "2 AS query", "3 AS score")
    result_df = top_k(build_approximations(vectors_df), vectors_df, 9)
    assert_rows_equal(result_df, brute_force.top_k_inner_products(rows, rows, 9))


def test_query_excludes_invalid_embeddings(spark, tmp_path):
    rows = [
        (0, [1.0, -0.01]),
        (1, [0.5, 1.0]),
        (20, [math.nan, 1.0]),
        (3, [math.inf, 1.0]),
    ]
    rows += [(40, None), (5, [None, 1.0])]
    embeddings_df = create_df(spark, "vec_id bigint, embedding array<float>", rows)
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_rows_equal(
        queries.nearest_vectors(spark, str(tmp_path)), [(0, 1, 1, 64 * 32 - 64)]
    )


def test_empty_index_or_query_set_returns_no_rows(spark):
    vectors_df = create_df(spark, INTEGER_VECTOR_SCHEMA, [(1, [1, 2])])
    assert top_k(build_approximations(vectors_df.limit(0)), vectors_df, 3).count() == 0
    assert top_k(build_approximations(vectors_df), vectors_df.limit(0), 3).count() == 0


def test_score_bounds_hold_and_refinement_reads_few_vectors():
    vectors = np.random.default_rng(5).normal(size=(5000, 32))
    grid = QuantizationGrid(np.quantile(vectors, np.linspace(0, 1, 65), axis=0))
    query = vectors[0]
    batch = pa.record_batch({"vec_id": np.arange(5000), "vector": list(vectors)})
    centres, half_widths = grid.boxes(grid.approximated(batch)["cells"])
    lower, upper = (
        centres @ query + sign * (half_widths @ np.abs(query)) for sign in (-1, 1)
    )
    exact_scores = vectors @ query
    assert (lower <= exact_scores).all() and (exact_scores <= upper).all()
    scanned_indices, _ = refine_candidates(query, vectors, lower, upper, 10)
    assert (
        set(np.argsort(-exact_scores)[:10]) <= set(scanned_indices)
        and len(scanned_indices) < 150
    )
