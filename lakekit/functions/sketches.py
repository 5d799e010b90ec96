"""Approximate distinct counts using mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_hll_sketch(value: Column, precision: int) -> Column:
    """Aggregate non-null values into a sketch with 2^`precision` registers."""
    # Hash first, because the sketch supports few input types and would skip empty strings.
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), precision)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independent of insertion order.

    A sketch keeps a running estimate that depends on insertion order. A self-union discards it, so
    the result depends only on the registers.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
