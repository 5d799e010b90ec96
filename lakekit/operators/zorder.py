"""Z-ordering: a sort order that clusters rows by multiple columns."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lakekit.columns import named

Z_VALUE = "_z"

_MAX_RANK_BITS = 10
_SAMPLE_ROWS = 50_000


def with_z_value(df: DataFrame, columns: Sequence[str], row_count: int) -> DataFrame:
    """Add the Z-value column `_z` by interleaving the bits of each column's rank.

    Each column is ranked against about a thousand of its own quantiles, so any sortable type works
    and skewed columns carry the same weight as uniform ones. Nulls rank first. The quantiles are
    estimated from a fixed-size sample and affect only how rows are clustered.
    """
    rank_bits = min(_MAX_RANK_BITS, 62 // len(columns))
    rank_cols = [f"_rank_{index}" for index in range(len(columns))]
    quantile_arrays = _quantiles(df, columns, 2**rank_bits, row_count)

    # Binary search, using one projection per bit to stay within whole-stage codegen.
    ranked_df = df.withColumns({rank_col: F.lit(0) for rank_col in rank_cols})
    for bit in reversed(range(rank_bits)):
        rank_updates = {}
        for rank_col, column, quantiles in zip(rank_cols, columns, quantile_arrays):
            candidate_rank = F.col(rank_col) + 2**bit
            at_or_above = F.get(quantiles, candidate_rank) <= named(column)
            rank_updates[rank_col] = F.when(at_or_above, candidate_rank).otherwise(
                F.col(rank_col)
            )
        ranked_df = ranked_df.withColumns(rank_updates)

    lookup_csv = F.lit(
        ",".join(
            str(_spread_bits(rank, len(rank_cols))) for rank in range(2**rank_bits)
        )
    )
    lookup_table = F.split(lookup_csv, ",").cast("array<bigint>")
    shifted_bits = [
        F.shiftleft(F.get(lookup_table, rank_col), shift)
        for shift, rank_col in enumerate(reversed(rank_cols))
    ]
    return ranked_df.withColumn(Z_VALUE, reduce(Column.bitwiseOR, shifted_bits)).drop(
        *rank_cols
    )


def _spread_bits(value: int, stride: int) -> int:
    """Return `value` with its bits spaced `stride` positions apart."""
    return sum(
        (value >> bit & 1) << (bit * stride) for bit in range(value.bit_length())
    )


def _quantiles(
    df: DataFrame, columns: Sequence[str], num_quantiles: int, row_count: int
) -> list[Column]:
    """Return a constant array of `num_quantiles` ascending sample quantiles for each column."""
    fraction = min(1.0, _SAMPLE_ROWS / max(row_count, 1))
    sample_df = df.select(*map(named, columns)).sample(fraction, seed=0)
    sorted_values_df = sample_df.agg(
        *(F.sort_array(F.collect_list(named(c))).alias(c) for c in columns)
    )

    def select_quantiles(values: Column) -> Column:
        indices = F.sequence(F.lit(0), F.lit(num_quantiles - 1))
        stride = F.size(values) / num_quantiles
        return F.transform(
            indices, lambda index: F.get(values, (index * stride).cast("int"))
        )

    # Serialize to JSON so that each array becomes one literal instead of a thousand.
    json_arrays = sorted_values_df.select(
        *(F.to_json(select_quantiles(named(c))) for c in columns)
    ).first()
    return [
        F.from_json(F.lit(json_array), ArrayType(field.dataType))
        for json_array, field in zip(json_arrays, sample_df.schema)
    ]
