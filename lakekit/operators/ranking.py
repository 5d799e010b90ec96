"""Exact ranks and order statistics that never sort a whole table or group in one task."""

from collections.abc import Callable, Hashable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.columns import named
from lakekit.session import checkpoint_dataframe

_HISTOGRAM_BUCKETS = 4096


class Ranking(NamedTuple):
    """An ascending, nulls-first ordering of the rows that match `among` (default: all rows)."""

    by: Column
    among: Column | None = None


def with_tiles(
    df: DataFrame, keys: Sequence[str], rankings: Mapping[str, Ranking], num_tiles: int
) -> DataFrame:
    """Add one column per ranking with the result of a global `ntile(num_tiles)`.

    `keys` must uniquely identify a row and is used to break ties. Rows excluded from a ranking
    get null.

    All rankings share one range-partitioned sort. A row's rank is its position within its
    partition plus the row counts of the preceding partitions. The keys are part of the sort
    order, so a heavily skewed value is spread across many partitions.
    """
    ranking_ids = [
        F.lit(index) if ranking.among is None else F.when(ranking.among, index)
        for index, ranking in enumerate(rankings.values())
    ]
    in_ranking = [F.col("_ranking") == index for index in range(len(rankings))]
    sort_values = [
        F.when(condition, ranking.by)
        for condition, ranking in zip(in_ranking, rankings.values())
    ]
    sort_cols = [F.col("_ranking"), *sort_values, *map(named, keys)]
    # Range boundaries are sampled and the result is read twice, so checkpoint to keep them stable.
    sorted_df = checkpoint_dataframe(
        df.withColumn("_ranking", F.explode(F.array(*ranking_ids)))
        .filter(F.col("_ranking").isNotNull())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )

    ranking_window = Window.partitionBy("_ranking")
    preceding_count = F.sum("_size").over(ranking_window.orderBy("_slice")) - F.col(
        "_size"
    )
    # At most one row per shuffle partition and ranking, regardless of the input size.
    offsets_df = (
        sorted_df.groupBy("_ranking", "_slice")
        .agg(F.count(F.lit(1)).alias("_size"), F.min("_serial").alias("_first"))
        .select(
            "_ranking",
            "_slice",
            (preceding_count - F.col("_first")).alias("_offset"),
            F.sum("_size").over(ranking_window).alias("_total"),
        )
    )
    tile = _rank_to_tile(
        F.col("_serial") + F.col("_offset"), F.col("_total"), num_tiles
    )
    tile_aggs = [F.max(F.when(condition, F.col("_tile"))) for condition in in_ranking]
    return (
        sorted_df.join(F.broadcast(offsets_df), ["_ranking", "_slice"])
        .withColumn("_tile", tile)
        .groupBy(*map(named, df.columns))
        .agg(*(tile_agg.alias(name) for tile_agg, name in zip(tile_aggs, rankings)))
    )


def _rank_to_tile(rank: Column, total: Column, num_tiles: int) -> Column:
    """Map a 0-based rank to a 1-based tile. The first `total % num_tiles` get one extra row."""
    base_size = _div(total, F.lit(num_tiles))
    num_large_tiles = total % num_tiles
    index = F.when(
        rank < num_large_tiles * (base_size + 1), _div(rank, base_size + 1)
    ).otherwise(_div(rank - num_large_tiles, F.greatest(base_size, F.lit(1))))
    return (index + 1).cast("int")


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


class _SearchRange(NamedTuple):
    """Search state: the target is the `rank`-th smallest value in [`low`, `high`]."""

    low: int
    high: int
    rank: int


def nth_smallest(
    df: DataFrame,
    value: Column,
    rank_fn: Callable[[int], int],
    group: Column | None = None,
    copies: Column | None = None,
) -> dict[Hashable, int]:
    """Return the exact n-th smallest 64-bit `value` per group, without sorting any rows.

    Intended for a small number of groups. `rank_fn` maps a group's value count to the 1-based
    target rank; groups with rank 0 are omitted. Without `group`, the result's only key is None.
    `copies` is each row's frequency weight and defaults to 1.

    Each pass builds a histogram of a few thousand buckets and narrows the search to the bucket
    with the target rank, until a single value remains. This takes at most six passes, usually two.
    """
    group = F.lit(None).cast("int") if group is None else group
    copies = F.lit(1) if copies is None else copies
    non_null_df = df.filter(value.isNotNull())
    values_df = non_null_df.select(
        group.alias("group"), value.alias("value"), copies.alias("copies")
    )
    range_aggs = [F.min("value"), F.max("value"), F.sum("copies")]
    searches = {
        group_key: _narrow_search(low, high, rank_fn(count), count)
        for group_key, low, high, count in values_df.groupBy("group")
        .agg(*range_aggs)
        .collect()
        if rank_fn(count) > 0
    }
    while pending := {
        group_key: s for group_key, s in searches.items() if s.low < s.high
    }:
        buckets = [
            F.when(
                F.col("group").eqNullSafe(group_key)
                & F.col("value").between(low, high),
                _div(F.col("value"), F.lit((high - low) // _HISTOGRAM_BUCKETS + 1)),
            )
            for group_key, (low, high, _) in pending.items()
        ]
        histogram_df = (
            values_df.withColumn("bucket", F.coalesce(*buckets))
            .filter(F.col("bucket").isNotNull())
            .groupBy("group", "bucket")
            .agg(*range_aggs)
        )
        remaining_ranks = {
            group_key: search.rank for group_key, search in pending.items()
        }
        for group_key, _, low, high, count in sorted(
            histogram_df.collect(), key=lambda row: row.bucket
        ):
            if 0 < remaining_ranks[group_key] <= count:
                searches[group_key] = _narrow_search(
                    low, high, remaining_ranks[group_key], count
                )
            remaining_ranks[group_key] -= count
    return {group_key: search.low for group_key, search in searches.items()}


def _narrow_search(low: int, high: int, rank: int, count: int) -> _SearchRange:
    """Return the search range for `count` values, collapsed if the target is the min or max."""
    if rank == 1:
        return _SearchRange(low, low, 1)
    if rank >= count:
        return _SearchRange(high, high, 1)
    return _SearchRange(low, high, rank)
