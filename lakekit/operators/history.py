"""Build version histories and run point-in-time queries and joins against them."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.columns import IS_CURRENT, VALID_FROM, VALID_TO, named
from lakekit.functions.times import MICROSECOND, start_of_hour, time_literal
from lakekit.operators.scd2 import MergeSpec, with_checksum

_BLOCK_DAYS = 256


def current_rows(versions_df: DataFrame) -> DataFrame:
    """Return the rows flagged as current."""
    return versions_df.filter(F.col(IS_CURRENT))


def state_as_of(versions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at `as_of` (start inclusive, end exclusive)."""
    as_of_ts = time_literal(as_of)
    not_expired = F.col(VALID_TO).isNull() | (F.col(VALID_TO) > as_of_ts)
    return versions_df.filter((F.col(VALID_FROM) <= as_of_ts) & not_expired)


def build_state_periods(
    df: DataFrame, keys: Sequence[str], state: Column, end_as: str, split: bool = True
) -> DataFrame:
    """Collapse each key's consecutive rows with the same `state` into periods, by `_valid_from`.

    Keeps the first row of each period and sets `end_as` to the start of the key's next period.
    Requires at most one row per key and timestamp, and a non-null `state`.

    With `split`, a hot key is never sorted in a single task: rows are first compared within each
    hour, and only each hour's first and last periods are compared across hours. Disable it to
    save a shuffle when the time grain already limits the number of rows per key.
    """
    start, end = F.col(VALID_FROM), F.col(end_as)
    local_window = Window.partitionBy(*keys, *(["_hour"] if split else [])).orderBy(
        start
    )
    local_periods_df = (
        df.withColumn("_hour", start_of_hour(start))
        .withColumn("_before", F.lag(state).over(local_window))
        .filter(~state.eqNullSafe(F.col("_before")))
        .withColumns(
            {
                end_as: F.lead(start).over(local_window),
                "_first": F.col("_before").isNull(),
            }
        )
        .drop("_before")
    )
    if not split:
        return local_periods_df.drop("_hour", "_first")

    # An hour's interior periods are already final, so they stay in their own window partition.
    merge_window = Window.partitionBy(*keys, "_lane")
    following_window = merge_window.orderBy(start.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = F.col("_first") & state.eqNullSafe(
        F.lag(state).over(merge_window.orderBy(start))
    )
    next_start = F.min(F.when(F.col("_carries_on"), end).otherwise(start)).over(
        following_window
    )
    return (
        local_periods_df.withColumn(
            "_lane", F.when(~F.col("_first") & end.isNotNull(), F.col("_hour"))
        )
        .withColumn("_carries_on", is_continuation)
        .withColumn(end_as, F.coalesce(end, next_start))
        .filter(~F.col("_carries_on"))
        .drop("_hour", "_first", "_lane", "_carries_on")
    )


def build_versions_from_observations(
    observations_df: DataFrame, spec: MergeSpec, split: bool = True
) -> DataFrame:
    """Build a gapless version history from observations timestamped by `_valid_from`.

    An observation starts a new version if its tracked values differ from the key's previous
    observation. See `build_state_periods` for `split`.
    """
    versions_df = build_state_periods(
        observations_df, spec.keys, spec.tracked_values(), VALID_TO, split
    )
    return with_checksum(
        versions_df.withColumn(IS_CURRENT, F.col(VALID_TO).isNull()), spec.tracked
    )


def _day_block_start(day: str) -> Column:
    """Return the start of the day block containing the date in `day`, in days since the epoch."""
    epoch_day = F.unix_date(named(day))
    return epoch_day - F.pmod(epoch_day, F.lit(_BLOCK_DAYS))


def collect_day_blocks(df: DataFrame, day: str) -> list[int]:
    """Collect the distinct day blocks in `df`. The list is small, averaging under two per year."""
    blocks_df = df.select(_day_block_start(day).alias("block"))
    return [row[0] for row in blocks_df.dropna().distinct().collect()]


def join_version_as_of_day(
    facts_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    day: str,
    attributes: Sequence[str],
    name: str,
    blocks: Sequence[int] | None = None,
    one_per_day: bool = False,
) -> DataFrame:
    """As-of join each fact to the version of its key that was valid at 23:59:59 on its day.

    Adds the struct column `name` with `_valid_from` and `attributes`, or null if no version
    matches. If versions overlap, the greatest struct is used, so each fact yields exactly one row.

    Facts and versions are joined on the key and a 256-day block. Within a block, versions with
    the same first and last day are deduplicated. The number of candidates per fact is therefore
    bounded by the block length, however many versions a key has. If the facts are expensive to
    compute, pass the result of `collect_day_blocks` on their source rows as `blocks`.

    Set `one_per_day` if each key has at most one fact per day, which rules out hot keys. The key
    is then the only equi-join column, so facts already partitioned by key are not reshuffled.
    """
    blocks = collect_day_blocks(facts_df, day) if blocks is None else list(blocks)
    epoch_day = F.unix_date(named(day))

    def first_effective_day(timestamp_col: str) -> Column:
        return F.unix_date(
            (F.col(timestamp_col) + F.lit(timedelta(seconds=1) - MICROSECOND)).cast(
                "date"
            )
        )

    first_day = F.col("_first")
    end_day = F.col("_end")
    block_start = F.col("_block")
    overlapping_blocks = F.filter(
        F.lit(blocks).cast("array<int>"),
        lambda start: F.greatest(first_day, start)
        < F.least(end_day, start + _BLOCK_DAYS),
    )
    candidates_df = (
        versions_df.filter(named(key).isNotNull())
        .select(
            key,
            first_effective_day(VALID_FROM).alias("_first"),
            first_effective_day(VALID_TO).alias("_end"),
            F.struct(VALID_FROM, *attributes).alias("_version"),
        )
        .withColumn("_block", F.explode(overlapping_blocks))
        .groupBy(
            key,
            "_block",
            F.greatest(first_day, block_start).alias("_from"),
            F.least(end_day, block_start + _BLOCK_DAYS).alias("_until"),
        )
        .agg(F.max("_version").alias("_version"))
        .groupBy(key, "_block")
        .agg(
            F.collect_list(F.struct("_version", "_from", "_until")).alias("_candidates")
        )
    )
    valid_candidates = F.filter(
        "_candidates",
        lambda span: (span["_from"] <= epoch_day) & (epoch_day < span["_until"]),
    )
    if one_per_day:
        # Use a range condition, since an equality would make Spark partition by block as well.
        in_block = epoch_day.between(block_start, block_start + _BLOCK_DAYS - 1)
        lookup_df = candidates_df.withColumnRenamed(key, "_key")
        joined_df = facts_df.join(
            lookup_df, (named(key) == F.col("_key")) & in_block, "left"
        )
    else:
        facts_with_block_df = facts_df.withColumn("_block", _day_block_start(day))
        joined_df = facts_with_block_df.join(candidates_df, [key, "_block"], "left")
    return joined_df.select(
        *map(named, facts_df.columns),
        F.array_max(valid_candidates)["_version"].alias(name)
    )
