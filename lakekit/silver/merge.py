"""Merge a batch of records into a stored SCD2 table."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import reduce
from operator import and_
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, StringType, StructType

from lakekit.columns import CHECKSUM, DATA_FILE, IS_CURRENT, named
from lakekit.operators import joins, scd2
from lakekit.operators.cleanse import has_key
from lakekit.operators.dedup import latest_per_key
from lakekit.operators.scd2 import MergeSpec
from lakekit.session import SKEW_JOIN_SETTINGS, cached, default_settings
from lakekit.sources.ranges import partition_by_range
from lakekit.sources.schemas import find_type_conflicts, merge_schemas
from lakekit.sources.table import VersionedTable
from lakekit.sources.versions import Content, folder_of

# Closed versions go in a separate partition, which later merges and gold jobs never scan.
VERSION_PARTITIONS = (IS_CURRENT,)

_CHECKSUM_COLUMNS = "checksum_columns"
_RECORD_COUNT = "_records"


@dataclass(frozen=True)
class MergeCounts:
    """Merge metrics. Each source row counts in exactly one of the six fields after `source_rows`."""

    source_rows: int
    rejected_rows: int
    superseded_rows: int
    inserted: int
    updated: int = 0
    unchanged: int = 0
    stale: int = 0
    closed: int = 0
    target_rows: int = 0

    @property
    def added(self) -> int:
        """The number of new row versions that the merge created."""
        return self.inserted + self.updated


class _Batch(NamedTuple):
    """A source batch deduplicated by key, with its row counts, key range filter and size."""

    rows: DataFrame
    intake: dict[str, int]
    in_range: Column
    size_bytes: int


class _Matches(NamedTuple):
    """The output of `scd2.detect_changes`, its action counts, and the folders with rows to close."""

    rows: DataFrame
    outcome: dict[str, int]
    folders: list[str]
    size_bytes: int


def checksum_property(spec: MergeSpec) -> dict[str, str]:
    """Return the table property that records which columns the stored checksums cover."""
    return {_CHECKSUM_COLUMNS: ",".join(spec.tracked)}


def merge_into(
    target: VersionedTable, source_df: DataFrame, spec: MergeSpec, run_time: datetime
) -> MergeCounts:
    """Merge the latest record for each key into `target` in a single commit.

    Records with a null or empty key, or with a value that cannot be safely cast to the target type,
    are counted as rejected. The target is created if missing, new columns are added to an existing
    schema, and a no-op merge writes nothing.

    The table is range-partitioned by key. Only current rows within the batch's key range are
    compared, only ranges with a row to close are rewritten, and closed rows are append-only.
    If the batch is small enough to broadcast, the rest of the target is not shuffled. A table that
    was created externally, or whose tracked columns have changed, is fully rewritten once to
    rebuild its ranges and checksums.
    """
    base = target.latest()
    properties = {**(base.properties if base else {}), **checksum_property(spec)}
    if base:
        source_df = _cast_to_target_schema(source_df, base.content.schema, spec.keys[0])
    latest_df = latest_per_key(
        source_df, spec.keys, spec.latest_by, count_as=_RECORD_COUNT
    )

    with default_settings(target.spark, SKEW_JOIN_SETTINGS), cached(latest_df):
        batch = _profile_batch(latest_df, spec)
        if base is None:
            content, counts = _write_initial_load(target, batch, spec, run_time)
        else:
            full_rewrite = (
                properties != base.properties
                or base.content.sort_by != tuple(spec.keys)
            )
            content, counts = _merge(
                target, base.content, batch, spec, run_time, full_rewrite
            )

    if base is None or (content, properties) != (base.content, base.properties):
        target.commit(
            base,
            content,
            "merge",
            rows_added=counts.added,
            at=run_time,
            details=asdict(counts),
            properties=properties,
        )
    return counts


def _cast_to_target_schema(
    df: DataFrame, target_schema: StructType, key: str
) -> DataFrame:
    """Cast columns to the target types. Rows with an unsafe cast get a null `key` for rejection."""
    target_types = {field.name.lower(): field.dataType for field in target_schema}
    casts, is_safe = {}, F.lit(True)
    for field in df.schema:
        target_type = target_types.get(field.name.lower(), field.dataType)
        if find_type_conflicts(target_type, field.dataType):
            casts[field.name] = named(field.name).try_cast(target_type)
            is_safe &= _is_safe_cast(named(field.name), field.dataType, target_type)
    return df.withColumns({**casts, key: F.when(is_safe, casts.get(key, named(key)))})


def _is_safe_cast(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Check that the cast is lossless, apart from string formatting and fractional rounding."""
    converted = value.try_cast(target_type)
    if isinstance(source_type, StringType) or isinstance(
        target_type, FractionalType | StringType
    ):
        return value.isNull() | converted.isNotNull()
    if isinstance(target_type, StructType):
        pairs = zip(source_type.fields, target_type.fields)
        checks = (
            _is_safe_cast(value[src.name], src.dataType, dst.dataType)
            for src, dst in pairs
        )
        return reduce(and_, checks)
    return (
        converted.try_cast(source_type).cast("string").eqNullSafe(value.cast("string"))
    )


def _source_count_aggregates(has_valid_key: Column) -> list[Column]:
    record_count = F.col(_RECORD_COUNT)
    count_exprs = {
        "source_rows": record_count,
        "rejected_rows": F.when(~has_valid_key, record_count),
        "superseded_rows": F.when(has_valid_key, record_count - 1),
    }
    return [
        F.coalesce(F.sum(expr), F.lit(0)).alias(name)
        for name, expr in count_exprs.items()
    ]


def _write_initial_load(
    target: VersionedTable, batch: _Batch, spec: MergeSpec, run_time: datetime
) -> tuple[Content, MergeCounts]:
    new_versions = scd2.as_current_versions(batch.rows, spec, run_time)
    content = _write_versions(target, new_versions, spec, VERSION_PARTITIONS)
    row_count = content.row_count
    return content, MergeCounts(
        **batch.intake, inserted=row_count, target_rows=row_count
    )


def _write_versions(
    target: VersionedTable, df: DataFrame, spec: MergeSpec, partition_by: Sequence[str]
) -> Content:
    """Write versions by key range. Checksums are incompressible, so add them after the shuffle."""
    partitioned_df = partition_by_range(
        df.drop(CHECKSUM), [named(name) for name in (*partition_by, *spec.keys)]
    )
    return target.write_files(
        scd2.with_checksum(partitioned_df, spec.tracked), partition_by, spec.keys
    )


def _merge(
    target: VersionedTable,
    base_content: Content,
    batch: _Batch,
    spec: MergeSpec,
    run_time: datetime,
    full_rewrite: bool,
) -> tuple[Content, MergeCounts]:
    """Rewrite the key ranges affected by the batch, and return the new content and merge counts."""
    spark = target.spark
    content = replace(
        base_content, schema=merge_schemas(base_content.schema, batch.rows.schema)
    )
    candidates_df = content.read(spark, with_file=True).filter(batch.in_range)
    candidates_df = candidates_df.withColumn(DATA_FILE, folder_of(DATA_FILE))
    source_df = joins.broadcast_if_small(batch.rows, batch.size_bytes)

    with cached(scd2.detect_changes(candidates_df, source_df, spec)) as changes_df:
        matches = _profile_matches(changes_df)
        counts = _build_merge_counts(batch.intake, matches.outcome, content.row_count)
        if full_rewrite:
            touched, untouched = content.folders, []
        elif (
            counts.added
            or counts.closed
            or len(content.schema) > len(base_content.schema)
        ):
            touched, untouched = content.split(spark, matches.folders)
        else:
            return base_content, counts

        df = _close_replaced_versions(
            content.read(spark, touched), batch, matches, spec, run_time
        )
        if full_rewrite:
            partition_by = content.partition_by or VERSION_PARTITIONS
            content = replace(
                content, partition_by=partition_by, sort_by=tuple(spec.keys)
            )
        matched_df = joins.broadcast_if_small(matches.rows, matches.size_bytes)
        new_versions = scd2.build_new_versions(batch.rows, matched_df, spec, run_time)
        df = df.unionByName(new_versions, allowMissingColumns=True)
        written = _write_versions(target, df, spec, content.partition_by)
    return (
        content.keeping(untouched, written.row_count - counts.added).plus(written),
        counts,
    )


def _close_replaced_versions(
    df: DataFrame, batch: _Batch, matches: _Matches, spec: MergeSpec, run_time: datetime
) -> DataFrame:
    """Apply `scd2.close_superseded_versions`, keeping rows that cannot match out of any shuffle."""
    if joins.is_broadcastable(matches.size_bytes):
        return scd2.close_superseded_versions(
            df, F.broadcast(matches.rows), spec, run_time
        )
    is_candidate = F.col(IS_CURRENT) & batch.in_range
    updated_df = scd2.close_superseded_versions(
        df.filter(is_candidate), matches.rows, spec, run_time
    )
    return updated_df.unionByName(df.filter(~is_candidate.eqNullSafe(True)))


def _profile_batch(latest_df: DataFrame, spec: MergeSpec) -> _Batch:
    has_valid_key = has_key(latest_df, spec.keys)
    key = spec.keys[0]
    source_counts, key_bounds, size_bytes = latest_df.agg(
        F.struct(*_source_count_aggregates(has_valid_key)),
        joins.key_bounds(key),
        joins.size_in_bytes(spec.compared),
    ).first()
    in_range = joins.in_key_range(latest_df.schema[key], key_bounds)
    return _Batch(
        latest_df.filter(has_valid_key).drop(_RECORD_COUNT),
        source_counts.asDict(),
        in_range,
        size_bytes,
    )


def _profile_matches(matches: DataFrame) -> _Matches:
    actions = {"updated": scd2.UPDATE, "unchanged": scd2.UNCHANGED, "stale": scd2.STALE}
    is_first = F.coalesce("_position", F.lit(0)) == 0
    action_counts = F.struct(
        *(
            F.count_if(is_first & (F.col(scd2.ACTION) == a)).alias(name)
            for name, a in actions.items()
        ),
        F.coalesce(F.sum(F.when(is_first, F.col(scd2.CLOSES))), F.lit(0)).alias(
            "closed"
        ),
    )
    size = joins.size_in_bytes(
        [name for name in matches.columns if name != scd2.CLOSES_IN]
    )
    exploded_df = matches.select(
        "*", F.posexplode_outer(scd2.CLOSES_IN).alias("_position", "_leaf")
    )
    counts, uris, size_bytes = exploded_df.agg(
        action_counts, F.collect_set("_leaf"), size
    ).first()
    return _Matches(
        matches, counts.asDict(), [unquote(uri) for uri in uris], size_bytes
    )


def _build_merge_counts(
    source_counts: dict[str, int], action_counts: dict[str, int], existing_rows: int
) -> MergeCounts:
    """Build the merge metrics, counting accepted keys with no match in the target as inserts."""
    accepted = (
        source_counts["source_rows"]
        - source_counts["rejected_rows"]
        - source_counts["superseded_rows"]
    )
    added = accepted - action_counts["unchanged"] - action_counts["stale"]
    inserted = added - action_counts["updated"]
    return MergeCounts(
        **source_counts,
        **action_counts,
        inserted=inserted,
        target_rows=existing_rows + added,
    )
