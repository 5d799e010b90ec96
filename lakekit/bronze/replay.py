"""Release quarantined records into bronze after the validation rules have been relaxed."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit import columns
from lakekit.bronze.job import BATCH_SETTINGS, SCHEMA_RULE
from lakekit.columns import FAILED_RULES, INGESTION_DATE, RELEASED_AT
from lakekit.functions.times import MICROSECOND, time_literal, utc_now
from lakekit.operators.rules import failed_rules
from lakekit.session import default_settings
from lakekit.sources.table import VersionedTable

# Rows with the same key are duplicates of one record, and pass or fail validation together.
_RECORD_KEY_COLUMNS = (columns.SOURCE_FILE, columns.SOURCE_LINE, columns.RECORD_HASH)
_QUARANTINE_COLUMNS = (
    columns.RAW_PAYLOAD,
    FAILED_RULES,
    columns.QUARANTINE_REASON,
    columns.QUARANTINED_AT,
)


def replay_quarantine(
    quarantine: VersionedTable,
    bronze: VersionedTable,
    rules: Iterable[tuple[str, str]],
    at: datetime | None = None,
) -> int:
    """Revalidate quarantined records against `rules` and return the number released to bronze.

    Released records keep all their fields and get `_released_at` and an ingestion timestamp later
    than any existing one, so the next silver run picks them up. The rest remain quarantined with
    their raw payload and updated failed rules; records that failed the schema rule are never
    released. Stop the feed's stream while the replay runs.

    The replay is idempotent: bronze is written first and records already released are skipped, so
    retrying after a crash creates no duplicates. If nothing has changed, nothing is written.
    """
    at = max(at or utc_now(), bronze.version().committed_at + MICROSECOND)
    quarantine_df = quarantine.read()
    rules = list(rules)
    has_schema_error = F.array_contains(FAILED_RULES, SCHEMA_RULE)
    failures = F.when(has_schema_error, F.col(FAILED_RULES)).otherwise(
        failed_rules(rules)
    )
    is_valid = F.size(failures) == 0
    is_unchanged = failures == F.col(FAILED_RULES)
    with default_settings(bronze.spark, BATCH_SETTINGS):
        pending_df = _get_unreleased_records(quarantine_df, bronze.read())
        released_count, unchanged_count = pending_df.agg(
            F.count_if(is_valid), F.count_if(is_unchanged)
        ).first()
        if released_count:
            timestamps = dict.fromkeys(
                (columns.INGESTED_AT, RELEASED_AT), time_literal(at)
            )
            metadata = {**timestamps, INGESTION_DATE: F.lit(at.date())}
            bronze.append(
                pending_df.filter(is_valid)
                .drop(*_QUARANTINE_COLUMNS)
                .withColumns(metadata),
                at=at,
            )
        if unchanged_count < quarantine.row_count():
            rejected_df = pending_df.filter(~is_valid).withColumn(
                FAILED_RULES, failures
            )
            quarantine.overwrite(rejected_df, partition_by=[INGESTION_DATE], at=at)
    return released_count


def _get_unreleased_records(
    quarantine_df: DataFrame, bronze_df: DataFrame
) -> DataFrame:
    if RELEASED_AT not in bronze_df.columns:
        return quarantine_df
    join_keys = [name for name in _RECORD_KEY_COLUMNS if name in quarantine_df.columns]
    released_df = (
        bronze_df.filter(F.col(RELEASED_AT).isNotNull()).select(*join_keys).distinct()
    )
    pending_df = quarantine_df.join(released_df, join_keys, "left_anti")
    return pending_df.select(*map(columns.named, quarantine_df.columns))
