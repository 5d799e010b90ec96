"""Metadata column names shared across layers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source lineage and ingestion metadata.
SOURCE_FILE = "_source_file"
SOURCE_LINE = "_source_line"
SOURCE_SYSTEM = "_source_system"
SOURCE_NAME = "_source_name"
ARRIVED_AT = "_arrived_at"
INGESTED_AT = "_ingestion_timestamp"
INGESTION_DATE = "_ingestion_date"
RECORD_HASH = "_record_hash"
RESCUED = "_rescued"

# Raw payload and rejection details of a quarantined record.
RAW_PAYLOAD = "raw_payload"
FAILED_RULES = "_failed_rules"
QUARANTINE_REASON = "_quarantine_reason"
QUARANTINED_AT = "_quarantine_timestamp"

# When the record was replayed from quarantine into bronze.
RELEASED_AT = "_released_at"

# SCD Type 2 validity interval. The end is exclusive, and null while the version is open.
VALID_FROM = "_valid_from"
VALID_TO = "_valid_to"
IS_CURRENT = "_is_current"
CHECKSUM = "_checksum"

GOLD_UPDATED_AT = "_gold_updated_at"

# The data file containing the row; included only when a reader requests it.
DATA_FILE = "_data_file"

# Sort order for selecting the latest bronze row per key. Rows that tie on all three are duplicates.
INGESTION_ORDER = (INGESTED_AT, RECORD_HASH, SOURCE_FILE)


def quoted(name: str) -> str:
    """Quote a SQL identifier, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))
