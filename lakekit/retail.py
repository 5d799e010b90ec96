"""Retail schemas, validation rules and merge specs for the built-in queries and the nightly run."""

from datetime import date, datetime

from lakekit.operators.rules import Rule
from lakekit.operators.scd2 import MergeSpec

# Schema contract with payment event producers; any additional fields are inferred.
EVENT_FIELDS = """
    id string, event_time timestamp_ntz, updated_at timestamp_ntz, status string, amount double,
    customer_id bigint
"""
EVENT_RULES = (
    Rule("id", "length(id) > 0"),
    Rule("event_time", "event_time IS NOT NULL"),
    Rule("amount", "amount >= 0 AND NOT isnan(amount)"),
)
EVENT_MERGE_SPEC = MergeSpec(
    keys=("id",), tracked=("status", "amount", "customer_id", "updated_at")
)

# Schema of the customer system's CSV files.
CUSTOMER_FIELDS = """
    customer_id bigint, full_name string, email string, region string, tier string,
    signup_date string, credit_amount string
"""
CUSTOMER_RULES = (Rule("customer_id", "customer_id IS NOT NULL"),)
CUSTOMER_MERGE_SPEC = MergeSpec(
    keys=("customer_id",), tracked=("full_name", "email", "region", "tier")
)

# Valid statuses for payment events and transactions.
STATUSES = ("pending", "completed", "failed", "cancelled", "refunded")

TRANSACTION_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "product_id",
    "category",
    "merchant_id",
    "region",
    "channel",
    "amount",
    "customer_id",
    "status",
)
TRANSACTION_MERGE_SPEC = MergeSpec(
    keys=TRANSACTION_COLUMNS[:1], tracked=TRANSACTION_COLUMNS[1:]
)

# Default reporting period for the built-in queries, fixed so that their results are
# reproducible. The underlying jobs default to the current time.
FIRST_DATE = date(2024, 1, 1)
SNAPSHOT_DATE = date(2025, 6, 30)
RUN_TIME = datetime(2025, 7, 1, 2)
