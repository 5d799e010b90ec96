"""Shared measure definitions for the gold tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "completed"
REFUNDED = "refunded"

# Data type for summed amounts, including multi-stage aggregations.
TOTAL_TYPE = "decimal(28,2)"


def revenue() -> Column:
    """Sum all amounts regardless of status or sign. The result is null if there are none."""
    return F.sum("amount")


def count_orders() -> Column:
    """Count rows with a non-null transaction ID."""
    return F.count("transaction_id")


def count_distinct_customers() -> Column:
    """Count distinct customers exactly. Spark shuffles by group and customer, avoiding skew."""
    return F.count_distinct("customer_id")


def sum_revenue_for_status(status: str) -> Column:
    """Sum the amounts with the given status, treating all other rows as 0."""
    return F.sum(F.when(F.col("status") == status, F.col("amount")).otherwise(0))


def mean(total: Column, count: Column) -> Column:
    """Divide an exact total by its count as a double, since decimal division would lose digits."""
    return F.try_divide(total.cast("double"), count)
