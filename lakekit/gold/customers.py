"""Recency, frequency and monetary (RFM) scores and segments, based on current transactions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.operators.joins import left_join_salting_nulls
from lakekit.operators.ranking import Ranking, with_tiles

QUARTILES = 4

# Maps each score to the measure it ranks. Scores range from 1 (bottom quartile) to 4.
SCORES = {
    "r_score": "last_purchase_date",
    "f_score": "frequency",
    "m_score": "monetary_value",
}

# Minimum total RFM score for each segment.
SEGMENTS = {
    "Champions": 10,
    "Loyal Customers": 8,
    "Potential Loyalists": 6,
    "At Risk": 4,
    "Lost": 0,
}


def assign_segment(rfm_score: Column) -> Column:
    """Return the highest segment the score qualifies for, or null if the score is null."""
    return F.coalesce(
        *(F.when(rfm_score >= minimum, name) for name, minimum in SEGMENTS.items())
    )


def _build_rfm_aggregates(condition: Column, prefix: str = "") -> list[Column]:
    """Build aggregates for the three RFM measures over rows matching `condition`."""
    transaction_date, transaction_id, amount = (
        F.when(condition, F.col(name))
        for name in ("transaction_date", "transaction_id", "amount")
    )
    aggregates = (F.max(transaction_date), F.count(transaction_id), F.sum(amount))
    return [agg.alias(prefix + name) for agg, name in zip(aggregates, SCORES.values())]


def _sum_rfm_scores(prefix: str = "") -> Column:
    return sum(F.col(prefix + score) for score in SCORES)


def rfm_scores(sales_df: DataFrame, snapshot_date: date) -> DataFrame:
    """Compute each buyer's measures, exact quartile scores and segment; customer ID breaks ties."""
    buyers_df = sales_df.groupBy("customer_id").agg(*_build_rfm_aggregates(F.lit(True)))
    rfm_df = buyers_df.withColumn(
        "recency_days", F.datediff(F.lit(snapshot_date), "last_purchase_date")
    )
    rankings = {score: Ranking(F.col(measure)) for score, measure in SCORES.items()}
    return (
        with_tiles(rfm_df, ["customer_id"], rankings, QUARTILES)
        .withColumn("rfm_score", _sum_rfm_scores())
        .withColumn("customer_segment", assign_segment(F.col("rfm_score")))
    )


def customer_360(
    sales_df: DataFrame, customers_df: DataFrame, snapshot_date: date
) -> DataFrame:
    """Left join customers to their RFM metrics, which are null for customers with no purchases."""
    return left_join_salting_nulls(
        customers_df, rfm_scores(sales_df, snapshot_date), ["customer_id"]
    )


def segment_migration(sales_df: DataFrame, from_date: date, to_date: date) -> DataFrame:
    """Count buyers for each segment transition between two snapshot dates.

    Both snapshots are computed with one scan and one sort. `from_segment` is null for new buyers.
    """
    if from_date > to_date:
        raise ValueError("the earlier snapshot date must not lie after the later one")
    transaction_date = F.col("transaction_date")
    buyers_df = (
        sales_df.filter(
            F.col("customer_id").isNotNull() & (transaction_date <= to_date)
        )
        .groupBy("customer_id")
        .agg(
            *_build_rfm_aggregates(transaction_date <= from_date, "from_"),
            *_build_rfm_aggregates(F.lit(True), "to_"),
        )
    )
    rankings = {
        prefix
        + score: Ranking(
            F.col(prefix + measure), F.col(f"{prefix}last_purchase_date").isNotNull()
        )
        for prefix in ("from_", "to_")
        for score, measure in SCORES.items()
    }
    return (
        with_tiles(buyers_df, ["customer_id"], rankings, QUARTILES)
        .groupBy(
            assign_segment(_sum_rfm_scores("from_")).alias("from_segment"),
            assign_segment(_sum_rfm_scores("to_")).alias("to_segment"),
        )
        .agg(F.count(F.lit(1)).alias("customers"))
    )
