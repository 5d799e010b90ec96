"""Exact classification metrics for scored rows, computed for multiple models at once.

Input rows have an `is_fraud` label and a `score`; the `by` columns identify the model. Rows with
an unresolved label or a missing score are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.fraud.features import LABEL
from lakekit.fraud.model import SCORE, predict_label

METRICS = (
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
    "roc_auc",
)


def _filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(
        F.col(LABEL).isin(0, 1) & F.col(SCORE).isNotNull() & ~F.isnan(SCORE)
    )


def _share(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def class_report(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute support, precision, recall and F1 for each class in the labels or predictions."""
    actual = F.col(LABEL)
    prediction = predict_label(F.col(SCORE))
    class_counts = [
        F.struct(
            F.lit(label).alias("label"),
            F.count_if(actual == label).alias("support"),
            F.count_if(prediction == label).alias("predicted"),
            F.count_if((actual == label) & (prediction == label)).alias("correct"),
        )
        for label in (0, 1)
    ]
    support, predicted, correct = map(F.col, ("support", "predicted", "correct"))
    return (
        _filter_valid_scores(scored_df)
        .groupBy(*by)
        .agg(F.array(*class_counts).alias("classes"))
        .select(*by, F.inline("classes"))
        .filter(support + predicted > 0)
        .withColumns(
            {
                "precision": _share(correct, predicted),
                "recall": _share(correct, support),
                "f1": _share(2 * correct, predicted + support),
            }
        )
    )


def weighted_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1."""
    row_count = F.sum("support")
    weighted_aggs = [
        (F.sum(F.col(name) * F.col("support")) / row_count).alias(f"weighted_{name}")
        for name in ("precision", "recall", "f1")
    ]
    return (
        class_report(scored_df, by)
        .groupBy(*by)
        .agg(
            row_count.alias("row_count"),
            (F.sum("correct") / row_count).alias("accuracy"),
            *weighted_aggs,
        )
    )


def roc_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC AUC as the fraction of concordant positive-negative pairs; ties count as half.

    Pairs are never materialized and scores are not binned. The distinct scores are
    range-partitioned, and pairs are counted within each partition, then across partitions using
    the partition totals.
    """
    positives = F.count_if(F.col(LABEL) == 1)
    negatives = F.count_if(F.col(LABEL) == 0)
    score_counts_df = (
        _filter_valid_scores(scored_df)
        .groupBy(*by, SCORE)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            (positives / 2 * negatives).alias("in_order"),
        )
        .repartitionByRange(*by, SCORE)
        .withColumn("slice", F.spark_partition_id())
    )
    partition_totals_df = _merge_ordered_partitions(
        score_counts_df, [*by, "slice"], SCORE
    )
    pair_count = F.col("positives").cast("double") * F.col("negatives")
    return _merge_ordered_partitions(partition_totals_df, by, "slice").select(
        *by,
        "positives",
        "negatives",
        F.try_divide("in_order", pair_count).alias("roc_auc"),
    )


def _merge_ordered_partitions(
    df: DataFrame, group_by: Sequence[str], order_by: str
) -> DataFrame:
    """Merge partial counts, assuming each row's positives outscore all earlier rows' negatives."""
    negatives_below = F.sum("negatives").over(
        Window.partitionBy(*group_by).orderBy(order_by)
    ) - F.col("negatives")
    return (
        df.withColumn(
            "in_order",
            F.col("in_order") + F.col("positives") * negatives_below.cast("double"),
        )
        .groupBy(*group_by)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("positives", "negatives", "in_order")
            )
        )
    )


def evaluate(scored_df: DataFrame, by: str) -> dict[object, dict[str, float | None]]:
    """Collect `METRICS` for a small number of models, keyed by the value of the `by` column."""
    auc_by_model = {row[by]: row.roc_auc for row in roc_auc(scored_df, [by]).collect()}
    return {
        row[by]: {
            name: auc_by_model[row[by]] if name == "roc_auc" else row[name]
            for name in METRICS
        }
        for row in weighted_metrics(scored_df, [by]).collect()
    }
