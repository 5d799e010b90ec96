"""Tests for Spark execution: scan pruning, shuffles and storage of intermediate results."""

import re

import pytest
from pyspark.sql import functions as F

from lakekit.fraud.metrics import roc_auc
from lakekit.gold.customers import rfm_scores
from lakekit.gold.features import transaction_features
from lakekit.gold.kpis import kpi_backfill, operational_kpis
from lakekit.gold.products import product_performance
from lakekit.gold.revenue import monthly_revenue_by_tier
from lakekit.operators import joins
from lakekit.operators.cleanse import standardize_types
from lakekit.operators.dedup import latest_per_key
from lakekit.operators.history import current_rows
from lakekit.retail import FIRST_DATE, SNAPSHOT_DATE
from lakekit.session import (
    default_settings,
    ensure_checkpoint_dir,
    rebalance_if_needed,
    new_scratch_path,
)
from lakekit.silver.audit import find_invalid_histories
from lakekit.sources.datasets import read_dataset
from tests.support import get_physical_plan


@pytest.fixture
def sales(spark, data_dir):
    return current_rows(read_dataset(spark, data_dir, "transactions_silver"))


def test_plans_avoid_single_partitions_python_udfs_and_cross_joins(
    spark, data_dir, sales
):
    events_df, customers_df, scores_df = (
        read_dataset(spark, data_dir, name)
        for name in ("events_bronze", "customers_silver", "holdout_scores")
    )
    result_dfs = [
        latest_per_key(standardize_types(events_df), ["id"]),
        find_invalid_histories(customers_df, ["customer_id"]),
        rfm_scores(sales, SNAPSHOT_DATE),
        product_performance(sales),
        kpi_backfill(sales, FIRST_DATE, SNAPSHOT_DATE),
        monthly_revenue_by_tier(sales, customers_df),
        transaction_features(sales, customers_df),
        roc_auc(scores_df, ["run_id"]),
    ]
    for df in result_dfs:
        assert not re.search(
            "SinglePartition|EvalPython|Cartesian|NestedLoop", get_physical_plan(df)
        )


def test_computed_features_are_not_reshuffled(spark, data_dir, sales, either_join):
    customers_df = read_dataset(spark, data_dir, "customers_silver")
    labels_df = spark.range(9).selectExpr("id AS transaction_id", "id % 2 AS is_fraud")
    plan = get_physical_plan(transaction_features(sales, customers_df, labels_df))
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert sum("customer_spend_30d" in columns for columns in shuffle_inputs) <= 1
    assert shuffle_inputs and not any(
        "amount_to_credit" in columns for columns in shuffle_inputs
    )


def test_kpis_push_down_date_filter_and_prune_columns(sales):
    plan = get_physical_plan(operational_kpis(sales, SNAPSHOT_DATE))
    assert "GreaterThanOrEqual(transaction_date,2025-05-31)" in plan
    assert "product_id" not in plan


def test_deduplication_uses_partial_aggregation_before_shuffle(spark):
    df = spark.range(9).withColumn("key", F.col("id") % 2)
    assert "partial_max(" in get_physical_plan(latest_per_key(df, ["key"], ["id"]))


def test_lookup_pushes_down_key_range_without_shuffle(spark, sales):
    keys = joins.KeySet.of(
        spark.range(40, 43).toDF("transaction_id"), ["transaction_id"]
    )
    plan = get_physical_plan(keys.matching(sales))
    assert (
        "GreaterThanOrEqual(transaction_id,40), LessThanOrEqual(transaction_id,42)"
        in plan
    )
    assert "hashpartitioning" not in plan


def test_broadcast_depends_on_measured_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10_000)
    narrow_df = spark.range(10)
    wide_df = narrow_df.withColumn("text", F.repeat(F.lit("é"), 500))
    assert joins.broadcast_if_small(narrow_df) is not narrow_df
    assert joins.broadcast_if_small(wide_df) is wide_df


def test_rebalances_only_inputs_with_few_partitions(spark):
    num_partitions = spark.sparkContext.defaultParallelism + 1
    assert "Exchange" in get_physical_plan(
        rebalance_if_needed(spark.range(num_partitions, numPartitions=1))
    )
    assert "Exchange" not in get_physical_plan(
        rebalance_if_needed(spark.range(num_partitions, numPartitions=num_partitions))
    )


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "1", unset_key: "1"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "1")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = ensure_checkpoint_dir(spark)
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")
    assert (
        checkpoint_dir in new_scratch_path(spark, "a")
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )
