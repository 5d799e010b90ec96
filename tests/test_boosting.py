"""Tests for gradient boosting of multiple hyperparameter sets in shared passes over the data."""

import gc
from dataclasses import replace
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakekit.fraud import boosting
from lakekit.fraud.histograms import BinnedRows, added, quantize
from lakekit.fraud.model import Trainer, TreeParams
from lakekit.fraud.search import search
from lakekit.fraud.trees import Bins, Tree
from lakekit.session import default_settings
from lakekit.workers import freeze_imports, ship_package
from tests.support import assert_rows_equal, make_labelled_features, spark_jobs

FEATURES = ["risk", "noise"]


def test_search_runs_about_one_job_per_tree_of_longest_trial(spark):
    trainer = Trainer(make_labelled_features(spark, 1500), FEATURES)
    with spark_jobs(spark) as jobs:
        trials = search(trainer, trials=3)
    assert len(jobs) <= max(trial.tree_count for trial in trials) + 40


def test_stumps_and_single_tree_match_spark_ml(spark):
    # With low-cardinality features, both implementations use one bin per distinct value.
    rounded_features = {name: F.round(name, 1) for name in FEATURES}
    df = make_labelled_features(spark, 1500).withColumns(rounded_features)
    trainer = Trainer(df, FEATURES)
    stump_params = TreeParams(
        n_estimators=20, max_depth=1, learning_rate=0.6, scale_pos_weight=2.5
    )
    deep_params = TreeParams(
        n_estimators=1, max_depth=5, min_child_weight=5, scale_pos_weight=3
    )
    for params in (stump_params, deep_params):
        model = trainer.refit(params)
        reference_model = trainer.fit(params, stop_early=False)
        scores_df = reference_model.score(
            model.score(df).withColumnRenamed("score", "own")
        )
        assert (
            scores_df.agg(F.max(F.abs(F.col("own") - F.col("score")))).first()[0] < 1e-6
        )
        assert (
            abs(model.importances()["risk"] - reference_model.importances()["risk"])
            < 1e-6
        )
    assert trainer.try_out([stump_params])[0] == [trainer.fit(stump_params).tree_count]


def test_trial_is_independent_of_other_trials_and_partitioning(spark, monkeypatch):
    df = make_labelled_features(spark, 2000)
    params = TreeParams(
        n_estimators=12, max_depth=6, subsample=0.7, scale_pos_weight=1.7
    )
    (tree_count,), single_trial_df = Trainer(df, FEATURES).try_out([params])

    for name, value in {
        "_MIN_TASK_ROWS": 300,
        "_FAN_IN": 3,
        "_STORES_PER_CHECKPOINT": 1,
    }.items():
        monkeypatch.setattr(f"lakekit.fraud.boosting.{name}", value)
    other_params = replace(params, n_estimators=3, max_depth=2, colsample=0.5)
    tree_counts, multi_trial_df = Trainer(df.repartition(5), FEATURES).try_out(
        [params, other_params]
    )
    assert tree_counts[0] == tree_count > 1
    assert_rows_equal(multi_trial_df.filter("trial = 1"), single_trial_df)


def test_longest_trials_run_concurrently_without_changing_scores(spark, monkeypatch):
    df = make_labelled_features(spark, 2000)
    param_sets = [
        TreeParams(n_estimators=3, max_depth=3, subsample=fraction)
        for fraction in (0.6, 0.9)
    ]
    expected_counts, expected_df = Trainer(df, FEATURES).try_out(param_sets)
    barrier = Barrier(2, timeout=60)
    original_summed = boosting._summed

    def sum_after_barrier(totals, tasks):
        barrier.wait()
        return original_summed(totals, tasks)

    monkeypatch.setattr(boosting, "_summed", sum_after_barrier)
    for name, value in {
        "_TWO_JOB_WORK": 4000,
        "_MIN_TASK_ROWS": 700,
        "_BLOCK_ROWS": 200,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        tree_counts, scores_df = Trainer(df, FEATURES).try_out(param_sets)
    assert tree_counts == expected_counts
    assert_rows_equal(scores_df, expected_df)


@pytest.mark.parametrize("scale, cell_bytes", [(1, 12), (3000, 16)])
def test_histograms_are_exact_and_use_narrowest_dtypes(scale, cell_bytes):
    rng, row_count = np.random.default_rng(1), 60_000
    bins = Bins([np.arange(31.0), np.arange(1.0), np.empty(0)])
    values = rng.uniform(-1, 32, (3, row_count + 500))
    trees = [Tree(rng.integers(-1, 32, 2**depth - 1)) for depth in range(8)]
    sample_mask = rng.random(row_count) < 0.8
    is_fraud = rng.random(row_count) < 0.1
    residuals = scale * rng.uniform(-4, 1, row_count)
    actual = BinnedRows(bins.codes(values), bins).histograms(
        trees, sample_mask, residuals, is_fraud
    )

    row_indices = np.flatnonzero(sample_mask)
    expected = []
    row_stats = np.column_stack([quantize(residuals), is_fraud, ~is_fraud])[row_indices]
    for tree in trees:
        node_ids = np.zeros(len(row_indices), int)
        for _ in range(tree.depth):
            split = tree.splits[node_ids]
            node_ids = (
                2 * node_ids
                + 1
                + (values[bins.feature[split], row_indices] > bins.upper[split])
            )
        histogram = np.zeros((2**tree.depth, len(bins.upper), 3))
        for offset, bin_codes in zip(bins.starts, bins.codes(values)):
            np.add.at(
                histogram,
                (node_ids - len(tree.splits), offset + bin_codes[row_indices]),
                row_stats,
            )
        expected.append(histogram[tree.leaves()])
    assert np.array_equal(np.dstack(actual), np.concatenate(expected))
    assert np.array_equal(
        np.dstack(added(actual, actual)), 2 * np.concatenate(expected)
    )
    assert sum(array.itemsize for array in actual) == cell_bytes


def test_worker_excludes_imported_modules_from_garbage_collection(spark):
    def is_numpy_scanned_by_gc(_):
        freeze_imports()
        return any(obj is vars(np) for obj in gc.get_objects())

    ship_package(spark)
    assert spark.sparkContext.parallelize([0], 1).map(
        is_numpy_scanned_by_gc
    ).collect() == [False]
