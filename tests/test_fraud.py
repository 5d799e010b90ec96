"""Tests for fraud features, training, hyperparameter search, evaluation and model persistence."""

import math
import random
import statistics
from dataclasses import asdict

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from lakekit.fraud import metrics, queries, sql
from lakekit.fraud.job import train
from lakekit.fraud.model import Trainer, TreeParams
from lakekit.fraud.search import (
    SEARCH_SPACE,
    ChoiceParam,
    Trial,
    select_best_trial,
    sample_params,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_queries,
    create_df,
    make_labelled_features,
    pairwise_auc,
    spark_jobs,
)


@parametrize_queries(
    {
        queries.run_metrics: sql.RUN_METRICS,
        queries.run_roc_auc: sql.RUN_ROC_AUC,
        queries.run_class_reports: sql.RUN_CLASS_REPORTS,
    }
)
def test_queries_match_reference_sql(spark, any_dir, query, statement):
    assert_matches_sql(query(spark, any_dir), statement, any_dir)


@pytest.fixture(scope="module")
def enough_fraud(samples):
    """Return the path of the smallest sample with enough test-set fraud to evaluate a model."""
    return str(samples / "sf0.01")


def test_roc_auc_matches_pairwise_reference(spark, many_partitions):
    rng = random.Random(5)
    runs = {
        "spread": [(rng.randrange(2), rng.random()) for _ in range(900)],
        "tied": [(rng.randrange(2), rng.randrange(4) / 4) for _ in range(300)],
        "constant": [(0, 0.5), (1, 0.5), (1, 0.5)],
        "one class": [(0, 0.1), (0, 0.9)],
    }
    invalid_rows = [(None, 0.5), (1, None), (1, math.nan)]
    rows = [
        (name, *row)
        for name, labelled_scores in runs.items()
        for row in labelled_scores + invalid_rows
    ]
    auc_df = metrics.roc_auc(
        create_df(spark, "run string, is_fraud int, score double", rows), ["run"]
    )
    expected = [
        (name, pairwise_auc(labelled_scores)) for name, labelled_scores in runs.items()
    ]
    assert_rows_equal(auc_df.select("run", "roc_auc"), expected)


def test_weighted_metrics_match_spark_ml(spark):
    scores_df = make_labelled_features(spark, 500).selectExpr(
        "is_fraud", "nvl(risk, 0) AS score"
    )
    actual = metrics.weighted_metrics(scores_df, []).first()
    predictions_df = scores_df.selectExpr(
        "is_fraud AS label", "double(score > 0.5) AS prediction"
    )
    metric_names = {
        "accuracy": "accuracy",
        "weighted_precision": "weightedPrecision",
        "weighted_f1": "f1",
    }
    for name, spark_ml_name in metric_names.items():
        expected = MulticlassClassificationEvaluator(metricName=spark_ml_name).evaluate(
            predictions_df
        )
        assert actual[name] == pytest.approx(expected)


def test_sampled_params_are_distinct_reproducible_and_cover_search_space():
    param_sets = sample_params(30, seed=42)
    assert param_sets == sample_params(30, seed=42) and len(set(param_sets)) == 30
    for name, domain in SEARCH_SPACE.items():
        sampled_values = sorted(asdict(params)[name] for params in param_sets)
        if isinstance(domain, ChoiceParam):
            assert set(sampled_values) == set(domain.values)
        else:
            assert (
                domain.low
                <= sampled_values[0]
                < domain.at(0.1)
                < domain.at(0.9)
                < sampled_values[-1]
            )
            assert sampled_values[-1] <= domain.high


def test_best_trial_selection_breaks_ties_by_earliest_trial():
    trial_aucs = enumerate([None, 0.8, 0.9, 0.9], start=1)
    assert (
        select_best_trial(
            [Trial(n, TreeParams(), 1, {"roc_auc": auc}) for n, auc in trial_aucs]
        ).number
        == 3
    )


def test_final_fit_runs_about_one_job_per_tree(spark, warehouse, monkeypatch):
    best_trial = Trial(1, TreeParams(max_depth=6), 50, {"roc_auc": 0.9})
    monkeypatch.setattr("lakekit.fraud.job.search", lambda *_: [best_trial])
    with spark_jobs(spark) as jobs:
        result = train(make_labelled_features(spark, 1500), warehouse, "made_up")
    assert result.model.tree_count == 50 and result.metrics["roc_auc"] > 0.85
    assert len(jobs) <= 50 + 100


def test_single_class_data_produces_model_without_splits(spark):
    df = make_labelled_features(spark, 50).withColumn("is_fraud", F.lit(0))
    model = Trainer(df, ["risk", "noise"]).fit(TreeParams(n_estimators=2))
    assert model.importances() == {"noise": 0, "risk": 0}
    assert_rows_equal(model.score(df).select("prediction").distinct(), [(0,)])


def test_unlabelled_data_produces_constant_model_that_is_not_saved(spark, warehouse):
    df = make_labelled_features(spark, 50).withColumn(
        "is_fraud", F.lit(None).cast("int")
    )
    result = train(df, warehouse, "undecided", trials=2)
    assert result.scored.isEmpty() and result.model_version is None
    assert_rows_equal(
        result.model.score(df).select("score", "prediction").distinct(), [(0.5, 0)]
    )


def test_model_is_independent_of_parallelism_and_row_order(spark, monkeypatch):
    def fit_and_score(df, parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        params = TreeParams(n_estimators=3, max_depth=3, subsample=0.6)
        trainer = Trainer(df, ["risk", "noise"], max_rows=2100)
        assert trainer.row_count == 2100
        return trainer.fit(params).score(df.filter("transaction_id < 500"))

    monkeypatch.setattr("lakekit.fraud.model._ROWS_PER_TASK", 1000)
    df = make_labelled_features(spark, 3000)
    assert_rows_equal(fit_and_score(df, 1), fit_and_score(df.repartition(7), 64))


def test_low_learning_rate_avoids_premature_early_stopping(spark):
    trainer = Trainer(make_labelled_features(spark, 1500), ["risk", "noise"])
    assert (
        trainer.fit(
            TreeParams(n_estimators=40, max_depth=2, learning_rate=0.01)
        ).tree_count
        > 24
    )
