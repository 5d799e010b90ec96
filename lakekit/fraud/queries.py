"""Fraud model jobs that run on the retail datasets in a data directory.

The datasets are read-only. Run logs and models are written to a scratch warehouse.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.fraud import metrics
from lakekit.fraud.job import train
from lakekit.fraud.model import PREDICTION, SCORE, Trainer, TreeParams
from lakekit.fraud.search import DEFAULT_TRIALS, select_best_trial, search
from lakekit.fraud.tracking import ModelStore, Run, log_run
from lakekit.operators.history import current_rows
from lakekit.sources.datasets import read_dataset, create_summary_df
from lakekit.sources.warehouse import Warehouse

FEATURE_TABLE = "transactions_features"

# Spark ML trees have no L1 or L2 regularization, so reg_alpha and reg_lambda are always null.
_TRIAL_SCHEMA = """
    trial_no int, n_estimators int, max_depth int, learning_rate double, subsample double,
    colsample double, min_child_weight int, scale_pos_weight double, reg_alpha double,
    reg_lambda double, roc_auc double, is_best boolean
"""


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and weighted precision, recall and F1 for each previous model run."""
    return metrics.weighted_metrics(
        read_dataset(spark, data_dir, "holdout_scores"), ["run_id"]
    )


def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC for each previous model run."""
    return metrics.roc_auc(read_dataset(spark, data_dir, "holdout_scores"), ["run_id"])


def run_class_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support for each previous model run."""
    return metrics.class_report(
        read_dataset(spark, data_dir, "holdout_scores"), ["run_id"]
    )
