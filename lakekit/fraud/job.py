"""Training job: split the data, tune, fit, evaluate, log the run and save the model."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.columns import named
from lakekit.fraud.features import (
    LABEL,
    ROW_KEY,
    TEST,
    TRAIN,
    feature_columns,
    labelled_rows,
    side,
    stratified_split,
)
from lakekit.fraud.metrics import METRICS, class_report, evaluate
from lakekit.fraud.model import MAX_FIT_ROWS, SCORE, FraudModel, Trainer
from lakekit.fraud.search import DEFAULT_TRIALS, select_best_trial, search
from lakekit.fraud.tracking import MODEL_NAME, ModelStore, Run, log_run
from lakekit.session import cached
from lakekit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """Result of a training run. `metrics` covers the test set; `scored` has all labelled rows."""

    run_id: str
    metrics: dict[str, float | None]
    model: FraudModel
    model_version: int | None
    scored: DataFrame


def train(
    feature_df: DataFrame,
    warehouse: Warehouse,
    data_source: str,
    label: str = LABEL,
    trials: int = DEFAULT_TRIALS,
    features: Sequence[str] | None = None,
    key: Sequence[str] = ROW_KEY,
    model_name: str | None = MODEL_NAME,
    max_rows: int = MAX_FIT_ROWS,
) -> TrainingResult:
    """Train on `feature_df`, read from table `data_source`, and save the results to `warehouse`.

    A stratified 20% test set is used only for the final metrics. The model is refitted on the
    training and validation rows with the best trial's hyperparameters and the tree count found by
    early stopping. `max_rows` caps the rows used for fitting, but not for scoring or evaluation.
    If `model_name` is None or there are no labelled rows, the run is logged but no model is saved.
    """
    features = features or feature_columns(feature_df.schema, label)
    split_df = stratified_split(labelled_rows(feature_df, label), label, key)
    trainer = Trainer(side(split_df, TRAIN), features, label, key, max_rows=max_rows)
    trial_results = search(trainer, trials)
    best_trial = select_best_trial(trial_results)
    model = trainer.refit(
        replace(best_trial.params, n_estimators=best_trial.tree_count)
    )

    scored_df = model.score(split_df)
    metrics = _compute_test_metrics(
        side(scored_df, TEST).select(named(label).alias(LABEL), SCORE)
    )
    tags = {
        "data_source": data_source,
        "feature_count": str(len(features)),
        "train_rows": str(trainer.row_count),
        "best_trial": str(best_trial.number),
    }
    run = Run(asdict(best_trial.params), metrics, model.importances(), tags)
    log_run(warehouse, run, trial_results)
    should_save = model_name and trainer.row_count
    version = (
        ModelStore(warehouse, model_name).save(model, run.run_id)
        if should_save
        else None
    )
    log.info("%s finished with %s", run.run_id, metrics)
    return TrainingResult(run.run_id, metrics, model, version, scored_df)


def _compute_test_metrics(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute overall metrics, plus per-class metrics under keys such as `class_1_recall`."""
    with cached(scored_df.withColumn("rows", F.lit(TEST))) as test_df:
        metrics = evaluate(test_df, by="rows").get(TEST, dict.fromkeys(METRICS))
        for row in class_report(test_df, ["rows"]).collect():
            for name in ("precision", "recall", "f1", "support"):
                metrics[f"class_{row.label}_{name}"] = float(row[name])
    return metrics
