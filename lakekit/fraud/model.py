"""Gradient-boosted trees with log loss, as Spark ML models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.columns import named
from lakekit.fraud.boosting import MIN_SPLIT_GAIN, Booster, BoostingParams
from lakekit.fraud.features import (
    LABEL,
    ROW_KEY,
    SEED,
    Scaler,
    in_hash_share,
    stratified_sample,
)
from lakekit.fraud.trees import to_spark_model
from lakekit.session import checkpoint_dataframe

SCORE = "score"
PREDICTION = "prediction"
THRESHOLD = 0.5
VALIDATION_FRACTION = 0.2

# Cap the training set size, since every level of every tree takes a pass over the labelled rows.
MAX_FIT_ROWS = 1_000_000

_ROWS_PER_TASK = 50_000

_VECTOR = "_vector"
_LABEL = "_label"
_HELD_OUT = "_held_out"


def predict_label(score: Column) -> Column:
    """Return 1 if the score is above the threshold, otherwise 0."""
    return (score > THRESHOLD).cast("int")


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for gradient-boosted trees.

    n_estimators: maximum number of trees; early stopping usually keeps fewer.
    subsample, colsample: fractions of rows sampled per tree and of features sampled per split.
    min_child_weight: minimum sum of p(1 - p) in a leaf, where p is the overall fraud rate.
    scale_pos_weight: sample weight of fraud rows; all other rows have weight 1.
    """

    n_estimators: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample: float = 1.0
    min_child_weight: int = 1
    scale_pos_weight: float = 1.0


def _build_feature_vector(scaler: Scaler) -> Column:
    """Build the scaled feature vector, with size metadata so Spark ML needs no job to infer it."""
    vector = array_to_vector(F.array(*scaler.scaled().values()))
    return vector.alias(
        _VECTOR, metadata={"ml_attr": {"num_attrs": len(scaler.features)}}
    )


def _create_placeholder_examples(spark: SparkSession, features: int) -> DataFrame:
    """Create two all-zero examples with opposite labels, since Spark ML rejects empty input."""
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), features))
    df = spark.range(2).select(zero_vector, F.col("id").cast("int"), F.lit(False), "id")
    return df.toDF(_VECTOR, _LABEL, _HELD_OUT, "_place")


def _score_vectors(model: GBTClassificationModel, vectors_df: DataFrame) -> DataFrame:
    score = vector_to_array(F.col(model.getProbabilityCol()))[1]
    passthrough_cols = [
        named(name) for name in vectors_df.columns if name not in (_VECTOR, SCORE)
    ]
    return model.transform(vectors_df).select(*passthrough_cols, score.alias(SCORE))


@dataclass(frozen=True)
class FraudModel:
    """A fitted tree ensemble and the scaler for its input features."""

    scaler: Scaler
    trees: GBTClassificationModel

    @property
    def tree_count(self) -> int:
        return self.trees.getNumTrees

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `score` (fraud probability) and `prediction` to a batch or streaming DataFrame."""
        if missing := [
            name for name in self.scaler.features if name not in rows.columns
        ]:
            raise ValueError(f"the rows lack the features {missing}")
        scored_df = _score_vectors(
            self.trees, rows.select("*", _build_feature_vector(self.scaler))
        )
        return scored_df.withColumn(PREDICTION, predict_label(F.col(SCORE)))

    def importances(self) -> dict[str, float]:
        """Return normalized gain importances in descending order, breaking ties by feature name."""
        importances = zip(
            self.scaler.features, map(float, self.trees.featureImportances.toArray())
        )
        return dict(sorted(importances, key=lambda item: (-item[1], item[0])))


class Trainer:
    """Fit multiple models on data that is scaled and split into training and validation sets once.

    The split uses the first column of `key`, so no transaction appears in both sets. Larger inputs
    are downsampled to `max_rows` by a seeded hash, stratified by label; the scaler is still fitted
    on all rows. Models depend only on the data and the seed, not on row order or the cluster.
    A model trained on empty input scores every row 0.5.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        label: str = LABEL,
        key: Sequence[str] = ROW_KEY,
        seed: int = SEED,
        max_rows: int = MAX_FIT_ROWS,
    ):
        self.seed = seed
        self.scaler = Scaler.fit(rows, features).rounded()
        is_validation = in_hash_share(key[0], VALIDATION_FRACTION, f"validation:{seed}")
        examples_df = stratified_sample(
            rows, max_rows, label, key, f"sample:{seed}"
        ).select(
            _build_feature_vector(self.scaler),
            named(label).cast("int").alias(_LABEL),
            is_validation.eqNullSafe(True).alias(_HELD_OUT),
            F.xxhash64(*map(named, (*key, label, *features))).alias("_place"),
        )
        self.row_count, self._held_out_count, self._fraud_rate = examples_df.agg(
            F.count(F.lit(1)), F.count_if(_HELD_OUT), F.zeroifnull(F.avg(_LABEL))
        ).first()
        if self.row_count == 0:
            examples_df = _create_placeholder_examples(rows.sparkSession, len(features))
        # Spark ML subsamples per partition, so partition and sort by row hash for reproducibility.
        num_partitions = max(math.ceil(self.row_count / _ROWS_PER_TASK), 1)
        partitioned_df = examples_df.repartition(
            num_partitions, "_place"
        ).sortWithinPartitions("_place")
        self._examples = checkpoint_dataframe(partitioned_df)

    def fit(
        self, params: TreeParams = TreeParams(), stop_early: bool = True
    ) -> FraudModel:
        """Fit until validation loss increases, or fit on all rows if `stop_early` is false."""
        boosting_params = self._setting(params)
        classifier = GBTClassifier(
            featuresCol=_VECTOR,
            labelCol=_LABEL,
            weightCol="_weight",
            predictionCol="",
            maxIter=boosting_params.max_trees,
            maxDepth=boosting_params.max_depth,
            stepSize=boosting_params.learning_rate,
            subsamplingRate=boosting_params.subsample,
            featureSubsetStrategy=str(float(boosting_params.colsample)),
            minInstancesPerNode=boosting_params.leaf_rows,
            minInfoGain=MIN_SPLIT_GAIN,
            validationTol=0.0,
            seed=self.seed,
        )
        classifier.setRawPredictionCol("").setProbabilityCol("_probability")
        if stop_early and self._can_validate:
            classifier.setValidationIndicatorCol(_HELD_OUT)
        weight = F.when(F.col(_LABEL) == 1, boosting_params.fraud_weight).otherwise(1.0)
        return FraudModel(
            self.scaler, classifier.fit(self._examples.withColumn("_weight", weight))
        )

    def try_out(self, param_sets: Sequence[TreeParams]) -> tuple[list[int], DataFrame]:
        """Fit one model per parameter set with early stopping, sharing passes over the data.

        Return each model's tree count, and a DataFrame with the label and score of every
        validation row for each `trial`, numbered from 1.
        """
        models = self._booster.grow(
            list(map(self._setting, param_sets)), self._can_validate
        )
        scores_df = self._booster.held_out_scores(models).select(
            (F.col("model") + 1).alias("trial"),
            F.col("fraud").cast("int").alias(LABEL),
            SCORE,
        )
        return list(map(len, models)), scores_df

    def refit(self, params: TreeParams) -> FraudModel:
        """Fit as `try_out` does, but including the validation rows and without early stopping."""
        (trees,) = self._booster.grow([self._setting(params)], stop_early=False)
        model = to_spark_model(self._examples.sparkSession, trees, self._booster.bins)
        model.setFeaturesCol(_VECTOR).setPredictionCol("").setRawPredictionCol("")
        return FraudModel(self.scaler, model.setProbabilityCol("_probability"))

    @property
    def _can_validate(self) -> bool:
        return 0 < self._held_out_count < self.row_count

    @cached_property
    def _booster(self) -> Booster:
        examples_df = self._examples.select(
            vector_to_array(F.col(_VECTOR)).alias("features"),
            (F.col(_LABEL) == 1).alias("fraud"),
            F.col(_HELD_OUT).alias("held_out"),
            F.col("_place").alias("hash"),
        )
        return Booster(examples_df, self.row_count, self.seed)

    def _setting(self, params: TreeParams) -> BoostingParams:
        row_hessian = self._fraud_rate * (1 - self._fraud_rate) or 1
        min_leaf_rows = max(1, math.ceil(params.min_child_weight / row_hessian))
        if self._fraud_rate in (0, 1) or self.row_count < 2 * min_leaf_rows:
            # No split is possible, so one single-leaf tree is sufficient.
            params = TreeParams(n_estimators=1)
        return BoostingParams(
            max_trees=params.n_estimators,
            max_depth=params.max_depth,
            learning_rate=params.learning_rate,
            subsample=params.subsample,
            colsample=params.colsample,
            leaf_rows=min_leaf_rows,
            fraud_weight=float(params.scale_pos_weight),
        )
