"""Gradient boosting for many hyperparameter sets at once, with one Spark job per round.

Rows are not shuffled between rounds. Each task builds histograms of its partition for all models,
and splits are chosen from the aggregated histograms. In a large search, the models with the most
trees run in separate concurrent jobs, so their many rounds are not delayed by the other models.

The loss, step sizes, leaf sizes and early stopping match Spark ML's `GBTClassifier`. That runs one
job per level, tree and model, whereas this module pipelines successive trees: each round starts one
tree, adds a level to those in progress and completes the oldest. A tree's upper splits therefore
use residuals that are a few rounds stale; its final splits and leaf values use all preceding trees.
"""

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame

from lakekit.fraud.histograms import BinnedRows, added, quantize
from lakekit.fraud.trees import NO_SPLIT, Bins, Tree
from lakekit.session import ensure_checkpoint_dir, run_concurrently
from lakekit.workers import freeze_imports, ship_package

# Split gains below this threshold are floating-point noise.
MIN_SPLIT_GAIN = 1e-12

_MAX_BINS = 32
_QUANTILES_PER_PARTITION = 1024
_MIN_TASK_ROWS = 20_000
_BLOCK_ROWS = 60_000

# Margins are cached every few rounds; in between, each task applies the newer trees on the fly.
_CHECKPOINT_INTERVAL = 8
_STORES_PER_CHECKPOINT = 20

# Above this many tasks, merge histograms with treeReduce instead of collecting them to the driver.
_FAN_IN = 16

# Minimum workload (rows times models) at which a round justifies a second concurrent job.
_TWO_JOB_WORK = 500_000
_LONGEST_SHARE = 0.25


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for one model. `subsample` is the fraction of rows sampled per round."""

    max_trees: int
    max_depth: int
    learning_rate: float
    subsample: float
    colsample: float
    leaf_rows: int
    fraud_weight: float


@dataclass(frozen=True)
class _Block:
    """A block of rows from one partition, with cached margins for each model.

    Validation rows come last and have no entries in `hashes`.
    """

    codes: np.ndarray
    fraud: np.ndarray
    hashes: np.ndarray
    margins: Mapping[int, np.ndarray]


@dataclass(frozen=True)
class _RoundRequest:
    """Per-model state sent to the tasks for one boosting round."""

    setting: BoostingParams
    is_first: bool
    unstored: Sequence[Tree]
    growing: Sequence[Tree]
    draw: np.uint64


class Booster:
    """Trains gradient-boosted trees on `df`. Each partition must fit in a task's memory.

    The input columns are `features` (an array of finite doubles), the `fraud` and `held_out` flags,
    and a `hash` used for row subsampling. The trees do not depend on the number of cores.
    """

    def __init__(self, df: DataFrame, row_count: int, seed: int):
        ship_package(df.sparkSession)
        ensure_checkpoint_dir(df.sparkSession)
        self.bins = _compute_quantile_bins(df)
        self._cores = df.sparkSession.sparkContext.defaultParallelism
        self._examples = df
        self._row_count = row_count
        self._seed = seed

    def grow(
        self, param_sets: Sequence[BoostingParams], stop_early: bool
    ) -> list[list[Tree]]:
        """Train one ensemble per hyperparameter set, stopping when its validation loss increases.

        If `stop_early` is False, grow all trees and train on the validation rows too.
        """
        fits = [
            _Fit(params, self.bins, self._seed, stop_early) for params in param_sets
        ]
        sorted_fits = sorted(
            enumerate(fits), key=lambda entry: -param_sets[entry[0]].max_trees
        )
        is_large = self._row_count * len(fits) >= _TWO_JOB_WORK
        cutoff = math.ceil(len(fits) * _LONGEST_SHARE) if is_large else 0
        groups = [
            dict(group)
            for group in (sorted_fits[:cutoff], sorted_fits[cutoff:])
            if group
        ]
        cores_per_group = math.ceil(self._cores / max(len(groups), 1))
        train_group = partial(
            self._run_rounds, self._dealt(cores_per_group), stop_early
        )
        run_concurrently(self._examples.sparkSession, train_group, groups)
        return [fit.trees[: fit.kept] for fit in fits]

    def held_out_scores(self, models: Sequence[Sequence[Tree]]) -> DataFrame:
        """Return `model` (its index), `fraud` and `score` for each model and validation row."""
        bins = self.bins
        broadcast_models = self._examples.sparkSession.sparkContext.broadcast(models)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _coalesce_batches(batches, _BLOCK_ROWS):
                rows = BinnedRows(bins.codes(_values(batch)), bins)
                for model_id, trees in enumerate(broadcast_models.value):
                    scores = (1 + np.tanh(rows.margins(trees))) / 2
                    ids = np.full(len(batch), model_id, np.int32)
                    yield pa.record_batch(
                        {"model": ids, "fraud": batch["fraud"], "score": scores}
                    )

        validation_df = self._dealt(self._cores).filter("held_out")
        return validation_df.mapInArrow(
            score_batches, "model int, fraud boolean, score double"
        )

    def _dealt(self, num_cores: int) -> DataFrame:
        """Repartition the examples evenly, with one partition per core if there are enough rows."""
        num_partitions = min(num_cores, math.ceil(self._row_count / _MIN_TASK_ROWS))
        return self._examples.repartition(max(num_partitions, 1))

    def _run_rounds(
        self, df: DataFrame, stop_early: bool, active: dict[int, "_Fit"]
    ) -> None:
        blocks = self._blocks(df, stop_early).persist(StorageLevel.MEMORY_AND_DISK)
        cached_rdds = [blocks]
        round_num = 0
        tasks = blocks.getNumPartitions()
        try:
            while active:
                round_num += 1
                if round_num % _CHECKPOINT_INTERVAL == 0:
                    trees = blocks.context.broadcast(
                        {i: fit.store() for i, fit in active.items()}
                    )
                    blocks = blocks.map(partial(_update_margins, self.bins, trees))
                    cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
                    if round_num % (_CHECKPOINT_INTERVAL * _STORES_PER_CHECKPOINT) == 0:
                        blocks.checkpoint()
                requests = {model_id: fit.request() for model_id, fit in active.items()}
                totals = _summed(
                    blocks.map(partial(_compute_partition_totals, self.bins, requests)),
                    tasks,
                )
                for model_id, fit in active.items():
                    fit.learn(*totals[model_id])
                active = {
                    model_id: fit for model_id, fit in active.items() if not fit.done
                }
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()

    def _blocks(self, df: DataFrame, stop_early: bool) -> RDD:
        """Build an RDD with one list of blocks per non-empty partition."""
        bins = self.bins

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _coalesce_batches(batches, _BLOCK_ROWS):
                is_fraud = np.array(batch["fraud"])
                is_val = np.array(batch["held_out"]) & stop_early
                odd_hashes = np.array(batch["hash"]).view(np.uint64) | 1
                order = is_val.argsort(stable=True)
                codes = bins.codes(_values(batch)).take(order, axis=1)
                block = _Block(codes, is_fraud[order], odd_hashes[~is_val], {})
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        serialized_df = df.mapInArrow(serialize_blocks, "block binary")
        return (
            serialized_df.rdd.map(lambda row: pickle.loads(row.block))
            .glom()
            .filter(bool)
        )


class _Fit:
    """Training state for one model. The first `kept` completed trees form the final ensemble."""

    def __init__(self, params: BoostingParams, bins: Bins, seed: int, stop_early: bool):
        self.trees: list[Tree] = []
        self.kept, self.done = 0, False
        self._setting = params
        self._bins = bins
        self._stop_early = stop_early
        self._chance = np.random.default_rng(seed % 2**64)
        self._growing = [Tree()]
        self._stored, self._least_loss = 0, math.inf

    def store(self) -> list[Tree]:
        """Return the trees not yet included in the cached margins, and mark them as included."""
        uncached_trees, self._stored = self.trees[self._stored :], len(self.trees)
        return uncached_trees

    def request(self) -> _RoundRequest:
        salt = self._chance.integers(2**64, dtype=np.uint64)
        uncached_trees = self.trees[self._stored :]
        return _RoundRequest(
            self._setting, not self.trees, uncached_trees, self._growing, salt
        )

    def learn(self, loss: float, *histograms: np.ndarray) -> None:
        """Advance a round using completed trees' validation loss and growing trees' histograms."""
        if self.trees and (loss < self._least_loss or not self._stop_early):
            self.kept, self._least_loss = len(self.trees), loss
        self.done = loss > self._least_loss or not self._growing
        if self.done:
            return
        self._growing = list(self._deepened(*self._best_splits(*histograms)))
        if self._growing[-1].depth >= self._setting.max_depth:
            self.trees.append(self._growing.pop())
        # The first tree has no shrinkage and changes the residuals most, so finish it before others.
        if (
            self.trees
            and len(self.trees) + len(self._growing) < self._setting.max_trees
        ):
            self._growing.insert(0, Tree())

    def _best_splits(
        self, *histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each leaf's best split by squared error, its gain and the child mean residuals."""
        params, bins = self._setting, self._bins
        by_feature = np.split(np.array(histograms), bins.starts[1:-1], axis=2)
        left = np.concatenate([hist.cumsum(axis=2) for hist in by_feature], axis=2)
        parent = left[:, :, -1:]

        def compute_stats(
            residuals: np.ndarray, frauds: np.ndarray, others: np.ndarray
        ) -> tuple:
            weight = others + params.fraud_weight * frauds
            mean = residuals / np.maximum(weight, np.finfo(float).tiny)
            return mean, mean * residuals, frauds + others >= params.leaf_rows, weight

        left_mean, left_score, left_valid, _ = compute_stats(*left)
        right_mean, right_score, right_valid, _ = compute_stats(*(parent - left))
        _, parent_score, _, weight = compute_stats(*parent)
        ranks = self._chance.random((len(weight), bins.feature_count)).argsort(axis=1)
        feature_mask = (ranks < math.ceil(params.colsample * bins.feature_count))[
            :, bins.feature
        ]
        gains = left_score + right_score - parent_score
        gains *= (
            feature_mask & left_valid & right_valid & (gains >= MIN_SPLIT_GAIN * weight)
        )
        gain = gains.max(axis=1) * (params.max_depth > 0)
        split = np.where(gain > 0, gains.argmax(axis=1), NO_SPLIT)
        best_indices = np.arange(len(split)), split
        return (
            split,
            gain,
            np.column_stack([left_mean[best_indices], right_mean[best_indices]]),
        )

    def _deepened(
        self, split: np.ndarray, gain: np.ndarray, means: np.ndarray
    ) -> Iterator[Tree]:
        step = self._setting.learning_rate if self.trees else 1.0
        start = 0
        for tree in self._growing:
            leaves, width = tree.leaves(), 2**tree.depth
            idx = slice(start, start + len(leaves))
            start = start + len(leaves)
            splits = np.full(width, NO_SPLIT, np.int32)
            gains = np.zeros(width, np.float32)
            values = np.zeros((width, 2))
            splits[leaves], gains[leaves], values[leaves] = (
                split[idx],
                gain[idx],
                step * means[idx],
            )
            yield Tree(
                np.append(tree.splits, splits),
                np.append(tree.gains, gains),
                values.ravel(),
            )


def _compute_partition_totals(
    bins: Bins, requests: Mapping[int, _RoundRequest], blocks: Sequence[_Block]
) -> dict[int, list]:
    freeze_imports()
    return reduce(_merge_totals, (_totals(bins, requests, block) for block in blocks))


def _totals(
    bins: Bins, requests: Mapping[int, _RoundRequest], block: _Block
) -> dict[int, list]:
    """Return each model's validation loss on the block, then histograms for any growing trees."""
    rows, totals = BinnedRows(block.codes, bins), {}
    train_slice = slice(len(block.hashes))
    val_slice = slice(len(block.hashes), None)
    is_fraud = block.fraud[train_slice]
    signed_labels = 2.0 * block.fraud - 1
    fraud_idx = np.flatnonzero(is_fraud)
    for model_id, request in requests.items():
        signed_logits = (
            rows.margins(request.unstored, block.margins.get(model_id, 0.0))
            * 2
            * signed_labels
        )
        weights = np.where(block.fraud[val_slice], request.setting.fraud_weight, 1)
        totals[model_id] = [
            quantize(weights * np.logaddexp(0, -signed_logits[val_slice])).sum()
        ]
        if request.growing:
            sampled = (
                block.hashes * request.draw
                <= int(request.setting.subsample * 2**64) - 1
            )
            with np.errstate(over="ignore"):
                errors = (
                    1
                    if request.is_first
                    else 4 / (1 + np.exp(signed_logits[train_slice]))
                )
            residuals = signed_labels[train_slice] * errors
            residuals[fraud_idx] *= request.setting.fraud_weight
            totals[model_id] += rows.histograms(
                request.growing, sampled, residuals, is_fraud
            )
    return totals


def _summed(totals: RDD, tasks: int) -> dict[int, list]:
    if tasks > _FAN_IN:
        return totals.treeReduce(_merge_totals, math.ceil(math.log(tasks, _FAN_IN)))
    # Reduce on the driver so tasks can emit results without waiting for the end of their input.
    return reduce(_merge_totals, totals.collect())


def _merge_totals(some: dict[int, list], others: dict[int, list]) -> dict[int, list]:
    return {
        model_id: added(totals, others[model_id]) for model_id, totals in some.items()
    }


def _update_margins(
    bins: Bins, trees: Broadcast, blocks: Sequence[_Block]
) -> list[_Block]:
    """Return blocks with the new trees applied to their margins and finished models dropped."""

    def compute_margins(block: _Block) -> dict[int, np.ndarray]:
        rows = BinnedRows(block.codes, bins)
        return {
            i: rows.margins(new, block.margins.get(i, 0.0))
            for i, new in trees.value.items()
        }

    return [replace(block, margins=compute_margins(block)) for block in blocks]


def _compute_quantile_bins(df: DataFrame) -> Bins:
    """Build bins from per-partition quantiles. Low-cardinality features get one bin per value."""

    def compute_quantiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, math.inf):
            positions = np.linspace(
                0, len(batch) - 1, min(len(batch), _QUANTILES_PER_PARTITION)
            )
            values = np.sort(_values(batch))[:, positions.round().astype(int)]
            yield pa.record_batch({"quantiles": [values.tolist()]})

    def compute_edges(values: np.ndarray) -> np.ndarray:
        distinct, counts = np.unique(values, return_counts=True)
        midpoints = distinct[:-1] / 2 + distinct[1:] / 2
        if len(midpoints) < _MAX_BINS:
            return midpoints
        idx = np.searchsorted(
            counts.cumsum(), np.arange(1, _MAX_BINS) * len(values) / _MAX_BINS
        )
        return np.unique(midpoints.take(idx, mode="clip"))

    rows = df.mapInArrow(compute_quantiles, "quantiles array<array<double>>").collect()
    return Bins(
        [compute_edges(values) for values in np.hstack([row.quantiles for row in rows])]
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: float
) -> Iterator[pa.RecordBatch]:
    """Concatenate Arrow batches into non-empty batches of roughly `size` rows."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _values(batch: pa.RecordBatch) -> np.ndarray:
    """Return the batch's feature matrix with shape (features, rows)."""
    return batch["features"].flatten().to_numpy().reshape(len(batch), -1).T
