"""Training run tracking and a registry of models by name and version."""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import GBTClassificationModel

from lakekit.fraud.features import Scaler
from lakekit.fraud.model import FraudModel
from lakekit.fraud.search import Trial
from lakekit.functions.times import utc_now
from lakekit.sources.datasets import create_summary_df
from lakekit.sources.warehouse import Warehouse

MODEL_NAME = "fraud_trees"
RUNS_TABLE = "training_runs"
RUNS_SCHEMA = """
    run_id string, trial_no int, logged_at timestamp_ntz, params map<string,double>,
    metrics map<string,double>, importances map<string,double>, tags map<string,string>
"""
_MODEL_SCHEMA = """
    scaler struct<means: map<string,double>, deviations: map<string,double>>, trees string,
    run_id string
"""


@dataclass(frozen=True)
class Run:
    """The parameters and results of a training run."""

    params: Mapping[str, float]
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    importances: Mapping[str, float] = field(default_factory=dict)
    tags: Mapping[str, str] = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: f"run-{uuid.uuid4().hex[:16]}")


def log_run(warehouse: Warehouse, run: Run, trials: Iterable[Trial] = ()) -> None:
    """Append one row for the run (with a null `trial_no`) and one per trial to the runs table."""
    common = {"run_id": run.run_id, "logged_at": utc_now()}
    rows = [{**vars(run), **common}]
    for trial in trials:
        metrics = {**trial.metrics, "tree_count": trial.tree_count}
        rows.append(
            {
                **common,
                "trial_no": trial.number,
                "params": asdict(trial.params),
                "metrics": metrics,
            }
        )
    warehouse.table(RUNS_TABLE).append(
        create_summary_df(warehouse.spark, rows, RUNS_SCHEMA)
    )


class ModelStore:
    """Versioned warehouse storage for a named model or scaler. Versions start at 1."""

    def __init__(self, warehouse: Warehouse, name: str = MODEL_NAME):
        self.name = name
        self._folder = warehouse.folder(f"models.{name}")
        self._versions = warehouse.records(f"models.{name}", _MODEL_SCHEMA)

    def save(self, model: FraudModel, run_id: str | None = None) -> int:
        """Save the model with its scaler and feature names, and return the new version."""
        trees_dir = f"trees-{uuid.uuid4().hex[:16]}"
        model.trees.save(f"{self._folder}/{trees_dir}")
        return self._add(
            {"scaler": asdict(model.scaler), "trees": trees_dir, "run_id": run_id}
        )

    def save_scaler(self, scaler: Scaler) -> int:
        """Save a standalone scaler and return the new version."""
        return self._add({"scaler": asdict(scaler)})

    def load(self, version: int | None = None) -> FraudModel:
        """Load a saved model, defaulting to the latest version."""
        record = self._record(version)
        trees = GBTClassificationModel.load(f"{self._folder}/{record['trees']}")
        return FraudModel(Scaler(**record["scaler"]), trees)

    def load_scaler(self, version: int | None = None) -> Scaler:
        """Load a saved scaler, defaulting to the latest version."""
        return Scaler(**self._record(version)["scaler"])

    def _add(self, record: dict) -> int:
        index = len(self._versions)
        self._versions.append(record, index)
        return index + 1

    def _record(self, version: int | None) -> dict:
        count = len(self._versions)
        version = count if version is None else version
        if not 1 <= version <= count:
            raise LookupError(
                f"{self.name} has {count} saved versions, and no version {version}"
            )
        return self._versions.read(version - 1)
