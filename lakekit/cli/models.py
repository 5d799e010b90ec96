"""Commands for the fraud model."""

from argparse import Namespace

from lakekit.cli.command import (
    MODEL_VERSION_ARG,
    SILVER_TABLE_ARGS,
    argument,
    command,
    print_record,
)
from lakekit.fraud.features import LABEL
from lakekit.fraud.job import train
from lakekit.fraud.model import MAX_FIT_ROWS
from lakekit.fraud.search import DEFAULT_TRIALS
from lakekit.fraud.tracking import ModelStore
from lakekit.gold.features import get_latest_labels, transaction_features
from lakekit.gold.job import publish
from lakekit.operators.history import current_rows
from lakekit.sources.warehouse import Warehouse


@command(
    "features",
    argument("target"),
    *SILVER_TABLE_ARGS,
    argument(
        "--labels", help="a table of versions that has a label for some transactions"
    ),
    argument("--label", default=LABEL),
)
def _features(warehouse: Warehouse, options: Namespace) -> None:
    """Build a table of transaction-level risk features."""
    transactions_df = current_rows(warehouse.read(options.transactions))
    labels_df = options.labels and get_latest_labels(
        warehouse.read(options.labels), options.label
    )
    feature_df = transaction_features(
        transactions_df, warehouse.read(options.customers), labels_df
    )
    publish(feature_df, warehouse.table(options.target))


@command(
    "train",
    argument("table"),
    argument("--label", default=LABEL),
    argument(
        "--features", nargs="+", help="default: the numeric columns that are no ids"
    ),
    argument("--trials", type=int, default=DEFAULT_TRIALS),
    argument(
        "--max-rows",
        type=int,
        default=MAX_FIT_ROWS,
        help="the most labelled rows to fit",
    ),
)
def _train(warehouse: Warehouse, options: Namespace) -> None:
    """Tune hyperparameters, then fit, evaluate, log and save the fraud model."""
    feature_df = warehouse.read(options.table)
    result = train(
        feature_df,
        warehouse,
        data_source=options.table,
        label=options.label,
        trials=options.trials,
        features=options.features,
        max_rows=options.max_rows,
    )
    print_record(
        {
            "run_id": result.run_id,
            "model_version": result.model_version,
            **result.metrics,
        }
    )


@command("score", argument("table"), argument("target"), MODEL_VERSION_ARG)
def _score(warehouse: Warehouse, options: Namespace) -> None:
    """Score the current rows of a feature table with a saved model."""
    model = ModelStore(warehouse).load(options.model_version)
    feature_df = current_rows(warehouse.read(options.table))
    publish(model.score(feature_df), warehouse.table(options.target))


COMMANDS = (_features, _train, _score)
