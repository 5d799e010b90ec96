"""Score transactions for fraud as they stream in."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakekit.fraud.features import ROW_KEY
from lakekit.fraud.model import PREDICTION, SCORE, FraudModel
from lakekit.operators.history import current_rows
from lakekit.sources.table import VersionedTable
from lakekit.streaming.batches import DEFAULT_TRIGGER_INTERVAL, append_stream


def score_stream(
    features: DataFrame,
    target: VersionedTable,
    checkpoint: str,
    model: FraudModel,
    keep: Sequence[str] = ROW_KEY,
    trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Score each current row and append its `keep` columns, score and prediction to `target`."""
    scores_df = model.score(current_rows(features)).select(*keep, SCORE, PREDICTION)
    return append_stream(scores_df, target, checkpoint, trigger_interval)
