"""Runs NumPy and Arrow code inside Spark tasks, on batches of a bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakekit.session import apply_missing_settings
from lakekit.workers import ship_package

# A batch and the arrays derived from it should fit in the CPU cache.
BATCH_BYTES = 1024**2

_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * BATCH_BYTES)
}
_SHORT_WORD_BYTES = 32

Columns = dict[str, Sequence | np.ndarray | pa.Array]


def prepare_workers(spark: SparkSession) -> None:
    """Set a default Arrow batch size limit and ship this package to the executors once."""
    apply_missing_settings(spark, _ARROW_BATCH_SETTINGS)
    ship_package(spark)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch. Batches are never empty and rows are never split."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_bounded_slices(batch):
                yield pa.RecordBatch.from_pydict(func(chunk), output_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must bound the group size."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), output_schema)

    return df.groupBy(*group_keys).applyInArrow(process_group, schema)


def iter_bounded_slices[Rows: (pa.RecordBatch, pa.Array)](
    batch: Rows,
) -> Iterator[Rows]:
    """Yield non-empty slices of at most `BATCH_BYTES`. An oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > BATCH_BYTES:
        yield from iter_bounded_slices(batch[: len(batch) // 2])
        yield from iter_bounded_slices(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the texts as UTF-8 bytes, on which `lower` and `split` are ASCII-only."""
    return texts.cast(pa.binary()).to_pylist()


class WordCache:
    """Caches the per-word results of a batch function.

    Long words count as multiple entries towards the capacity. When the cache is full, eviction
    keeps only the short words in the oldest half, since frequent words tend to be seen first.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], Iterable], capacity: int = 300_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[bytes, object] = {}
        self._used = 0

    def __call__(self, words: Sequence[bytes]) -> list:
        """Return the result for each word, computing all cache misses in a single call."""
        if self._used > self._capacity:
            oldest = islice(self._known.items(), self._capacity // 2)
            self._known = {
                word: result for word, result in oldest if len(word) < _SHORT_WORD_BYTES
            }
            self._used = len(self._known)
        if misses := list(set(words).difference(self._known)):
            self._known.update(zip(misses, self._compute(misses), strict=True))
            self._used += max(len(misses), sum(map(len, misses)) // _SHORT_WORD_BYTES)
        return list(map(self._known.__getitem__, words))
