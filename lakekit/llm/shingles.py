"""Builds word shingle sets as sorted hash arrays and computes their intersection sizes."""

import numpy as np
import pyarrow as pa

from lakekit.llm.tasks import encode_utf8
from lakekit.llm.words import Words, lengths_to_offsets, concat_ranges

_MATRIX_CELLS = 2_000_000


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = Words([text.lower() for text in encode_utf8(texts)])
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    lengths = np.repeat(np.minimum(words.counts, shingle_size), counts)
    shingles = words.run_hashes(concat_ranges(words.bounds[:-1], counts), lengths)
    sorted_hashes = map(np.sort, np.split(shingles, lengths_to_offsets(counts)[1:-1]))
    return [np.concatenate([h[:1], h[1:][h[1:] != h[:-1]]]) for h in sorted_hashes]


def intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using binary matrix products."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_run_start = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    n_shared = np.count_nonzero(is_run_start & is_shared)
    block_size = max(_MATRIX_CELLS // len(sizes), 1)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, n_shared, block_size):
        block = slice(*np.searchsorted(columns, [start, start + block_size]))
        matrix = np.zeros((len(sizes), min(block_size, n_shared - start)), np.float32)
        matrix[set_ids[block], columns[block] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int32)
    return intersections
