"""A gap-weighted subsequence kernel between words.

Two words are similar if they share three-character subsequences, which need not be contiguous.
Each skipped character lowers the weight of a subsequence, and subsequences with large gaps are
pruned to keep the cost linear in word length. See Lodhi, Saunders, Shawe-Taylor,
Cristianini and Watkins, "Text Classification using String Kernels" (2002).
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import product

import numpy as np
import pandas as pd

DECAY = 0.6
MAX_GAP = 2
# The normalised kernel is raised to this power to downweight weak similarities.
DEGREE = 3

_CODE_POINT_BITS = 21
_WORD_BATCH_SIZE = 2048
_CACHE_BLOCK_ROWS = 512


class SubsequenceKernel:
    """Computes the kernel between input words and fixed `landmarks`. Words must be non-empty."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)
        batches = list(_iter_subsequence_batches(self.landmarks))
        codes = [np.empty(0, np.int64), *(codes.ravel() for _, codes, _ in batches)]
        self._known = pd.Index(np.unique(np.concatenate(codes)))
        # One row per landmark subsequence, plus a final row of zeros for unknown subsequences.
        self._weights = np.zeros(
            (len(self._known) + 1, len(self.landmarks)), np.float32
        )
        for indices, codes, weights in batches:
            normalized = weights / _compute_norms(codes, weights)[:, None]
            np.add.at(self._weights, (self._rows(codes), indices[:, None]), normalized)

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        """Return the word-by-landmark kernel matrix, with values from 0 to 1 (identical words)."""
        matrix = np.empty((len(words), len(self.landmarks)), np.float32)
        for indices, block in self.blocks(words):
            matrix[indices] = block
        return matrix

    def blocks(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, kernel matrix rows) in blocks of bounded size."""
        for indices, codes, weights in _iter_subsequence_batches(words):
            rows = self._rows(codes)
            chunk_size = max(_CACHE_BLOCK_ROWS // len(weights), 1)
            cosines = np.empty((len(rows), len(self.landmarks)), np.float32)
            for start in range(0, len(rows), chunk_size):
                chunk = slice(start, start + chunk_size)
                np.matmul(
                    weights, self._weights.take(rows[chunk], axis=0), out=cosines[chunk]
                )
            cosines /= _compute_norms(codes, weights)[:, None]
            yield indices, cosines ** (DEGREE - 1) * cosines

    def _rows(self, codes: np.ndarray) -> np.ndarray:
        return self._known.get_indexer(codes.ravel()).reshape(codes.shape)


def _iter_subsequence_batches(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (word indices, subsequence codes, weights) for batches of equal-length words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        positions, weights = _build_index_patterns(length + 2)
        bucket = np.flatnonzero(lengths == length)
        for indices in np.split(
            bucket, range(_WORD_BATCH_SIZE, len(bucket), _WORD_BATCH_SIZE)
        ):
            # Pad with spaces so that subsequences capture word boundaries.
            padded = "".join([f" {words[index]} " for index in indices.tolist()])
            code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(
                np.int64
            )
            first, second, third = (
                code_points.reshape(len(indices), -1)[:, p] for p in positions
            )
            codes = (first << _CODE_POINT_BITS | second) << _CODE_POINT_BITS | third
            yield indices, np.ascontiguousarray(codes), weights


@cache
def _build_index_patterns(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index triple and weight of each subsequence in a string of the given length."""
    steps = range(1, MAX_GAP + 2)
    triples = np.cumsum(list(product(range(length), steps, steps)), axis=1)
    positions = triples[triples[:, 2] < length].T
    return positions, (DECAY ** (positions[2] - positions[0] - 2)).astype(np.float32)


def _compute_norms(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each word's feature vector, summing weights of equal subsequences."""
    order = np.argsort(codes, axis=1)
    sorted_codes = np.take_along_axis(codes, order, axis=1)
    run_starts = np.flatnonzero(np.diff(sorted_codes, axis=1, prepend=-1))
    features = np.add.reduceat(weights[order].ravel(), run_starts)
    return np.sqrt(np.bincount(run_starts // len(weights), features**2)).astype(
        np.float32
    )
