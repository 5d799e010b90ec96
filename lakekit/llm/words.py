"""Word tokenization and n-gram hashing for batches of texts, using flat NumPy arrays."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_STEP = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BLOCK_BYTES = 8
_BLOCK_MASKS = np.array([256**size - 1 for size in range(_BLOCK_BYTES + 1)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sliding_extreme(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of `window_size` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = reducer(values[:-step], values[step:])
        covered += step
    return values


class Words:
    """A batch of texts tokenized on ASCII whitespace, with words indexed across the batch.

    `data` holds the texts, each preceded by a newline, at the offsets in `text_starts`. Word i is
    `data[starts[i]:ends[i]]`, and text t has `counts[t]` words starting at index `bounds[t]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = np.frombuffer(
            b"\n".join([b"", *texts, b" " * _BLOCK_BYTES]), np.uint8
        )
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all its bytes in 8-byte blocks."""
        block_counts = (self.ends - self.starts + _BLOCK_BYTES - 1) // _BLOCK_BYTES
        block_offsets = concat_ranges(0, block_counts) * _BLOCK_BYTES
        remaining = np.repeat(self.ends - self.starts, block_counts) - block_offsets
        unaligned_view = np.ndarray(
            len(self.data) - _BLOCK_BYTES, "<u8", self.data, strides=1
        )
        blocks = unaligned_view[np.repeat(self.starts, block_counts) + block_offsets]
        blocks &= _BLOCK_MASKS[np.minimum(remaining, _BLOCK_BYTES)]
        blocks += remaining.view(np.uint64) * np.uint64(_HASH_STEP)
        return np.diff(_prefix_sums(mix64(blocks))[lengths_to_offsets(block_counts)])

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a signed 64-bit rolling hash of each word n-gram, ignoring whitespace."""
        sums = _prefix_sums(self.hashes * _powers(_HASH_STEP, len(self)))
        inv_powers = _powers(pow(_HASH_STEP, -1, 2**64), len(self))
        return mix64((sums[starts + lengths] - sums[starts]) * inv_powers[starts]).view(
            np.int64
        )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
