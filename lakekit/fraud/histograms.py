"""Per-task histogram aggregation for a boosting round."""

import math
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np

from lakekit.fraud.trees import Bins, Tree

_FIXED_POINT_SCALE = 2.0**24

# Maximum number of node combinations in a joint histogram shared by shallow trees.
_SHARED_NODES = 256


def quantize(values: np.ndarray) -> np.ndarray:
    """Round values to 24 fractional bits so their sums are exact and order-independent."""
    return np.rint(values * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE


def added(left: Iterable[np.ndarray], right: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Add two sets of partial aggregates element-wise, upcasting counts to avoid overflow."""
    return [
        np.add(a, b, dtype=np.result_type(a, b, np.uint32)) for a, b in zip(left, right)
    ]


class BinnedRows:
    """Rows encoded as bin indices by `Bins.codes`."""

    def __init__(self, codes: np.ndarray, bins: Bins):
        self._count = codes.shape[1]
        self._bin_count = len(bins.upper)
        self._bins = codes + bins.starts[:-1, None].astype(
            np.min_scalar_type(self._bin_count)
        )
        bin_ids = (
            np.arange(size, dtype=np.uint8)[:, None] for size in np.diff(bins.starts)
        )
        bitsets = [
            np.packbits(feature > ids, axis=1) for feature, ids in zip(codes, bin_ids)
        ]
        self._above = np.concatenate(bitsets)

    def nodes(self, tree: Tree) -> np.ndarray:
        """Return each row's leaf index, using bitsets to route eight rows per byte."""
        nodes = np.zeros(self._count, np.min_scalar_type(len(tree.splits)))
        bitsets = np.empty((2**tree.depth, self._above.shape[1]), np.uint8)
        bitsets[0] = 255
        for depth in range(tree.depth):
            left = bitsets[: 2**depth]
            right = bitsets[2**depth : 2 ** (depth + 1)]
            self._above.take(
                tree.level(depth)[_order_nodes_left_first(depth)],
                axis=0,
                out=right,
                mode="wrap",
            )
            right &= left
            nodes += nodes
            nodes += np.unpackbits(np.bitwise_or.reduce(right), count=self._count)
            if depth + 1 < tree.depth:
                left ^= right
        return nodes

    def margins(
        self, trees: Iterable[Tree], base_margin: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return each row's margin (half the fraud log odds): `base_margin` plus tree outputs."""
        margins = np.full(self._count, base_margin)
        for tree in trees:
            margins += tree.values.take(self.nodes(tree), mode="clip")
        return margins

    def histograms(
        self,
        trees: Sequence[Tree],
        sampled: np.ndarray,
        residuals: np.ndarray,
        is_fraud: np.ndarray,
    ) -> list[np.ndarray]:
        """Return residual sums, fraud counts and non-fraud counts per leaf and bin for all trees.

        The input arrays cover the leading rows. Only rows in the `sampled` mask are aggregated.
        """
        # Pack the residual into the high bits and the count into the low bits to sum both at once.
        count_bits = int(np.count_nonzero(sampled)).bit_length()
        scaled_residuals = np.rint(residuals * _FIXED_POINT_SCALE) * sampled
        if count_bits > 1 and np.abs(scaled_residuals).sum() >= 2.0 ** (
            62 - count_bits
        ):
            first_half = sampled.cumsum() <= np.count_nonzero(sampled) // 2
            halves = sampled & first_half, sampled & ~first_half
            return added(
                *(self.histograms(trees, half, residuals, is_fraud) for half in halves)
            )
        packed = scaled_residuals.astype(np.int64) * 2**count_bits + sampled
        cells, fraud_counts = self._cells(
            trees, packed, np.flatnonzero(sampled & is_fraud)
        )
        dtype = np.min_scalar_type(2**count_bits - 1)
        counts = (cells & (2**count_bits - 1)).astype(dtype)
        fraud_counts = fraud_counts.astype(dtype)
        return [
            (cells >> count_bits) / _FIXED_POINT_SCALE,
            fraud_counts,
            counts - fraud_counts,
        ]

    def _cells(
        self, trees: Sequence[Tree], packed: np.ndarray, fraud_idx: np.ndarray
    ) -> Iterable:
        """Sum `packed` and count the rows in `fraud_idx` for each leaf and bin."""
        bins = self._bins[:, : len(packed)]
        fraud_bins = self._bins.take(fraud_idx, axis=1)
        by_tree = {}
        for group in _pack_trees(trees):
            shape = [2**tree.depth for tree in group.values()]
            size = math.prod(shape) * self._bin_count
            offsets = np.zeros(len(packed), np.min_scalar_type(size))
            for tree in group.values():
                offsets *= 2**tree.depth
                offsets += self.nodes(tree)[: len(packed)]
            offsets *= self._bin_count
            sums = np.zeros(size, np.int64)
            for feature_bins in bins:
                np.add.at(sums, (offsets + feature_bins).astype(np.intp), packed)
            joint = sums, np.bincount(
                (offsets[fraud_idx] + fraud_bins).ravel(), minlength=size
            )
            for tree_idx, tree in group.items():
                by_node = [
                    hist.reshape(2**tree.depth, -1, self._bin_count) for hist in joint
                ]
                leaves = tree.leaves()
                by_tree[tree_idx] = [hist.sum(axis=1)[leaves] for hist in by_node]
                joint = [hist.sum(axis=0) for hist in by_node]
        return map(
            np.concatenate, zip(*(by_tree[tree_idx] for tree_idx in range(len(trees))))
        )


@cache
def _order_nodes_left_first(depth: int) -> np.ndarray:
    """Return a level's node indices in bit-reversed order: left children, then right children."""
    if depth == 0:
        return np.zeros(1, np.intp)
    return np.concatenate(
        [
            2 * _order_nodes_left_first(depth - 1),
            2 * _order_nodes_left_first(depth - 1) + 1,
        ]
    )


def _pack_trees(trees: Sequence[Tree]) -> list[dict[int, Tree]]:
    """Pack trees into groups keyed by tree index, using first-fit decreasing on depth."""
    groups = []
    for tree_idx, tree in sorted(enumerate(trees), key=lambda entry: -entry[1].depth):
        for group in groups:
            if (
                2 ** sum(member.depth for member in (*group.values(), tree))
                <= _SHARED_NODES
            ):
                group[tree_idx] = tree
                break
        else:
            groups.append({tree_idx: tree})
    return groups
