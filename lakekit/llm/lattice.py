"""Segmentation lattices for words over a subword vocabulary."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from lakekit.llm.words import lengths_to_offsets, concat_ranges

# ID of the end-of-document piece, which is the empty byte string.
END = 0

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


def read_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """Load the pieces of a SentencePiece model and convert their scores to probabilities.

    A space marks the start of a word. Every byte is added as a fallback piece, so any text can be
    segmented. Unigram model scores are log-probabilities. BPE model scores are integer ranks,
    which are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    scores_are_ranks = np.array_equal(scores, np.round(scores))
    weights = (
        1 / np.clip(1 - scores, 1, len(ids)) if scores_are_ranks else np.exp(scores)
    )
    weight_by_piece = defaultdict(float, {b"": np.median(weights)})
    for byte in range(256):
        weight_by_piece[bytes([byte])] += weights.min()
    for piece_id, weight in zip(ids, weights):
        weight_by_piece[
            model.id_to_piece(piece_id).replace(_WORD_START, " ").encode()
        ] += weight
    totals = np.array(list(weight_by_piece.values()))
    return list(weight_by_piece), totals / totals.sum()


class PieceTrie:
    """A trie of pieces with vectorised matching from multiple start positions.

    Node 0 is the root, and transition n in `steps` leads to node n + 1. Transitions are encoded as
    `node * 256 + byte`. `piece_at` holds the ID of the piece ending at each node, or -1 if none.
    """

    def __init__(self, pieces: Sequence[bytes]):
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self.steps = pd.Index(list(transitions), dtype=np.int64)
        self.piece_at = np.full(len(transitions) + 1, -1)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))

    def occurrences(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the start, end and ID of each piece in `data` at `starts`, within `limits`."""
        matches = [np.empty((3, 0), np.int64)]
        ends = starts
        nodes = np.zeros(len(starts), np.int64)
        while len(starts):
            nodes = self.steps.get_indexer(nodes * 256 + data[ends]) + 1
            ends, pieces = ends + 1, self.piece_at[nodes]
            matched = np.flatnonzero((nodes > 0) & (pieces >= 0))
            matches.append(np.stack([starts[matched], ends[matched], pieces[matched]]))
            active = np.flatnonzero((nodes > 0) & (ends < limits))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
            limits = limits[active]
        return np.hstack(matches)


class Lattice:
    """All segmentations of a batch of words, with a node per byte boundary and an arc per piece."""

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]):
        # Each word gets a leading space as its start marker and a padding byte for its final node.
        data = np.frombuffer(b" " + b"  ".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self._firsts = lengths_to_offsets(lengths + 1)[:-1]
        self._lasts = self._firsts + lengths
        self._word_at = np.repeat(np.arange(len(words)), lengths + 1)
        starts = concat_ranges(self._firsts, lengths)
        arcs = trie.occurrences(data, starts, np.repeat(self._lasts, lengths))
        # Arcs starting at the same depth (offset within the word) all have distinct end nodes.
        depths = concat_ranges(0, lengths + 1).astype(
            np.min_scalar_type(lengths.max(initial=0))
        )[arcs[0]]
        self._arcs = arcs.take(np.argsort(depths, kind="stable"), axis=1)
        self._layers = lengths_to_offsets(np.bincount(depths))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's natural log-likelihood, marginalised over all its segmentations."""
        return self._forward(log_probabilities)[self._lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by `word_counts`."""
        forward = self._forward(log_probabilities)
        backward = self._backward(log_probabilities)
        starts, ends, pieces = self._arcs
        word_ids = self._word_at[starts]
        log_joint = forward[starts] + log_probabilities[pieces] + backward[ends]
        arc_counts = (
            np.exp(log_joint - forward[self._lasts[word_ids]]) * word_counts[word_ids]
        )
        return np.bincount(pieces, arc_counts, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        alpha = np.full(len(self._word_at), -np.inf)
        alpha[self._firsts] = 0
        for layer_start, layer_end in pairwise(self._layers):
            starts, ends, pieces = self._arcs[:, layer_start:layer_end]
            alpha[ends] = np.logaddexp(
                alpha[ends], alpha[starts] + log_probabilities[pieces]
            )
        return alpha

    def _backward(self, log_probabilities: np.ndarray) -> np.ndarray:
        beta = np.full(len(self._word_at), -np.inf)
        beta[self._lasts] = 0
        for layer_end, layer_start in pairwise(self._layers[::-1]):
            starts, ends, pieces = self._arcs[:, layer_start:layer_end]
            np.logaddexp.at(beta, starts, beta[ends] + log_probabilities[pieces])
        return beta
