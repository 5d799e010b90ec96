"""Language-independent numeric features for lines of text."""

import string
from collections.abc import Sequence

import numpy as np

from lakekit.llm.words import Words, lengths_to_offsets

_PUNCTUATION = ".,;:'\"()-?"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PUNCTUATION)))
_SENTENCE_ENDS = list(b".?!\"')")

# The fraction of a line in each character class is a feature. The last two classes are control
# characters and the UTF-8 leading bytes of non-ASCII characters.
_CHAR_CLASSES = (
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode(),
    string.digits.encode(),
    _PUNCTUATION.encode(),
    _SYMBOLS.encode(),
    bytes([*range(0x00, 0x09), *range(0x0E, 0x20), 0x7F]),
    bytes(range(0xC0, 0x100)),
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_CHAR_CLASSES) if byte in members),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_UPPER_CASE = 0

_BASE_FEATURE_COUNT = len(_CHAR_CLASSES) + 9
FEATURE_COUNT = 3 * _BASE_FEATURE_COUNT


class Lines:
    """The non-blank lines of a batch of texts, indexed consecutively across the batch.

    Text t has `counts[t]` lines starting at index `bounds[t]`. `lengths` are in bytes. `numbers`
    are zero-based line numbers within each text, counting blank lines. Each row of `features`
    covers the current, previous and next line; a missing neighbour is zero-filled.
    """

    def __init__(self, texts: Sequence[bytes]):
        words = Words(texts)
        newlines = np.flatnonzero(words.data == ord("\n"))
        word_offsets = np.unique(np.searchsorted(words.starts, newlines))
        starts = words.starts[word_offsets[:-1]]
        ends = words.ends[word_offsets[1:] - 1]
        self.bounds = np.searchsorted(starts, words.text_starts)
        self.counts = np.diff(self.bounds)
        self.lengths = ends - starts
        newlines_before_text = np.searchsorted(newlines, words.text_starts[:-1])
        self.numbers = np.searchsorted(newlines, starts) - np.repeat(
            newlines_before_text, self.counts
        )

        base_features = _compute_base_features(words, word_offsets, starts, ends)
        prev_features = np.roll(base_features, 1, axis=0)
        next_features = np.roll(base_features, -1, axis=0)
        nonempty_offsets = lengths_to_offsets(self.counts[self.counts > 0])
        (
            prev_features[nonempty_offsets[:-1]],
            next_features[nonempty_offsets[1:] - 1],
        ) = (0, 0)
        self.features = np.hstack([base_features, prev_features, next_features])


def _compute_base_features(
    words: Words, word_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    first_words = word_offsets[:-1]
    word_counts = np.diff(word_offsets)
    class_ids = np.frombuffer(
        words.data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    masks = (class_ids == class_id for class_id in range(len(_CHAR_CLASSES)))
    class_counts = [np.add.reduceat(mask, starts, dtype=np.int32) for mask in masks]
    char_counts = np.maximum(sum(class_counts), 1)

    def compute_repeat_ratio(values: np.ndarray) -> np.ndarray:
        is_repeat = values == np.roll(values, 1)
        is_repeat[first_words] = False
        return np.add.reduceat(is_repeat, first_words, dtype=np.int32) / word_counts

    line_indices = np.repeat(np.arange(len(first_words), dtype=np.uint64), word_counts)
    features = [
        *(count / char_counts for count in class_counts),
        np.ones(len(first_words)),
        np.log(word_counts) / 4,
        1 / word_counts,
        np.log(char_counts / word_counts) / 2,
        compute_repeat_ratio(words.hashes),
        compute_repeat_ratio(np.sort(line_indices << 32 | words.hashes >> 32)),
        np.add.reduceat(
            class_ids[words.starts] == _UPPER_CASE, first_words, dtype=np.int32
        )
        / word_counts,
        class_ids[starts] == _UPPER_CASE,
        np.isin(words.data[ends - 1], _SENTENCE_ENDS),
    ]
    return np.stack(features, axis=1)
