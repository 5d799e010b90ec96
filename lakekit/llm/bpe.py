"""Byte-pair encoding and decoding with a pretrained tokenizer, using a tree merge for long texts.

Long texts are split into leaf chunks, ignoring word boundaries, and the chunks are encoded in
separate tasks. The results are then merged pairwise up a binary tree. Tokens near a chunk boundary
may be wrong, so a window around it is re-encoded and doubled until its tokens match both halves.
Texts that fit in a single chunk are encoded map-side, without a shuffle.
"""

from collections.abc import Sequence
from functools import cached_property, lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakekit.llm.corpus import KEY_FIELD, select_keyed_texts
from lakekit.llm.tasks import (
    Columns,
    WordCache,
    map_batches,
    map_groups,
    prepare_workers,
    encode_utf8,
)
from lakekit.llm.words import lengths_to_offsets
from lakekit.session import rebalance_if_needed

LEAF_CHARACTERS = 16_384

# Output columns supported by `encode`. `packed` holds the ids in the format training data loaders
# read: contiguous little-endian uint32 values. `decoded` is the result of `decode` on the ids.
OUTPUT_TYPES = {
    "n_tokens": "bigint",
    "ids": "array<int>",
    "packed": "binary",
    "decoded": "string",
}

# Longer than any special token, so one that is split across chunks fits in the window.
_INITIAL_WINDOW_SIZE = 64
_MIN_MATCHING_TOKENS = 4
# Unicode normalization reorders and composes a run of combining marks as a unit, so never split it.
_COMBINING_MARKS_PATTERN = regex.compile(r"\p{M}*")
_LEAF_SCHEMA = f"{KEY_FIELD}, number int, copies bigint, text string, ids array<int>"


class EncodedText(NamedTuple):
    """A text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


class Codec:
    """Tokenizer wrapper built from a JSON definition in the `tokenizers` library format."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *word_ids = self._packed([b" a \n\tb ", b"a", b"b"])
        # A tokenizer that drops whitespace encodes words independently, so they can be cached.
        self._words = (
            WordCache(self._packed) if text_ids == b"".join(word_ids) else None
        )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text, without chunking or adding special tokens."""
        if self._words is None:
            packed = self._packed(texts)
        else:
            words_per_text = [text.split() for text in texts]
            packed_words = self._words(list(chain.from_iterable(words_per_text)))
            offsets = lengths_to_offsets([len(words) for words in words_per_text])
            packed = [
                b"".join(packed_words[start:end]) for start, end in pairwise(offsets)
            ]
        return [np.frombuffer(ids, np.int32) for ids in packed]

    def concatenate(self, chunks: Sequence[EncodedText]) -> EncodedText:
        """Recursively merge encoded chunks into the encoding of their concatenated text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        left = self.concatenate(chunks[:middle])
        right = self.concatenate(chunks[middle:])
        window_size = _INITIAL_WINDOW_SIZE
        while (ids := self._spliced(left, right, window_size)) is None:
            window_size *= 2
        return EncodedText(left.text + right.text, ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, preserving special tokens and nulls."""
        if self._tokenizer.decoder is not None:
            decode = partial(self._tokenizer.decode, skip_special_tokens=False)
            texts = [
                None if row_ids is None else decode(row_ids)
                for row_ids in ids.to_pylist()
            ]
            return pa.array(texts, pa.string())
        # Without a decoder, tokens are joined with spaces.
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0))
        tokens = self._tokens.take(ids.flatten())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), " "
        )

    def outputs(
        self, ids: Sequence[np.ndarray], output_names: Sequence[str]
    ) -> Columns:
        """Build the requested `OUTPUT_TYPES` columns from each text's token ids."""
        builders = {
            "n_tokens": lambda: [len(row_ids) for row_ids in ids],
            "ids": lambda: _to_list_array(ids),
            "packed": lambda: [row_ids.astype("<u4").tobytes() for row_ids in ids],
            "decoded": lambda: self.decode(_to_list_array(ids)),
        }
        return {name: builders[name]() for name in output_names}

    @cached_property
    def _tokens(self) -> pa.Array:
        token_ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        return pa.array(map(self._tokenizer.id_to_token, token_ids), pa.string())

    def _packed(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, np.int32).tobytes() for encoding in encodings]

    def _spliced(
        self, left: EncodedText, right: EncodedText, window_size: int
    ) -> np.ndarray | None:
        """Return the merged ids with the boundary re-encoded, or None if the window is too small."""
        tail = left.text[
            _find_split_position(left.text, len(left.text) - window_size) :
        ]
        head = right.text[: _find_split_position(right.text, window_size)]
        tail_ids, head_ids, window_ids = self.encode(
            [text.encode() for text in (tail, head, tail + head)]
        )
        # Count the tokens at each end of the window that the merge leaves unchanged or invalidates.
        prefix_len = _common_prefix_length(tail_ids, window_ids)
        suffix_len = _common_prefix_length(
            head_ids[::-1], window_ids[prefix_len:][::-1]
        )
        stale_left = len(tail_ids) - prefix_len
        stale_right = len(head_ids) - suffix_len
        matched_left = (
            _common_prefix_length(left.ids[::-1], tail_ids[::-1]) - stale_left
        )
        matched_right = _common_prefix_length(right.ids, head_ids) - stale_right
        if matched_left < _MIN_MATCHING_TOKENS and len(tail) < len(left.text):
            return None
        if matched_right < _MIN_MATCHING_TOKENS and len(head) < len(right.text):
            return None
        valid_left = left.ids[: len(left.ids) - stale_left]
        valid_right = right.ids[stale_right:]
        return np.concatenate(
            [
                valid_left,
                window_ids[prefix_len : len(window_ids) - suffix_len],
                valid_right,
            ]
        )


def encode(
    documents: DataFrame,
    tokenizer_path: str,
    outputs: Sequence[str] = ("ids",),
    leaf_characters: int = LEAF_CHARACTERS,
) -> DataFrame:
    """Tokenize each document, returning `doc_id` and the `outputs` (token ids by default).

    The ids match those from tokenizing the whole text at once, without added special tokens,
    truncation or padding. The tokenizer file is read on the driver and broadcast.
    Null or empty texts produce no tokens. Document ids may be null or duplicated.

    All outputs are computed by the encoding worker; a later `decode` would need another worker.
    """
    definition = _broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    texts = select_keyed_texts(rebalance_if_needed(documents))
    is_long = F.length("text") > leaf_characters

    def encode_batch(output_names: Sequence[str], batch: pa.RecordBatch) -> Columns:
        codec = _get_codec(definition.value)
        input_columns = dict(zip(batch.column_names, batch.columns))
        return input_columns | codec.outputs(
            codec.encode(encode_utf8(batch["text"])), output_names
        )

    def merge_chunks(chunks: pa.Table) -> Columns:
        codec, chunks = _get_codec(definition.value), chunks.sort_by("number")
        ids = (chunk_ids.values.to_numpy() for chunk_ids in chunks["ids"])
        merged = codec.concatenate(
            list(map(EncodedText, chunks["text"].to_pylist(), ids))
        )
        input_columns = {"key": chunks["key"][:1], "copies": chunks["copies"][:1]}
        return input_columns | codec.outputs([merged.ids], outputs)

    chunk_array = F.regexp_extract_all(
        "text", F.lit(rf"(?s).{{1,{leaf_characters}}}+\p{{M}}*+"), 0
    )
    # The shuffle that counts duplicate rows also distributes each text's chunks across tasks.
    chunks = (
        texts.filter(is_long)
        .select("key", F.posexplode(chunk_array).alias("number", "text"))
        .groupBy("key", "number", "text")
        .agg(F.count("*").alias("copies"))
    )
    schema = ", ".join(
        [KEY_FIELD, *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)]
    )
    encoded_chunks = map_batches(chunks, partial(encode_batch, ["ids"]), _LEAF_SCHEMA)
    merged_texts = map_groups(
        encoded_chunks, ["key"], merge_chunks, f"{schema}, copies bigint"
    )
    encoded_long = merged_texts.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    encoded_short = map_batches(
        texts.filter(~is_long), partial(encode_batch, outputs), schema
    )
    return encoded_short.select("key.doc_id", *outputs).union(
        encoded_long.select("key.doc_id", *outputs)
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a `decoded` column with the text for `ids`, including special tokens.

    Null decodes to null and an empty array to an empty string. Whether the round trip is lossless
    depends on the tokenizer: case or whitespace dropped during encoding cannot be restored.
    """
    prepare_workers(encoded.sparkSession)
    definition = _broadcast_tokenizer(encoded.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _get_codec(definition.value).decode(ids)

    return encoded.withColumn("decoded", decode_ids("ids"))


def _broadcast_tokenizer(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    return spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    """Return the worker's cached codec, so its word cache is reused across tasks."""
    return Codec(definition)


def _to_list_array(ids: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row_ids) for row_ids in ids]), np.concatenate(ids)
    )


def _find_split_position(text: str, position: int) -> int:
    """Return the first split point from `position`, skipping combining marks; 0 if `position` <= 0."""
    return (
        _COMBINING_MARKS_PATTERN.match(text, min(position, len(text))).end()
        if position > 0
        else 0
    )


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    return int(np.argmax(np.append(a[:length] != b[:length], True)))
