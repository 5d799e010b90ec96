"""Test chunked BPE encoding (tree concatenation) against tokenizing the whole text."""

import random

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from lakekit.llm import bpe, queries
from tests.llm.support import digest, documents, make_edge_case_rows, load_sample_rows
from tests.support import assert_rows_equal, create_df

WORD_TOKENIZER = queries.BPE_TOKENIZER
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Fragments whose tokenization depends on chunk boundaries or adjacent text.
EDGE_CASE_FRAGMENTS = [
    *"a ab the ing 's 'll ' !! 12 é e\u0301 \u0316 Σ İ 한 \u1112\u1161\u11ab 😀".split(),
    *(
        "<|endoftext|>",
        "<|",
        " ",
        "\n",
        "\u00a0",
        "a" * 90,
        " " * 150,
        "\u0316" * 80,
        "ha" * 70,
    ),
]


def encode_unchunked(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_chunked_encoding_matches_unchunked_for_any_split(name):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(name))
    codec = bpe.Codec(tokenizer.to_str())
    rng = random.Random(9)
    for _ in range(400):
        text = "".join(
            rng.choices(rng.sample(EDGE_CASE_FRAGMENTS, 5), k=rng.randint(1, 80))
        )
        chunks = regex.findall(rf"(?s).{{1,{rng.randint(5, 300)}}}\p{{M}}*", text)
        encoded = map(
            bpe.EncodedText, chunks, codec.encode([chunk.encode() for chunk in chunks])
        )
        assert codec.concatenate(list(encoded)).ids.tolist() == encode_unchunked(
            tokenizer, text
        ), text


def test_ids_and_decoded_text_match_tokenizer_on_edge_cases(spark):
    path = queries.tokenizer_path(WORD_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    rows = [
        *make_edge_case_rows(),
        (1, "a" + "\u0316" * 900 + "\u0301"),
        (2, "😀a" * 900),
    ]
    encoded_df = bpe.encode(
        documents(spark, rows), path, ["ids", "decoded"], leaf_characters=301
    )
    ids = [(doc_id, encode_unchunked(tokenizer, text)) for doc_id, text in rows]
    expected = [
        (*row, tokenizer.decode(row[1], skip_special_tokens=False)) for row in ids
    ]
    assert_rows_equal(encoded_df, expected)


def test_byte_level_tokenizer_round_trips_text(spark):
    path = queries.tokenizer_path(BYTE_TOKENIZER)
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, make_edge_case_rows()), path), path
    )
    assert_rows_equal(
        decoded_df.drop("ids"),
        [(doc_id, text or "") for doc_id, text in make_edge_case_rows()],
    )


def test_handles_empty_input_and_null_token_ids(spark):
    path = queries.tokenizer_path(WORD_TOKENIZER)
    assert bpe.encode(documents(spark, []), path).count() == 0
    ids_df = create_df(spark, "ids array<int>", [(None,), ([],), ([49407],)])
    assert_rows_equal(
        bpe.decode(ids_df, path), [(None, None), ([], ""), ([49407], "<|endoftext|>")]
    )


def test_token_digests_query_hashes_ids_and_decoded_text(spark, data_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(WORD_TOKENIZER))
    expected = []
    for doc_id, text in load_sample_rows(spark, data_dir):
        ids = encode_unchunked(tokenizer, text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(decoded))
        )
    assert_rows_equal(queries.token_digests(spark, data_dir), expected)
