"""Tests for the pipeline from raw documents to token ids. The email address and junk text are synthetic."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lakekit.llm import queries
from lakekit.llm.staging import stored
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_passage,
    generate_words,
    load_sample_rows,
)
from tests.support import assert_rows_equal, create_df


def generate_article(seed):
    return "\n".join(
        generate_passage((seed, line), 25).capitalize() + "." for line in range(4)
    )


@pytest.fixture
def folder(spark, tmp_path):
    """Create a data directory with a benchmark item and labels marking even ids below 60 as high quality."""
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(60)] + [(None, 1), (0, None)]
    create_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = create_df(
        spark,
        "item_id bigint, text string",
        [(1, generate_passage("item", 20)), (2, None)],
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    labelled_rows = [
        (n, " | ".join(generate_words(n, 50)) if n % 2 else generate_article(n))
        for n in range(60)
    ]
    dirty_rows = [
        (60, generate_article(0)),
        (61, generate_article(2).replace(".", " too.", 1)),
        (62, f"{generate_article(62)}\nAsk {generate_passage('item', 20)}."),
        (63, f"{generate_article(63)} Write to jo@example.org soon."),
        labelled_rows[4],
    ]
    docs_df = documents(spark, labelled_rows + dirty_rows).withColumn(
        "n_chars", F.lit(0).cast("bigint")
    )
    clean_ids = list(range(0, 60, 2))
    extra_ids_by_stage = [[4, 60, 61, 62, 63], [62, 63], [63], [63]]
    for (_, stage), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        input_df = docs_df
        docs_df = stored(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(
            docs_df.select("doc_id"), [(doc_id,) for doc_id in clean_ids + extra_ids]
        )

    texts = dict(
        docs_df.filter("n_chars = length(text)").select("doc_id", "text").collect()
    )
    assert "[EMAIL]" in texts[63] and "@" not in texts[63]
    assert all(texts[doc_id] == generate_article(doc_id) for doc_id in clean_ids)
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BPE_TOKENIZER))
    encoded_df = corpus_pipeline.tokenize(spark, docs_df, folder).select(
        "doc_id", "ids"
    )
    assert_rows_equal(
        encoded_df,
        [(doc_id, tokenizer.encode(text).ids) for doc_id, text in texts.items()],
    )


@pytest.mark.parametrize(
    "name, dropped",
    [("quality", 4), ("near_dedup", 3), ("decontamination", 0), ("pii", 0), ("bpe", 0)],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, dropped):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        len(stage(spark, documents(spark, make_edge_case_rows()), folder).collect())
        == 15 - dropped
    )
    assert stage(spark, documents(spark, []), folder).collect() == []


def test_full_pipeline_encodes_most_documents_without_duplicates(spark, data_dir):
    encoded_rows = corpus_pipeline.run(spark, data_dir).collect()
    ids = [row.doc_id for row in encoded_rows]
    input_texts = dict(load_sample_rows(spark, data_dir))
    assert (
        len(input_texts) * 0.6
        < len({input_texts[doc_id] for doc_id in ids})
        == len(ids)
        < len(input_texts)
    )
    assert all(0 < row.n_tokens == len(row.ids) for row in encoded_rows)
