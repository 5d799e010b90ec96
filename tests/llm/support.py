"""Synthetic text and helpers for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.sources.datasets import read_dataset
from tests.support import create_df

# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "score",
    "label",
    "spans",
    "ids",
    "node",
    "word",
    "count",
    "a.b",
)

_SYLLABLES = (
    "ba be bi bo ka ke ki ko la le li lo na ne ni no ra re ri ro va ve vi vo".split()
)


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate `num_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_passage(seed: object, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def replace_random_words(
    words: Sequence[str], seed: object, num_replacements: int
) -> str:
    """Join `words` into a string, replacing `num_replacements` of them at random."""
    positions = random.Random(str(seed)).sample(range(len(words)), num_replacements)
    return " ".join(
        f"x{seed}y{i}" if i in positions else word for i, word in enumerate(words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, duplicate rows and IDs, unusual characters and very long texts."""
    duplicate_text = generate_passage("again", 70)
    long_text = generate_passage("long", 30_000)
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (None, None),
        (None, duplicate_text),
        (1001, duplicate_text),
        (1001, duplicate_text),
        (1001, generate_passage("same id", 60)),
        (1002, duplicate_text.upper()),
        (
            1003,
            "Ünï\u00a0cödé \u212aelvin İstanbul ΣΑΣ 你好 😀 e\u0301 \x00 \x1c \ufeff end",
        ),
        (1004, long_text),
        (2**63 - 1, f"start {long_text[:5000]} {duplicate_text}"),
        (1005, "z" * 60_000),
        (1006, "7" * 60_000),
        (1007, "la " * 3000),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that must not affect the operators."""
    df = create_df(spark, "doc_id bigint, text string", rows)
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def load_sample_rows(spark: SparkSession, data_dir: str) -> list[tuple]:
    """Load the sample documents as (doc_id, text) tuples."""
    df = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    return list(map(tuple, df.collect()))


def get_holdout_predictions(
    spark: SparkSession, data_dir: str, scores_df: DataFrame, label_col: str
) -> list:
    """Return the label, score and prediction of each labelled document in the holdout set."""
    holdout_df = scores_df.filter("held_out").join(
        read_dataset(spark, data_dir, "labels"), "doc_id"
    )
    return holdout_df.select(label_col, "score", "predicted").collect()


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()
