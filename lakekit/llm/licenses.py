"""Detect license text in documents by diagonal voting, using only DataFrame functions.

Document n-grams are joined to template n-grams on their hash. Each match votes for a diagonal: its
document position minus its template position. An exact copy puts all its votes on one diagonal, and
each inserted or deleted word shifts later votes to an adjacent one. Nearby diagonals are merged
into a span, which is verified by aligning its words with the template in order.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.llm.corpus import select_keyed_texts
from lakekit.llm.expressions import matches, record
from lakekit.llm.license_templates import TEMPLATES, LicenseTemplate
from lakekit.session import rebalance_if_needed
from lakekit.sources.datasets import create_summary_df

# Digits, ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TEMPLATE_NGRAM_SCHEMA = """expected string, place int,
    template struct<number: int, label: string, size: int, width: int, min_score: double>"""


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the `spans` matching a license template for each row.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each span has
    `start` and `end` word offsets (zero-based, end exclusive), the `template` index, the `label`
    and a `score`: the number of aligned words divided by the length of the template or the span,
    whichever is longer. Spans are sorted by start, and spans of different templates may overlap.

    A null or empty text has no words or spans. IDs may be null or duplicated; each row gets the
    spans of its own text. The templates are broadcast, and document text is never shuffled.
    """
    texts = select_keyed_texts(rebalance_if_needed(documents))
    ngrams = _build_template_ngrams(templates, ngram_size)
    votes = _extract_document_ngrams(
        texts, sorted({ngram["template"]["width"] for ngram in ngrams})
    ).join(
        F.broadcast(
            create_summary_df(documents.sparkSession, ngrams, _TEMPLATE_NGRAM_SCHEMA)
        ),
        F.col("hash") == F.xxhash64(F.split("expected", " ")),
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "end", "template", "label", "score"))
    )
    spans = (
        _verify_bands(_merge_diagonals_into_bands(_group_votes_by_diagonal(votes)))
        .groupBy("key")
        .agg(sorted_spans.alias("spans"))
    )
    n_words = (
        F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("bigint").alias("n_words")
    )
    return (
        texts.select("key", n_words)
        .join(spans, "key", "left")
        .select("key.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"))
    )


def _build_template_ngrams(
    templates: Sequence[LicenseTemplate], ngram_size: int
) -> list[dict]:
    """Return the template n-grams. A template under `ngram_size` words becomes a single n-gram."""
    ngrams = []
    for index, (label, text, min_score) in enumerate(templates):
        words = re.findall(_WORD_PATTERN, text.encode().lower().decode())
        width = min(ngram_size, len(words))
        if width < 1:
            raise ValueError(f"the template for {label} has no k-gram")
        metadata = dict(
            number=index, label=label, size=len(words), width=width, min_score=min_score
        )
        ngrams += [
            {
                "expected": " ".join(words[i : i + width]),
                "place": i,
                "template": metadata,
            }
            for i in range(len(words) - width + 1)
        ]
    if not ngrams:
        raise ValueError("there are no templates to scan for")
    return ngrams


def _extract_document_ngrams(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the `position`, `hash` and text (`found`) of every n-gram of each width."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    shifted = [
        F.slice("words", offset + 1, F.size("words")) for offset in range(max(widths))
    ]
    words = [F.col("run")[str(offset)] for offset in range(max(widths))]
    ngram_words = [
        F.when(F.col("width") > offset, word) for offset, word in enumerate(words)
    ]
    return (
        texts.select("key", matches(lowercased, _WORD_PATTERN).alias("words"))
        .select("key", F.posexplode(F.arrays_zip(*shifted)).alias("position", "run"))
        .withColumn("width", F.explode(F.lit(list(widths))))
        .withColumns(
            {"hash": F.xxhash64(*ngram_words), "found": F.concat_ws(" ", *ngram_words)}
        )
    )


def _group_votes_by_diagonal(votes: DataFrame) -> DataFrame:
    """Collect the matched template positions (`places`) per diagonal, excluding hash collisions.

    Diagonals with a single vote are dropped as noise, unless the template has only one n-gram.
    """
    verified_position = F.when(F.col("found") == F.col("expected"), F.col("place"))
    max_votes = F.col("template.size") - F.col("template.width") + 1
    return (
        votes.groupBy(
            "key", "template", (F.col("position") - F.col("place")).alias("diagonal")
        )
        .agg(F.collect_set(verified_position).alias("places"))
        .filter(F.size("places") >= F.least(max_votes, F.lit(2)))
    )


def _merge_diagonals_into_bands(diagonals: DataFrame) -> DataFrame:
    """Merge the `votes` of diagonals whose gap is at most the allowed number of missing words."""
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    max_gap = F.col("template.size") * (1 - F.col("template.min_score"))
    starts_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > max_gap
    votes = F.transform(
        "places", lambda pos: record(position=F.col("diagonal") + pos, place=pos)
    )
    return (
        diagonals.withColumn("apart", starts_new_band)
        .withColumn("band", F.count_if("apart").over(window))
        .groupBy("key", "template", "band")
        .agg(F.sort_array(F.flatten(F.collect_list(votes))).alias("votes"))
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Keep the bands whose in-order word alignment with the template reaches `min_score`."""
    width = F.col("template.width")

    def extend_chain(chain: Column, vote: Column) -> Column:
        doc_end = vote["position"] + width
        template_end = vote["place"] + width
        new_words = F.least(
            width, doc_end - chain["end"], template_end - chain["place"]
        )
        extended_chain = record(
            end=doc_end, place=template_end, words=chain["words"] + new_words
        )
        return F.when(new_words > 0, extended_chain).otherwise(chain)

    empty_chain = record(end=F.lit(0), place=F.lit(0), words=F.lit(0))
    length = F.greatest("template.size", F.col("chain.end") - F.col("start"))
    template_index = F.col("template.number").alias("template")
    return (
        bands.withColumn("start", F.get("votes", 0)["position"])
        .withColumn("chain", F.aggregate("votes", empty_chain, extend_chain))
        .withColumn("score", F.col("chain.words") / length)
        .filter(F.col("score") >= F.col("template.min_score"))
        .select("key", "start", "chain.end", template_index, "template.label", "score")
    )
