"""Redacts personal identifiers (PII) and nearby terms that could be used to re-identify them.

Each identifier is a protected entity c. The disclosure risk of a nearby term t is estimated from
corpus-wide counts as PMI(c; t) / IC(c), the fraction of the entity's information content that the
term conveys. It is 1 for a term that occurs only with the entity, and about 0 for an unrelated one.
A high-risk term is generalised to its prefix, or removed if the prefix is also high-risk. Once a
term appears near an entity, all its mentions in that document are counted and masked together.
The implementation uses only built-in DataFrame functions.

See Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(2016).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.llm.corpus import select_keyed_rows, select_keyed_texts
from lakekit.llm.expressions import bind, matches, record
from lakekit.llm.identifiers import KINDS, MAIN_KINDS, find_identifiers
from lakekit.llm.staging import Store, scratch_tables, broadcast_staged_if_small, stored
from lakekit.session import rebalance_if_needed

TERM = "term"
REMOVED = "[REMOVED]"
MAX_DISCLOSURE = 0.9
CONTEXT_WINDOW = 40

_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
_GENERALISED_PREFIX_LENGTH = 3
# The most general form, which matches any term.
_WILDCARD = "*"
_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_personal_data(
    documents: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    context_size: int = CONTEXT_WINDOW,
) -> DataFrame:
    """Return `doc_id`, the PII `spans` and the sanitised `text` for each row.

    Each span has a `kind`, `start` and `end` offsets in code points, and a `replacement`. The kinds
    are email, ip, card, phone, number (a card or phone with adjacent digits) and term (any mention
    of a high-risk word that appears within `context_size` characters of an identifier).
    Spans are sorted by start, then by kind. Overlapping spans are redacted in full.

    Text without identifiers has no spans and is returned unchanged, and null text stays null. Ids
    may be null or duplicated: each row gets its own spans and contributes to the statistics.
    """
    df = _with_spans(documents, max_disclosure, context_size).withColumn(
        "text", _redact_text()
    )
    spans = F.transform(
        F.coalesce("spans", F.array()), lambda span: span.dropFields("covered")
    )
    return df.select("key.doc_id", spans.alias("spans"), "text")


def sanitize(
    documents: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    context_size: int = CONTEXT_WINDOW,
) -> DataFrame:
    """Redact `text` as in `find_personal_data`, preserving all rows and other columns."""
    df = _with_spans(documents, max_disclosure, context_size)
    return df.select(F.inline(F.array(F.col("row").withField("text", _redact_text()))))


def _with_spans(
    documents: DataFrame, max_disclosure: float, context_size: int
) -> DataFrame:
    texts = select_keyed_texts(rebalance_if_needed(documents))
    with scratch_tables(documents.sparkSession) as store:
        # Read one extra character to detect words truncated at the edge of the context window.
        identifiers = store(find_identifiers(texts, context_size + 1))
        nearby = store(_find_nearby_terms(identifiers, context_size))
        mentions = store(_find_mentions(select_keyed_texts(documents), nearby))
        risks = _compute_disclosure_risk(texts, nearby, mentions, store)
        term_spans = _build_term_spans(
            nearby, mentions, risks.filter(F.col("share") >= max_disclosure)
        )
        replacement = F.concat(F.lit("["), F.upper("kind"), F.lit("]")).alias(
            "replacement"
        )
        identifier_spans = identifiers.select(
            "key", "kind", "start", "end", replacement
        )
        spans = stored(_collect_sorted_spans(identifier_spans.unionByName(term_spans)))
    return select_keyed_rows(documents).join(
        broadcast_staged_if_small(spans), "key", "left"
    )


def _find_nearby_terms(identifiers: DataFrame, context_size: int) -> DataFrame:
    """Return the complete words in each entity's context window, with their offsets."""
    contexts = F.array(
        record(snippet=F.col("before"), origin=F.col("start") - F.length("before")),
        record(snippet=F.col("after"), origin=F.col("end")),
    )

    def add_offsets(tokens: Column) -> Column:
        def locate_token(token: Column, index: Column) -> Column:
            offset = F.length(F.array_join(F.slice(tokens, 1, index), ""))
            return record(word=token, at=F.col("origin") + offset)

        return F.transform(tokens, locate_token)

    tokens = matches(F.col("snippet"), f"[{_TERM_CHARACTERS}]+|[^{_TERM_CHARACTERS}]+")
    start = F.col("at")
    end = F.col("at") + F.length("word")
    return (
        identifiers.select("*", F.inline(contexts))
        .select("*", F.inline(bind(tokens, add_offsets)))
        .filter(F.col("word").rlike(f"^[{_TERM_CHARACTERS}]"))
        .filter(
            (start >= F.col("start") - context_size)
            & (end <= F.col("end") + context_size)
        )
        .select(
            "key", "entity", "copies", "word", start.alias("start"), end.alias("end")
        )
        .distinct()
        .withColumn("term", F.lower("word"))
    )


def _find_mentions(texts: DataFrame, nearby: DataFrame) -> DataFrame:
    """Find every occurrence of a document's `nearby` terms in that document."""
    # Each token includes its trailing separators, so a running sum of lengths gives the offsets.
    word_char = f"[{_TERM_CHARACTERS}]"
    separator = f"[^{_TERM_CHARACTERS}]"
    tokens = matches(F.col("text"), f"{word_char}++{separator}*+|{separator}++")
    window = (
        Window.partitionBy("key")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (F.sum(F.length("piece")).over(window) - F.length("piece")).cast("int")
    word = F.regexp_extract("piece", f"^{word_char}*+", 0)
    columns = ["key", "term", "word", "start", "end"]
    return (
        texts.join(
            broadcast_staged_if_small(nearby.select("key").distinct()),
            "key",
            "left_semi",
        )
        .dropDuplicates(["key"])
        .select("key", F.posexplode(tokens).alias("number", "piece"))
        .select("key", word.alias("word"), start.alias("start"))
        .withColumns(
            {"term": F.lower("word"), "end": F.col("start") + F.length("word")}
        )
        .join(
            broadcast_staged_if_small(nearby.select("key", "term").distinct()),
            ["key", "term"],
            "left_semi",
        )
        .select(columns)
        # `nearby` also covers words attached to an identifier with no separator.
        .union(nearby.select(columns))
        .distinct()
    )


def _generalise_term(column: str) -> Column:
    return F.concat(F.left(column, F.lit(_GENERALISED_PREFIX_LENGTH)), F.lit(_WILDCARD))


def _explode_term_forms() -> Column:
    """Explode `term` into three rows: the term itself, its generalised form and the wildcard."""
    return F.explode(F.array("term", _generalise_term("term"), F.lit(_WILDCARD))).alias(
        "form"
    )


def _compute_disclosure_risk(
    texts: DataFrame, nearby: DataFrame, mentions: DataFrame, store: Store
) -> DataFrame:
    """Compute the disclosure risk (`share`) for each `entity` and `form` of a nearby term.

    An entity's information content is based only on the words in its context window.
    """
    cooccurrence_counts = store(
        nearby.select("key", "entity", "term", "copies")
        .distinct()
        .join(mentions.groupBy("key", "term").count(), ["key", "term"])
        .select("entity", _explode_term_forms(), "copies", "count")
        .groupBy("entity", "form")
        .agg(F.sum(F.col("copies") * F.col("count")).alias("together"))
    )
    corpus_counts = store(
        texts.select(
            F.explode(matches(F.col("text"), f"[{_TERM_CHARACTERS}]++")).alias("word")
        )
        .groupBy(F.lower("word").alias("term"))
        .count()
        .select(_explode_term_forms(), "count")
        .groupBy("form")
        .agg(F.sum("count").alias("anywhere"))
    )
    is_total = F.col("form") == _WILDCARD
    total_terms = corpus_counts.filter(is_total).agg(F.sum("anywhere")).first()[0] or 0
    context_counts = store(
        nearby.groupBy("entity").agg(F.sum("copies").alias("context"))
    )
    information_content = F.log(F.lit(total_terms) / F.col("context"))
    pmi = information_content + F.log(F.col("together") / F.col("anywhere"))
    return (
        cooccurrence_counts.filter(~is_total)
        .join(corpus_counts, "form")
        .join(context_counts, "entity")
        .filter(information_content > 0)
        .select("entity", "form", F.try_divide(pmi, information_content).alias("share"))
    )


def _build_term_spans(
    nearby: DataFrame, mentions: DataFrame, risky_forms: DataFrame
) -> DataFrame:
    """Build a redaction span for every mention of a high-risk term.

    A term is generalised only if that is safe for every entity near any of its mentions.
    """
    is_exact_form = F.col("form") == F.col("term")
    must_remove = F.col("form_reveals") | (
        F.length("word") <= _GENERALISED_PREFIX_LENGTH
    )
    replacement = F.when(must_remove, REMOVED).otherwise(_generalise_term("word"))
    return (
        nearby.withColumn("form", F.explode(F.array("term", _generalise_term("term"))))
        .join(risky_forms, ["entity", "form"])
        .groupBy("key", "term")
        .agg(
            F.bool_or(is_exact_form).alias("reveals"),
            F.bool_or(~is_exact_form).alias("form_reveals"),
        )
        .filter("reveals")
        .join(mentions, ["key", "term"])
        .select(
            "key",
            F.lit(TERM).alias("kind"),
            "start",
            "end",
            replacement.alias("replacement"),
        )
    )


def _collect_sorted_spans(spans: DataFrame) -> DataFrame:
    """Collect sorted `spans` per document, with `covered` as the maximum end of preceding spans."""
    rank = F.array_position(F.lit([*KINDS, TERM]), F.col("kind"))
    window = Window.partitionBy("key").orderBy("start", rank)
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span = F.struct("kind", "start", "end", "replacement", "covered")
    ranked_spans = F.collect_list(record(start=F.col("start"), rank=rank, span=span))
    return (
        spans.withColumn("covered", F.coalesce(max_prev_end, F.lit(0)))
        .filter(F.col("kind").isin(*MAIN_KINDS) | (F.col("end") > F.col("covered")))
        .groupBy("key")
        .agg(F.sort_array(ranked_spans)["span"].alias("spans"))
    )


def _redact_text() -> Column:
    """Replace the `spans` in `row.text`. Fixed-width UTF-32 allows indexing without a scan."""
    text = F.col("row.text").cast("string")

    def replace_spans(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(
                utf32_bytes, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), chunk), "UTF-32")

        def build_segment(span: Column) -> Column:
            segment = F.concat(
                slice_text(span["covered"], span["start"]), span["replacement"]
            )
            return F.when(span["end"] > span["covered"], segment)

        suffix = slice_text(F.array_max("spans.end"), F.length(text))
        return F.concat(F.array_join(F.transform("spans", build_segment), ""), suffix)

    return F.when(F.isnull("spans"), text).otherwise(
        bind(F.encode(text, "UTF-32"), replace_spans)
    )
