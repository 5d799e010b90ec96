"""Detect benchmark items in documents, even when their numbers, names or units were changed.

Documents and items are normalized to templates, with a typed placeholder for each such slot, and
the template n-grams are joined by hash. N-grams with the same document-to-item offset form an
alignment, which is accepted only if its substitutions are consistent: each item value must map to
a single document value, and distinct names must stay distinct. Items that are too short or have
too few literal tokens fall back to exact matching of the whole item.

Uses only DataFrame functions. The benchmark is broadcast if its measured size is small enough.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.llm.corpus import select_keyed_rows, select_keyed_texts
from lakekit.llm.expressions import bind, matches, record
from lakekit.llm.staging import Store, scratch_tables, broadcast_staged_if_small, stored
from lakekit.session import rebalance_if_needed

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English numbers that are commonly spelled out.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of currency, percentage, length, mass, volume, time, speed and temperature.
_UNITS = """
    $ € £ ¥ dollar dollars cent cents euro euros yen usd eur gbp % percent
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml l liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph ° degree degrees celsius fahrenheit kelvin
""".split()

# A token is up to three capitalised words, any other word, a numeric literal, or a unit symbol.
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_TOKEN_PATTERN = (
    rf"{_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{0,2}}+|[\p{{L}}\p{{M}}]++"
    r"|[0-9]++(?:[.,/][0-9]++)*+|[$€£¥%°]"
)


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for deciding that a document contains a benchmark item.

    An n-gram of `window` tokens is matched only if it has at least `min_literals` non-placeholder
    tokens. `min_consistency` is the minimum fraction of conflict-free slots in an alignment.
    Combined, the alignments must cover `min_tokens` tokens of the item or, for short items, a
    `min_coverage` fraction of it.
    """

    window: int = 8
    min_literals: int = 3
    min_consistency: float = 0.8
    min_tokens: int = 13
    min_coverage: float = 0.8


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Flag each row whose text contains an item from `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `contaminated` and `leaks`, which has one entry per matched item: `item_id`,
    `matched_tokens`, the item's `coverage`, and the number of substituted values (`changed_slots`).
    Matching ignores punctuation, whitespace and conversion to all lowercase or all uppercase.

    Items whose n-grams cannot reach the coverage threshold require an exact match of all tokens.
    Texts and items that are null or have no tokens never match. Items are deduplicated.
    Document and item ids may be null or duplicated; each row is evaluated on its own text.
    """
    leaks = broadcast_staged_if_small(_find_leaks(documents, benchmark, thresholds))
    joined = select_keyed_texts(documents).join(leaks, "key", "left")
    is_contaminated = F.col("leaks").isNotNull().alias("contaminated")
    return joined.select(
        "key.doc_id", is_contaminated, F.coalesce("leaks", F.array()).alias("leaks")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, preserving all columns."""
    contaminated_keys = broadcast_staged_if_small(
        _find_leaks(documents, benchmark, thresholds).select("key")
    )
    return (
        select_keyed_rows(documents)
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def template(text: Column) -> Column:
    """Split text into lowercase tokens, replacing numbers, names and units with placeholders."""
    return F.transform(matches(text, _TOKEN_PATTERN), _normalize_token)


def _normalize_token(token: Column) -> Column:
    def substitute_placeholder(lowercase: Column) -> Column:
        # ":" follows "9" in ASCII, so the range matches tokens that start with a digit.
        return (
            F.when(token.between("0", ":") | lowercase.isin(_NUMBER_WORDS), NUMBER)
            .when(lowercase.isin(_UNITS), UNIT)
            .when(
                (lowercase != token) & token.rlike(f"^{_CAPITALISED_WORD_PATTERN}"),
                NAME,
            )
            .otherwise(lowercase)
        )

    return bind(F.lower(token), substitute_placeholder)


def _is_placeholder(normalized_token: Column) -> Column:
    return normalized_token.isin(NUMBER, NAME, UNIT)


def _hash_ngrams(tokens: Column, ngram_size: int) -> Column:
    """Hash every n-gram of `ngram_size` tokens by repeatedly doubling the hashed span."""

    def combine_hashes(shift: int, hashes: Column) -> Column:
        count = F.greatest(F.size(hashes) - shift, F.lit(0))
        slices = F.slice(hashes, 1, count), F.slice(hashes, shift + 1, count)
        return F.zip_with(*slices, lambda left, right: F.xxhash64(left, right))

    hashes = F.transform(tokens, lambda token: F.xxhash64(token))
    span = 1
    while span < ngram_size:
        shift = min(span, ngram_size - span)
        hashes, span = bind(hashes, partial(combine_hashes, shift)), span + shift
    return hashes


def _explode_ngram_tokens(text: Column, ngrams: Column, ngram_size: int) -> Column:
    """Explode `ngrams` (`position`, `hash`) into rows, adding each n-gram's `tokens`."""

    def add_tokens(tokens: Column, ngram: Column) -> Column:
        ngram_tokens = F.array(
            *(tokens[ngram["position"] + i] for i in range(ngram_size))
        )
        return ngram.withField("tokens", ngram_tokens)

    tokens = matches(text, _TOKEN_PATTERN)
    return F.inline(
        bind(
            tokens,
            lambda bound: F.transform(ngrams, lambda ngram: add_tokens(bound, ngram)),
        )
    )


def _build_case_variants(benchmark: DataFrame) -> DataFrame:
    """Return each item as written and in lowercase, where names are not detected."""
    variants = F.explode(F.array(F.col("text").cast("string"), F.lower("text")))
    return benchmark.select("item_id", variants.alias("text")).distinct()


def _build_item_struct(text: Column) -> Column:
    num_tokens = F.size(matches(text, _TOKEN_PATTERN))
    return record(
        item_id=F.col("item_id"), reading=F.xxhash64(text), size=num_tokens
    ).alias("item")


def _build_item_ngrams(variants: DataFrame, thresholds: MatchThresholds) -> DataFrame:
    """Return the n-grams of each case variant that have enough literal tokens."""
    text = F.col("text")
    ngram_size = thresholds.window
    ngrams = F.transform(
        _hash_ngrams(template(text), ngram_size),
        lambda value, index: record(position=index, hash=value),
    )
    literals = F.filter(
        "tokens", lambda token: ~_is_placeholder(_normalize_token(token))
    )
    return (
        variants.select(
            _build_item_struct(text), _explode_ngram_tokens(text, ngrams, ngram_size)
        )
        .filter(F.size(literals) >= thresholds.min_literals)
        .withColumnsRenamed({"position": "item_position", "tokens": "item_tokens"})
    )


def _find_uncovered_items(
    variants: DataFrame, item_ngrams: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    """Return `item` and lowercase `tokens` where n-gram matching would miss even an exact copy."""
    start = F.col("item_position")
    positions = F.explode(F.sequence(start, start + thresholds.window - 1))
    covered_variants = (
        item_ngrams.select("item", positions.alias("place"))
        .groupBy("item")
        .agg(F.size(F.collect_set("place")).alias("matched_tokens"))
        .filter(_meets_coverage_threshold(thresholds))
        .select("item.reading")
    )
    lowercase = F.lower("text")
    return (
        variants.withColumn("reading", F.xxhash64("text"))
        .join(covered_variants, "reading", "left_anti")
        .select(
            _build_item_struct(lowercase),
            matches(lowercase, _TOKEN_PATTERN).alias("tokens"),
        )
        .filter(F.size("tokens") > 0)
        .distinct()
    )


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    """Return `key` and `leaks` for each contaminated document."""
    texts = select_keyed_texts(documents)
    text = F.col("text")
    ngram_size = thresholds.window
    variants = _build_case_variants(benchmark)
    hashes = _hash_ngrams(template(text), ngram_size)
    with scratch_tables(documents.sparkSession) as store:
        item_ngrams = store(_build_item_ngrams(variants, thresholds))
        candidates = store(
            rebalance_if_needed(texts)
            .select("key", F.posexplode(hashes).alias("position", "hash"))
            .join(
                broadcast_staged_if_small(item_ngrams.select("hash")),
                "hash",
                "left_semi",
            )
            .groupBy("key")
            .agg(F.collect_set(F.struct("position", "hash")).alias("windows"))
        )
        # Re-tokenize only the few documents with a hash match, to recover their slot values.
        matched_ngrams = (
            texts.join(broadcast_staged_if_small(candidates), "key")
            .select("key", _explode_ngram_tokens(text, F.col("windows"), ngram_size))
            .join(broadcast_staged_if_small(item_ngrams), "hash")
        )
        alignments = _build_alignments(matched_ngrams).filter(
            _placeholder_consistency() >= thresholds.min_consistency
        )
        uncovered = store(_find_uncovered_items(variants, item_ngrams, thresholds))
        if not uncovered.isEmpty():
            alignments = alignments.drop("offset").unionByName(
                _find_exact_matches(texts, uncovered, ngram_size, store)
            )
        return stored(_merge_alignments(alignments, thresholds))


def _find_exact_matches(
    texts: DataFrame, items: DataFrame, ngram_size: int, store: Store
) -> DataFrame:
    """Return `key`, `item` and token `pairs` for each item whose full token sequence is in a text.

    Items are looked up by a prefix of at most `ngram_size` tokens, which limits the sizes to hash.
    """
    prefix_size = F.least(F.size("tokens"), F.lit(ngram_size))
    prefix_sizes = sorted(
        row[0] for row in items.select(prefix_size).distinct().collect()
    )
    prefix_hash = F.coalesce(
        *(F.get(_hash_ngrams(F.col("tokens"), n), 0) for n in reversed(prefix_sizes))
    )
    prefixes = items.select(prefix_hash.alias("hash"), "item.size").distinct()
    tokens = matches(F.lower("text"), _TOKEN_PATTERN)
    hashes = bind(
        tokens, lambda bound: F.array(*(_hash_ngrams(bound, n) for n in prefix_sizes))
    )
    candidates = store(
        rebalance_if_needed(texts)
        .select("key", F.explode(hashes).alias("hashes"))
        .select("key", F.posexplode("hashes").alias("position", "hash"))
        .join(broadcast_staged_if_small(prefixes), "hash")
        .groupBy("key")
        .agg(F.collect_set(F.struct("position", "size")).alias("runs"))
    )

    def extract_spans(bound: Column) -> Column:
        return F.transform(
            "runs", lambda span: F.slice(bound, span["position"] + 1, span["size"])
        )

    def build_pair(token: Column, position: Column) -> Column:
        return record(
            place=position, form=_normalize_token(token), given=token, found=token
        )

    return (
        texts.join(broadcast_staged_if_small(candidates), "key")
        .select("key", F.explode(bind(tokens, extract_spans)).alias("tokens"))
        .distinct()
        .join(broadcast_staged_if_small(items), "tokens")
        .select("key", "item", F.transform("tokens", build_pair).alias("pairs"))
    )


def _build_alignments(matched_ngrams: DataFrame) -> DataFrame:
    """Collect the aligned token `pairs` for each document, item and relative offset."""

    def build_pair(token: Column, index: Column) -> Column:
        return record(
            place=F.col("item_position") + index,
            form=_normalize_token(token),
            given=F.lower(token),
            found=F.lower(F.col("tokens")[index]),
        )

    offset = (F.col("position") - F.col("item_position")).alias("offset")
    return (
        matched_ngrams.filter(
            F.transform("tokens", _normalize_token)
            == F.transform("item_tokens", _normalize_token)
        )
        .select(
            "key",
            "item",
            offset,
            F.explode(F.transform("item_tokens", build_pair)).alias("pair"),
        )
        .groupBy("key", "item", "offset")
        .agg(F.collect_set("pair").alias("pairs"))
    )


def _count_distinct(pairs: Column, *fields: str) -> Column:
    values = F.transform(
        pairs, lambda pair: F.concat_ws("|", *(pair[name] for name in fields))
    )
    return F.size(F.array_distinct(values))


def _placeholder_consistency() -> Column:
    """Return the fraction of slots free of one-to-many value or many-to-one name conflicts."""
    slots = F.filter("pairs", lambda pair: _is_placeholder(pair["form"]))
    names = F.filter("pairs", lambda pair: pair["form"] == NAME)
    value_conflicts = _count_distinct(slots, "given", "found") - _count_distinct(
        slots, "given"
    )
    name_conflicts = _count_distinct(names, "given", "found") - _count_distinct(
        names, "found"
    )
    return 1 - (value_conflicts + name_conflicts) / F.greatest(F.size(slots), F.lit(1))


def _meets_coverage_threshold(thresholds: MatchThresholds) -> Column:
    matched_tokens = F.col("matched_tokens")
    coverage = matched_tokens / F.col("item.size")
    return (matched_tokens >= thresholds.min_tokens) | (
        coverage >= thresholds.min_coverage
    )


def _merge_alignments(alignments: DataFrame, thresholds: MatchThresholds) -> DataFrame:
    """Merge alignments split by word insertions or deletions into each document's `leaks`."""
    changed_position = F.when(F.col("given") != F.col("found"), F.col("place"))
    metric_columns = ["matched_tokens", "coverage", "changed_slots"]
    return (
        alignments.select("key", "item", F.inline("pairs"))
        .groupBy("key", "item")
        .agg(
            F.size(F.collect_set("place")).alias("matched_tokens"),
            F.size(F.collect_set(changed_position)).alias("changed_slots"),
        )
        .withColumn("coverage", F.col("matched_tokens") / F.col("item.size"))
        .filter(_meets_coverage_threshold(thresholds))
        .groupBy("key", "item.item_id")
        .agg(
            F.max(F.struct("coverage", "matched_tokens", "changed_slots")).alias("best")
        )
        .select("key", "item_id", "best.*")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("item_id", *metric_columns))).alias(
                "leaks"
            )
        )
    )
