"""Detect email addresses, IP addresses, card numbers and phone numbers, with their offsets."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.llm.expressions import bind, matches, record


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _validate_ip_address(value: Column) -> Column:
    in_range = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return F.when(in_range, value)


def _normalize_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    digits = _extract_digits(value)
    terms = F.transform(matches(F.reverse(digits), "."), compute_luhn_term)
    luhn_sum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.when(F.length(digits).between(14, 19) & (luhn_sum % 10 == 0), digits)


def _normalize_phone_number(value: Column) -> Column:
    return F.when(
        F.length(_extract_digits(value)).between(10, 15), _extract_digits(value)
    )


def _normalize_phone_or_card(value: Column) -> Column:
    return F.when(value.startswith("+"), _normalize_phone_number(value)).otherwise(
        _normalize_card_number(value)
    )


class _IdentifierSpec(NamedTuple):
    """A candidate regex and a normalizer that returns null if the match fails validation."""

    pattern: str
    normal_form: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
_IDENTIFIER_SPECS = {
    "email": _IdentifierSpec(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.lower,
    ),
    "ip": _IdentifierSpec(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _validate_ip_address),
    "card": _IdentifierSpec(r"[0-9](?:[ -]?[0-9])++", _normalize_card_number),
    "phone": _IdentifierSpec(r"\+[0-9][ ().0-9-]+[0-9]", _normalize_phone_number),
    # The patterns above match adjacent numbers as one candidate, which then fails validation.
    # This fallback matches each one separately if it is in a common format.
    "number": _IdentifierSpec(
        r"(?:(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})"
        r"|\+(?:[0-9][ ().-]{0,2}){9,14}[0-9])(?![0-9])",
        _normalize_phone_or_card,
    ),
}
KINDS = tuple(_IDENTIFIER_SPECS)
MAIN_KINDS = KINDS[:-1]


def find_identifiers(texts: DataFrame, context_chars: int) -> DataFrame:
    """Return one row per identifier in `texts` (`key`, `text`). Different kinds may overlap.

    Each row has `kind`, `start` and `end` (code point offsets, end exclusive), the normalized value
    (`entity`), and the number of identical source rows (`copies`). `before` and `after` hold up to
    `context_chars` characters of surrounding text, stopping at the next candidate of the same kind.
    """
    candidate_array = F.concat(
        *(_extract_candidates(kind, context_chars) for kind in KINDS)
    )
    candidates = texts.filter(F.col("text").rlike("[0-9@]")).select(
        "key", F.inline(candidate_array)
    )
    cumulative_window = Window.partitionBy("key", "kind").orderBy("number")
    return (
        candidates.groupBy(candidates.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "end",
            F.sum(F.col("gap") + F.col("length")).over(cumulative_window).cast("int"),
        )
        .filter(F.col("entity").isNotNull())
        .withColumn("start", F.col("end") - F.col("length"))
        .drop("number", "gap", "length")
    )


def _extract_candidates(kind: str, context_chars: int) -> Column:
    """Extract all matches for an identifier kind, each with the length of the preceding gap."""
    pattern, normalize = _IDENTIFIER_SPECS[kind]

    def build_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: record(
                kind=F.lit(kind),
                number=index,
                gap=F.length(gaps[index]),
                length=F.length(value),
                entity=normalize(value),
                before=F.right(gaps[index], F.lit(context_chars)),
                after=F.left(gaps[index + 1], F.lit(context_chars)),
            ),
        )

    def attach_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split("text", pattern))
        return bind(gaps, lambda bound: build_structs(values, bound))

    return bind(matches(F.col("text"), pattern), attach_gaps)
