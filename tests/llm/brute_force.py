"""Brute-force reference implementations of the corpus operators, over (doc_id, text) rows."""

import math
import re
import string
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

Rows = Sequence[tuple[int | None, str | None]]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Checked first: without its marker a pattern cannot match, but takes minutes to fail on long words.
_PII_MARKERS = {"email": "@", "ip": "."}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def ngrams(tokens: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def deduplicate_substrings(rows: Rows, window_size: int) -> list[list[str]]:
    """Return each row's words, except those in an n-gram that also occurs under a smaller ID."""
    min_doc_ids: dict[tuple, float] = {}
    for doc_id, text in rows:
        for ngram in (
            ngrams(split_words(text), window_size) if doc_id is not None else ()
        ):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, math.inf))
    result = []
    for doc_id, text in rows:
        doc_ngrams = (
            ngrams(split_words(text), window_size) if doc_id is not None else []
        )
        duplicate_starts = [
            i for i, ngram in enumerate(doc_ngrams) if min_doc_ids[ngram] < doc_id
        ]
        covered = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        result.append(
            [word for i, word in enumerate(split_words(text)) if i not in covered]
        )
    return result


def find_duplicate_clusters(rows: Rows, shingle_size: int) -> list[tuple]:
    """Return (ID, shingle count, cluster's min ID, is kept) using all-pairs Jaccard similarity."""
    tokenized = [split_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        set(ngrams(words, min(shingle_size, len(words)))) if words else set()
        for words in tokenized
    ]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    result = []
    for (doc_id, _), shingles, members in zip(rows, shingle_sets, clusters):
        min_doc_id = min({rows[member][0] for member in members} - {None}, default=None)
        result.append((doc_id, len(shingles), min_doc_id, doc_id == min_doc_id))
    return result


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (type, start, end) for each PII match, ordered by start and then by pattern order."""
    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in _PII_PATTERNS.items()
        if _PII_MARKERS.get(pii_type, "") in (text or "")
        for match in re.finditer(pattern, text or "")
        if _is_valid_pii(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def is_pii_free(text: str | None) -> bool:
    """Return whether the text has no PII, including common card or phone formats amid digits."""
    regex = r"(?<!\d)(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)|\+(?:\d[ ().-]{0,2}){9,14}\d(?!\d)"
    numbers = re.findall(regex, text or "", re.ASCII)
    valid = [
        _is_valid_pii("phone" if number[0] == "+" else "card", number)
        for number in numbers
    ]
    return not find_pii_spans(text) and not any(valid)


def _is_valid_pii(pii_type: str, value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn % 10 == 0
    return pii_type == "email" or 10 <= len(digits) <= 15


def find_license_phrases(text: str | None) -> tuple:
    """Return the word count and the license phrases' count, first and last offsets, and labels."""
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    candidates = [
        (i, " ".join(ngram)) for n in (2, 3) for i, ngram in enumerate(ngrams(words, n))
    ]
    offsets = [i for i, phrase in candidates if phrase in phrases]
    labels = ",".join(
        sorted({phrases[phrase] for _, phrase in candidates if phrase in phrases})
    )
    return (
        len(words),
        len(offsets),
        min(offsets, default=None),
        max(offsets, default=None),
        labels,
    )


def compute_unigram_scores(training_rows: Rows, rows: Rows) -> list[tuple]:
    """Return ID, token counts (row, in-vocabulary, training) and add-one log10 probability."""

    def tokenize(text: str | None) -> list:
        return [*split_words(ascii_lower(text)), None]

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    total = counts.total()
    result = []
    for doc_id, text in rows:
        frequencies = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        result.append(
            (doc_id, len(frequencies), sum(map(bool, frequencies)), total, score)
        )
    return result


def top_k_inner_products(
    vectors: Sequence[tuple], queries: Sequence[tuple], k: int
) -> list[tuple]:
    """Return (query ID, rank, vector ID, inner product) for each query's top k vectors."""
    result = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        result += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return result
