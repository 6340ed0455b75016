"""Brute-force reference implementations of the corpus operators in pure Python."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def find_repeated_positions(texts: list[str | None], length: int) -> list[set[int]]:
    """Return, for each text, the word positions covered by an n-gram that occurs more than once in the corpus."""
    ngrams_per_text = [sliding_windows(words(text), length) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    return [
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(length)
        }
        for ngrams in ngrams_per_text
    ]


def quality_counts(text: str | None) -> tuple[int, ...]:
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(words(text)),
        sum(map(len, words(text))),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(find_repeated_positions([text], 5)[0]),
    )


def shingles(text: str | None, length: int) -> set[tuple]:
    lowercase_words = words((text or "").encode().lower().decode())
    return (
        set(sliding_windows(lowercase_words, min(length, len(lowercase_words))))
        if lowercase_words
        else set()
    )


def find_similar_pairs(sets: list[set], similarity: str) -> list[tuple[int, int]]:
    threshold = Fraction(similarity)
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b)
        for a, b, overlap in overlaps
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def connected_components(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
]


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in PII_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
