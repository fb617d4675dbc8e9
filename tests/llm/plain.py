"""Naive pure-Python reference implementations that compute the operators' expected results."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items: list, n: int) -> list[tuple]:
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def near_duplicate_components(
    texts: dict[int, str | None], threshold_percent: int = 75
) -> list[tuple]:
    """Return each text's ID, shingle count, component ID and kept flag, comparing all pairs that share a shingle."""
    tokenized = {doc_id: words(ascii_lower(text)) for doc_id, text in texts.items()}
    shingle_sets = {
        doc_id: set(ngrams(tokens, min(5, len(tokens)))) if tokens else set()
        for doc_id, tokens in tokenized.items()
    }
    inverted_index, components = defaultdict(list), {
        doc_id: {doc_id} for doc_id in texts
    }
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if b not in components[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_percent * len(shingle_sets[a] | shingle_sets[b]):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in components.items()
    )


def quality_metrics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 3))
    repeated = {
        i + offset
        for i, trigram in enumerate(ngrams(tokens, 3))
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_mentions(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    phrases = {tuple(phrase.split()): label for phrase, label in labels.items()}
    mentions = [
        (i, phrases[ngram])
        for n in (2, 3)
        for i, ngram in enumerate(ngrams(tokens, n))
        if ngram in phrases
    ]
    return len(tokens), sorted(mentions)


def high_confidence_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_terms = (
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def leaks(
    texts: dict[int, str | None], items: dict[int, str | None]
) -> dict[tuple[int, int], float]:
    """Return the best similarity of each (text, item) pair that reaches 0.75, checking every item-sized window."""

    def to_shingles(text: str | None) -> list[tuple]:
        return ngrams(re.findall(r"[^\W_]+", (text or "").lower()), 5)

    shingles_by_item = {item_id: to_shingles(text) for item_id, text in items.items()}
    matches = {}
    counts = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in set(item_shingles)
    )
    weights = {
        shingle: round(100 * math.log(1 + len(items) / count))
        for shingle, count in counts.items()
    }
    for doc_id, text in texts.items():
        doc_shingles = to_shingles(text)
        shared_shingles = weights.keys() & doc_shingles
        for item_id, item_shingles in shingles_by_item.items():
            if not shared_shingles.isdisjoint(item_shingles):
                overlaps = (
                    set(doc_shingles[i : i + len(item_shingles)]).intersection(
                        item_shingles
                    )
                    for i in range(len(doc_shingles))
                )
                best = max(
                    sum(map(weights.get, overlap)) for overlap in overlaps
                ) / sum(map(weights.get, set(item_shingles)))
                matches |= {(doc_id, item_id): best} if best >= 0.75 else {}
    return matches
