"""Tokenization with feature hashing, and weak token labels derived from document-level labels."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from planara.kernels.arrays import mark_run_starts
from planara.llm.batches import to_code_points, normalize_code_points, mix64

_STEM_LENGTHS = (4, 5, 7)

N_FEATURES = 1 << 21
FEATURES_PER_TOKEN = 1 + len(_STEM_LENGTHS)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# A cue is a feature at least this many times as frequent in positive documents as in negative ones.
_CUE_RATIO = 8
# Rarer features cannot reach significance, so they are excluded from the multiple-testing correction.
_MIN_TEST_COUNT = 3
_MIN_HASHES_PER_TEXT = 4
# Sort and look up tokens in this many chunks to keep temporary memory well below the size of the token arrays.
_N_WORD_RANGES = 32


class Tokens(NamedTuple):
    """Alphanumeric tokens, each with its text's row index, its code point offsets and one column of features.

    The first feature is the hash of the lowercased word; the rest are hashes of its stems.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    code_points, text_offsets = to_code_points(texts)
    normalized = normalize_code_points(code_points, str.isalnum)
    boundaries = np.flatnonzero(np.diff(normalized != ord(" "))) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    # Polynomial rolling hash: a substring's hash is a difference of prefix sums, rescaled to its start position.
    powers = np.cumprod(np.full(len(normalized), _HASH_MULTIPLIER, np.uint64))
    prefix_sums = np.cumsum(normalized.view(np.uint64) * powers)
    start_sums = prefix_sums[starts - 1]
    scale = powers[-starts] * np.uint64(
        pow(_HASH_MULTIPLIER, -len(normalized), 1 << 64)
    )
    stops = [ends, *(np.minimum(starts + length, ends) for length in _STEM_LENGTHS)]
    hashes = [
        mix64((prefix_sums[stop - 1] - start_sums) * scale + np.uint64(salt))
        for salt, stop in enumerate(stops)
    ]
    rows = np.repeat(
        np.arange(len(texts), dtype=np.int32),
        np.diff(np.searchsorted(starts, text_offsets)),
    )
    text_starts = text_offsets[rows] + 1
    return Tokens(
        rows,
        starts - text_starts,
        ends - text_starts,
        (np.array(hashes) & N_FEATURES - 1).astype(np.int32),
    )


def mark_non_duplicates(
    tokens: Tokens, is_positive: np.ndarray, seen: set[int]
) -> np.ndarray:
    """Return a mask of texts that do not duplicate an earlier text with the same label, using bottom-k bigram hashes.

    Without deduplication, every word of a heavily duplicated text would appear correlated with its label. ``seen``
    accumulates signatures across calls.
    """
    rows, words = tokens.row, tokens.features[0]
    bigram_hashes = mix64(
        words[:-1].astype(np.uint64) * N_FEATURES + words[1:].astype(np.uint64)
    )
    is_original = np.ones(len(is_positive), bool)
    for row, (start, end) in enumerate(
        pairwise(np.searchsorted(rows, np.arange(len(is_positive) + 1)))
    ):
        sorted_hashes = np.sort(bigram_hashes[start : max(start, end - 1)])
        sketch = sorted_hashes[mark_run_starts(sorted_hashes)][
            : _MIN_HASHES_PER_TEXT + 1
        ].tolist()
        signatures = {
            hash((is_positive[row], *sketch[:i], *sketch[i + 1 :]))
            for i in range(_MIN_HASHES_PER_TEXT + 1)
        }
        is_original[row] = len(sketch) <= _MIN_HASHES_PER_TEXT or seen.isdisjoint(
            signatures
        )
        seen |= signatures
    return is_original


def has_cue(features: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Return a mask of tokens with a feature that is strongly and significantly associated with positive documents.

    A word is counted once per distinct preceding word, so repeating a phrase adds no evidence.
    """
    pos_counts, neg_counts = np.zeros((2, N_FEATURES), np.int32)
    for indices in _iter_first_bigram_occurrences(features[0], is_positive):
        np.add.at(
            pos_counts, features[:, indices[is_positive[indices]]].ravel(), np.int32(1)
        )
        np.add.at(
            neg_counts, features[:, indices[~is_positive[indices]]].ravel(), np.int32(1)
        )
    is_cue = np.zeros(N_FEATURES, bool)
    if pos_counts.any() and neg_counts.any():
        pos_rate = pos_counts.sum() / (pos_counts + neg_counts).sum()
        tested = np.flatnonzero(pos_counts + neg_counts >= _MIN_TEST_COUNT)
        observed = np.array([pos_counts[tested], neg_counts[tested]])
        expected = np.outer([pos_rate, 1 - pos_rate], observed.sum(axis=0))
        log_likelihood_ratio = (observed * np.log(observed.clip(1) / expected)).sum(
            axis=0
        )
        is_overrepresented = (
            observed[0] * (1 - pos_rate) >= _CUE_RATIO * observed[1] * pos_rate
        )
        is_cue[tested] = is_overrepresented & (
            log_likelihood_ratio > np.log1p(len(tested))
        )
    return np.concatenate(
        [
            is_cue[chunk].any(axis=0)
            for chunk in np.array_split(features, _N_WORD_RANGES, axis=1)
        ]
    )


def _iter_first_bigram_occurrences(
    words: np.ndarray, is_positive: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the first token index of each distinct (previous word, word, label), one word hash range at a time."""
    range_size = N_FEATURES // _N_WORD_RANGES
    for range_start in range(0, N_FEATURES, range_size):
        indices = np.flatnonzero(
            (words >= range_start) & (words < range_start + range_size)
        )
        bigram_keys = (
            words[indices - 1].astype(np.int64) * N_FEATURES + words[indices]
        ) * 2 + is_positive[indices]
        yield indices[np.unique(bigram_keys, return_index=True)[1]]
