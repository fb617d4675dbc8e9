"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

A profile ranks the most frequent character n-grams of length one to three, with a space marking a word boundary.
Each text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planara.kernels.arrays import mark_run_starts, make_struct_array
from planara.llm.batches import (
    SLICE_BYTES,
    to_code_points,
    normalize_code_points,
    apply_text_kernel,
    iter_slices_by_size,
    sanitize_text,
)
from planara.llm.columns import with_struct_fields, quote_identifier
from planara.plans.frames import named
from planara.plans.skew import top_per_group

UNDETERMINED = "und"

_BITS_PER_LETTER = 21
# Limit texts per slice so that a row index and three letters of any alphabet fit in one 64-bit key.
_MAX_TEXTS_PER_SLICE = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language ranks of the sorted ``grams``. An extra last column assigns rank ``size`` to unknown n-grams."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def fit_language_profiles(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    size: int = 1000,
    most_languages: int = 200,
) -> LanguageProfiles:
    """Build n-gram profiles from all rows with a language label and at least one letter. Ties rank alphabetically.

    Raises ``ValueError`` if there are more than ``most_languages`` labels, which bounds the data collected to the driver.
    """
    labelled = docs.select(
        F.col(quote_identifier(language)).cast("string"), sanitize_text(text)
    ).toDF("language", "text")
    counts = labelled.filter("language IS NOT NULL").mapInArrow(
        _count_ngrams_by_language, "language string, gram bigint, n bigint"
    )
    totals = counts.groupBy("language", "gram").agg(*named(n="sum(n)"))
    top_grams = (
        top_per_group(totals, ["language"], "n DESC, gram", size)
        .limit(most_languages * size + 1)
        .toArrow()
    )
    languages, language_indices = np.unique(
        top_grams["language"].to_numpy(), return_inverse=True
    )
    if len(languages) > most_languages:
        raise ValueError(
            f"column {language} names more than {most_languages} languages"
        )
    grams, gram_indices = np.unique(top_grams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(languages), len(grams) + 1), size, np.int32)
    ranks[language_indices, gram_indices] = top_grams["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), grams, ranks, size)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text: str = "text", size: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, where the score is 1 - distance / maximum possible distance.

    Compares the ``size`` most frequent n-grams of the full text and breaks ties by language name. Null texts and texts
    without letters get ``und`` and a score of 0, as does every text if the profiles are empty.
    """

    def identify(texts: pa.Array) -> pa.Array:
        slices = _iter_bounded_slices(texts)
        return pa.concat_arrays(
            [
                _nearest(texts[text_slice], profiles, min(size, profiles.size))
                for text_slice in slices
            ]
        )

    return with_struct_fields(
        docs,
        apply_text_kernel(identify, text, "struct<lang_pred: string, score: double>"),
    )


def _nearest(texts: pa.Array, profiles: LanguageProfiles, size: int) -> pa.Array:
    rows, grams, counts = _count_ngrams(texts)
    order = np.argsort((rows << 32) - counts, kind="stable")
    n_grams = np.bincount(rows, minlength=len(texts))
    ranks = np.arange(len(rows)) - (np.cumsum(n_grams) - n_grams)[rows]
    is_top = ranks < size
    rows = rows[is_top]
    grams = grams[order[is_top]]
    ranks = ranks[is_top]
    gram_indices = (
        pc.index_in(grams, pa.array(profiles.grams))
        .fill_null(len(profiles.grams))
        .to_numpy()
    )

    similarity = np.full((len(profiles.languages) + 1, len(texts)), -1.0)
    for language_index, profile_ranks in enumerate(profiles.ranks):
        profile_ranks = profile_ranks[gram_indices]
        gram_scores = np.where(
            profile_ranks < profiles.size,
            profiles.size - np.abs(profile_ranks - ranks),
            0,
        )
        similarity[language_index] = np.bincount(rows, gram_scores, len(texts))
    best = np.where(n_grams > 0, similarity.argmax(axis=0), len(profiles.languages))
    score = similarity.max(axis=0).clip(0) / (n_grams.clip(1, size) * profiles.size)
    return make_struct_array(
        lang_pred=pa.array([*profiles.languages, UNDETERMINED]).take(best), score=score
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for text_slice in _iter_bounded_slices(texts):
                _, grams, counts = _count_ngrams(
                    pa.array([" ".join(texts[text_slice].to_pylist())])
                )
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(grams)),
                        "gram": grams,
                        "n": counts,
                    }
                )


def _iter_bounded_slices(texts: pa.Array) -> Iterator[slice]:
    return iter_slices_by_size(
        pc.binary_length(texts).to_numpy().clip(SLICE_BYTES // _MAX_TEXTS_PER_SLICE),
        SLICE_BYTES,
    )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, packed code points and count of each distinct n-gram, sorted by row and n-gram.

    Only trigram occurrences are sorted; shorter n-grams are counted from runs of trigrams with a common prefix.
    """
    code_points, boundaries = to_code_points(texts)
    normalized = normalize_code_points(code_points, str.isalpha)
    is_used = np.bincount(normalized) > 0
    # Digit 0 is padding (no character) and digit 1 is the space.
    alphabet = np.append(0, np.flatnonzero(is_used))
    digits = np.append(np.cumsum(is_used)[normalized], 1)
    base = len(alphabet)
    rows = np.repeat(np.arange(len(texts)), np.diff(boundaries))
    keys = np.sort(
        ((rows * base + digits[:-2]) * base + digits[1:-1]) * base + digits[2:]
    )
    counts, levels = np.ones(len(keys), np.int64), []
    for place_value in (1, base, base**2):
        keys = keys // place_value * place_value
        starts = np.flatnonzero(mark_run_starts(keys))
        keys = keys[starts]
        counts = np.add.reduceat(counts, starts)
        levels.append((keys, counts))
    keys, counts = np.concatenate(levels, axis=1)
    order = np.argsort(keys, kind="stable")
    rows, first, second, third = np.unravel_index(
        keys[order], (len(texts), base, base, base)
    )
    within_word = (second > 1) | ((first > 1) & (third == 0))
    grams = (
        alphabet[first] << _BITS_PER_LETTER | alphabet[second]
    ) << _BITS_PER_LETTER | alphabet[third]
    return rows[within_word], grams[within_word], counts[order][within_word]
