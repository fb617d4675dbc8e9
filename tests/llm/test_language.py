import re
from collections import Counter

import pytest

from planara.llm.language import identify_language, fit_language_profiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    make_df,
    random_text,
)

SYLLABLES = {"aa": "th er on an ing", "bb": "eau ou ré ç ai", "cc": "ско пр ли на ть"}


def rank_ngrams(text: str, size: int) -> dict[str, int]:
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]
        )
    }


def create_labelled_docs(spark, pairs):
    return make_df(spark, pairs, "lang string, text string")


def test_scores_match_normalized_out_of_place_distance(spark):
    training = [
        (lang, random_text(n, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(3)
    ]
    expected_profiles = {
        lang: rank_ngrams(
            " ".join(text for label, text in training if label == lang), 80
        )
        for lang in SYLLABLES
    }
    texts = [
        random_text(9, size, syllables).upper() + ", 12!"
        for syllables in SYLLABLES.values()
        for size in (1, 4, 300)
    ]
    fitted_profiles = fit_language_profiles(
        create_labelled_docs(
            spark, [*training, (None, "xyz"), ("dd", None), ("ee", "123")]
        ),
        size=80,
    )
    rows = sorted(
        identify_language(
            make_documents(spark, texts), fitted_profiles, size=40
        ).collect()
    )
    assert [row.lang_pred for row in rows] == [
        lang for lang in SYLLABLES for _ in range(3)
    ]
    for row in rows:
        doc_profile, lang_profile = (
            rank_ngrams(row.text, 40),
            expected_profiles[row.lang_pred],
        )
        distance = sum(
            abs(lang_profile[ngram] - rank) if ngram in lang_profile else 80
            for ngram, rank in doc_profile.items()
        )
        assert row.score == pytest.approx(1 - distance / (80 * len(doc_profile)))


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    profiles = fit_language_profiles(
        create_labelled_docs(spark, [("zz", "same words"), ("yy", "same words")])
    )
    expected = [
        "yy" if any(map(str.isalpha, text or "")) else "und"
        for text in [*EDGE_CASE_TEXTS, "12 + 3"]
    ]
    assert (
        column(
            identify_language(
                make_documents(spark, [*EDGE_CASE_TEXTS, "12 + 3"]), profiles
            ),
            "lang_pred",
        )
        == expected
    )


def test_empty_training_set_yields_undetermined(spark):
    result_df = identify_language(
        make_documents(spark, ["words"]),
        fit_language_profiles(create_labelled_docs(spark, [])),
    )
    assert result_df.select("lang_pred", "score").collect() == [("und", 0.0)]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            create_labelled_docs(spark, [(lang, "text") for lang in "abc"]),
            most_languages=2,
        )
