import random
import tracemalloc
from itertools import pairwise, product

import numpy as np
import pytest

from planara.llm.crf import LinearChainCRF, fit_crf
from planara.llm.token_features import N_FEATURES, FEATURES_PER_TOKEN, has_cue
from planara.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    apply_random_edits,
    make_df,
    random_text,
)

# Made-up words that stand in for real insults.
INSULTS = ["grolk", "snarfy", "blemmy"]


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = random_text(seed, 100).split()
    for _ in range(3):
        words.insert(rng.randrange(100), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, values):
    return make_df(spark, list(enumerate(values)), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        apply_random_edits(insulting(0) + " teapot", n, 1) for n in range(60)
    ]
    texts = [
        *map(insulting, range(30)),
        *near_duplicates,
        *(random_text(n, 100) for n in range(100, 300)),
        None,
        "unlabelled",
    ]
    return fit_toxicity_model(
        make_documents(spark, texts), labels(spark, [1] * 90 + [0] * 201 + [None])
    )


def test_crf_marginals_match_brute_force_enumeration():
    weights = np.random.default_rng(1).normal(size=11) * 3
    is_first = np.isin(np.arange(11), [0, 1, 8])
    tag_sequences = np.array(list(product([0, 1], repeat=11)))
    adjacent_tags = tag_sequences[:, :-1] * tag_sequences[:, 1:] * ~is_first[1:]
    potentials = np.exp(tag_sequences @ (weights - 1) + 1.7 * adjacent_tags.sum(axis=1))
    token_marginals, pair_marginals = LinearChainCRF(weights, -1.0, 1.7).marginals(
        np.arange(11)[None], is_first
    )
    assert token_marginals == pytest.approx(
        potentials @ tag_sequences / potentials.sum()
    )
    assert pair_marginals == pytest.approx(
        potentials @ adjacent_tags / potentials.sum()
    )


def test_crf_learns_context_dependent_toxicity():
    tokens = np.random.default_rng(1).integers(0, 8, 4000)
    is_toxic = np.array(
        [
            token == 0 or (token, previous) == (1, 0)
            for previous, token in pairwise([7, *tokens])
        ]
    )
    crf = fit_crf(
        tokens[None], np.arange(4000) == 0, is_toxic, np.ones(4000), 8, n_steps=200
    )
    marginals, _ = crf.marginals(np.array([[5, 0, 1, 5, 1, 5]]), np.arange(6) == 0)
    assert crf.coupling > 1 and marginals[1] > 0.9 and marginals[2] > 10 * marginals[4]


def test_scores_unseen_texts_and_locates_toxic_spans(spark, model):
    toxic_text = (
        f"😀 {random_text(500, 40)} GROLK, snarfy! {random_text(501, 40)} blemmy"
    )
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, 100) + " teapot" * 5 for n in range(400, 410)),
        random_text(1, 50_000),
    ]
    texts = [toxic_text, *map(insulting, range(600, 610)), *clean_texts]
    scored_rows = sorted(score_toxicity(make_documents(spark, texts), model).collect())
    assert [row.score >= 0.5 for row in scored_rows] == [True] * 11 + [False] * len(
        clean_texts
    )
    assert [toxic_text[start:end] for start, end in scored_rows[0].toxic_spans] == [
        "GROLK, snarfy",
        "blemmy",
    ]
    assert (
        column(drop_toxic(make_documents(spark, texts), model), "text") == clean_texts
    )


@pytest.mark.parametrize(
    "values, options",
    [([], {}), ([1] * 40, {}), ([1] * 20 + [0] * 20, {"most_documents": 1})],
)
def test_drops_nothing_unless_training_sample_has_both_classes(spark, values, options):
    docs = make_documents(
        spark,
        [*map(insulting, range(20)), *(random_text(n, 100) for n in range(100, 120))],
    )
    assert (
        drop_toxic(
            docs, fit_toxicity_model(docs, labels(spark, values), **options)
        ).count()
        == 40
    )


def test_fits_on_texts_with_one_token_per_two_bytes(spark):
    docs = make_documents(spark, ["a", "b " * 5000 + "b", "c.d"])
    assert (
        drop_toxic(docs, fit_toxicity_model(docs, labels(spark, [0, 0, 0]))).count()
        == 3
    )


def test_has_cue_peak_memory_is_under_half_the_feature_array_size():
    rng = np.random.default_rng(1)
    tokens = rng.choice(np.arange(1, N_FEATURES, 100, dtype=np.int32), 6_000_000)
    is_toxic = np.arange(len(tokens)) < len(tokens) // 10
    tokens[: len(tokens) // 10 : 500] = 0
    features = np.tile(tokens, (FEATURES_PER_TOKEN, 1))
    tracemalloc.start()
    try:
        cue_mask, (_, peak_bytes) = (
            has_cue(features, is_toxic),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert np.array_equal(cue_mask, tokens == 0) and peak_bytes < features.nbytes / 2
