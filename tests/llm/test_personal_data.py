"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import random

import numpy as np
import pytest

from planara.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    train_span_models,
    redact,
)
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, column, make_documents


def detect_spans(spark, texts):
    docs = make_documents(spark, texts)
    return column(find_personal_data(docs, train_span_models(docs)), "spans")


def test_high_confidence_spans_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = "a@b.c|_|@|.|.|-| | |+1|(|)|😀|0|25|256|007|1.2.3.4|4111 1111 1111 1111|5550123456|x|\n".split(
        "|"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        "0000000000255.1.1.1",
        "1 4111111111111111",
        "+4222222222222220",
    ]
    texts += ["".join(rng.choices(fragments, k=150)) for _ in range(40)]
    actual = [
        [(span.kind, span.start, span.end) for span in spans if span.is_certain]
        for spans in detect_spans(spark, texts)
    ]
    assert actual == [plain.high_confidence_spans(text) for text in texts]


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
        "é a@b.de " * 5000,
    ]
    assert [len(spans) for spans in detect_spans(spark, texts)] == [0, 0, 0, 1, 5000]


def test_redacts_labeler_spans_and_ignores_non_pii_lookalikes(spark):
    expected = {
        "Write to jo@example.com or 10.1.2.3.": "Write to [EMAIL] or [IP].",
        "😀 my card number is 4111-1111-1111-1112 😀": "😀 my card number is [CARD] 😀",
        "call (212) 555-0100 or +44 20 7946 0000": "call [LOCAL_PHONE] or [PHONE]",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
        "+1 (212) 555-0100 110.111.2.3 4111111111111111": "[LOCAL_PHONE] [IP] [ACCOUNT]",
        "+1 (212) 555-0100": "[PHONE]",
        "SSN: 123-45-6789": "SSN: [NATIONAL_ID]",
        "ask Mary Example or Dr. Zork Blat at 12 Invented Street": "ask [NAME] or Dr. [NAME] at [ADDRESS]",
        "x@10.1.2.3 and +1.22.33.44.5555": "[EMAIL] and [PHONE]",
    }
    non_pii = [
        "order 9111111111111112",
        "commit 0123456789abcdef0123456789abcdef",
        "General Public License",
        None,
        "",
    ]
    docs = make_documents(spark, [*expected, *non_pii])
    redacted = sorted(redact(docs, train_span_models(docs)).collect())
    assert redacted == make_documents(spark, [*expected.values(), *non_pii]).collect()


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracy = np.array([0.6, 0.93, 0.7, 0.8, 0.88])
    y_true = np.where(rng.random(40_000) < 0.4, 1, -1)
    is_correct = rng.random((len(y_true), 5)) < accuracy
    has_vote = rng.random((len(y_true), 5)) < 0.7
    votes = y_true[:, None] * np.where(is_correct, 1, -1) * has_vote
    shape_features = rng.random((len(y_true), 3)) < 0.5
    features = np.column_stack([np.ones(len(y_true)), votes, shape_features])
    model = fit_span_model(*np.unique(features, axis=0, return_counts=True))
    assert list(model.accuracy.values()) == pytest.approx(accuracy, abs=0.02)
    majority_vote = np.sign(votes.sum(axis=1) - 0.5)
    assert (
        np.mean(np.sign(features @ model.weights) == y_true)
        > np.mean(majority_vote == y_true) + 0.02
    )
