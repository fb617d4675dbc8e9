"""Toxicity scoring and toxic span detection with a linear-chain conditional random field (CRF).

Labels are document-level, so the CRF is trained on weak token labels: a token in a toxic document is tagged toxic if
its word or stem is associated with toxic documents, and all other tokens are tagged non-toxic. The forward-backward
marginals sum to the expected number of toxic tokens in a text, which a logistic regression maps to the document score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planara.kernels.arrays import make_list_array, mark_run_starts, make_struct_array
from planara.llm.batches import apply_text_kernel, iter_text_slices, sanitize_text
from planara.llm.columns import (
    with_struct_fields,
    quote_identifier,
    restore_columns,
    stash_columns,
)
from planara.llm.crf import LinearChainCRF, fit_crf
from planara.llm.logistic import fit_logistic, sigmoid
from planara.llm.token_features import (
    N_FEATURES,
    FEATURES_PER_TOKEN,
    Tokens,
    has_cue,
    mark_non_duplicates,
    tokenize,
)
from planara.plans.staging import store

THRESHOLD = 0.5

_RESULT_TYPE = (
    "struct<score: double, toxic_spans: array<struct<start: bigint, end: bigint>>>"
)
# CRF training sequence length, and the approximate cap on sequences without a cue. All sequences with a cue are used.
_CHAIN_TOKENS, _PLAIN_CHAINS = 12, 15_000
_TRAINING_SLICE_BYTES = 1 << 18
# Smoothing term added to the denominator of the toxic token rate, so that one word cannot dominate a short text.
_PADDING_TOKENS = 50
# Prior coefficients and regularization strength. The prior assumes non-toxic text, scoring higher with the toxic rate.
_ASSUMED_CURVE = (-3.0, 0.0, 4.0)
_CURVE_PULL = 0.05
# Round scores to this precision, since a text's position in its batch affects only later digits.
_SCORE_DIGITS = 9


@dataclass(frozen=True)
class ToxicityModel:
    """The CRF that tags tokens (``field``) and the logistic regression weights that score documents (``curve``)."""

    field: LinearChainCRF
    curve: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    most_documents: int = 8000,
    most_bytes: int = 20 << 20,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a sample of at most ``most_documents`` labelled documents and ``most_bytes`` of text.

    Whole documents are sampled by key hash, skipping any larger than a tenth of ``most_bytes``. Null keys and labels
    are ignored; duplicate keys are deduplicated to their maximum label and text. If the sample has no discriminative
    words, for example because it is empty or has only one class, the model predicts everything as non-toxic.
    """
    texts, is_toxic = _sample_training_data(
        docs, labels, most_documents, most_bytes, key, text, label
    )
    _release_memory()
    model = _fit(texts, is_toxic)
    del texts
    _release_memory()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the ``toxic_spans`` for each full text.

    A span is a run of tokens that each have a toxicity probability above 0.5, given as end-exclusive code point
    offsets. Null or empty text has no spans and gets the baseline score of a text with no toxic tokens.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens, probabilities, doc_features = _tag_tokens(texts, model.field)
        toxic_idx = np.flatnonzero(probabilities > 0.5)
        is_span_start = mark_run_starts(
            toxic_idx - np.arange(len(toxic_idx)), tokens.row[toxic_idx]
        )
        spans = make_struct_array(
            start=tokens.start[toxic_idx[is_span_start]],
            end=tokens.end[toxic_idx[np.roll(is_span_start, -1)]],
        )
        scores = sigmoid(doc_features @ model.curve).round(_SCORE_DIGITS)
        return make_struct_array(
            score=scores,
            toxic_spans=make_list_array(
                spans, tokens.row[toxic_idx[is_span_start]], len(texts)
            ),
        )

    return with_struct_fields(docs, apply_text_kernel(score_batch, text, _RESULT_TYPE))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    scored = score_toxicity(
        stash_columns(docs, body=quote_identifier(text)), model, "body"
    )
    return restore_columns(scored.filter(F.col("score") < threshold), docs)


def _tag_tokens(
    texts: pa.Array, crf: LinearChainCRF
) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Return the tokens, their toxicity probabilities and each text's logistic regression features."""
    tokens = tokenize(texts)
    probabilities, _ = crf.marginals(tokens.features, mark_run_starts(tokens.row))
    n_toxic = np.bincount(tokens.row, probabilities, len(texts))
    n_tokens = np.bincount(tokens.row, minlength=len(texts))
    toxic_percent = 100 * n_toxic / (n_tokens + _PADDING_TOKENS)
    return (
        tokens,
        probabilities,
        np.column_stack(
            [np.ones(len(texts)), n_toxic / (n_toxic + 1), np.log1p(toxic_percent)]
        ),
    )


def _fit(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    sequences = _build_training_sequences(*_get_deduplicated_tokens(texts, is_toxic))
    if sequences is None:
        return ToxicityModel(
            LinearChainCRF(np.zeros(N_FEATURES, np.float32), -np.inf, 0.0),
            np.array(_ASSUMED_CURVE),
        )
    crf = fit_crf(*sequences, N_FEATURES)
    doc_features = np.concatenate(
        [
            _tag_tokens(texts[batch], crf)[2]
            for batch in iter_text_slices(texts, _TRAINING_SLICE_BYTES)
        ]
    )
    coefficients = fit_logistic(
        doc_features,
        is_toxic,
        np.ones(len(texts)),
        np.array(_ASSUMED_CURVE),
        _CURVE_PULL,
    )
    return ToxicityModel(crf, coefficients)


def _get_deduplicated_tokens(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate the texts and return each token's features, start-of-text flag and document label."""
    # A token and its separator take at least two bytes. Over-allocating is free, as unwritten pages use no memory.
    max_tokens = (texts.nbytes + len(texts)) // 2
    features, (is_first, is_positive) = np.empty(
        (FEATURES_PER_TOKEN, max_tokens), np.int32
    ), np.empty((2, max_tokens), bool)
    n_tokens, seen = 0, set()
    for batch in iter_text_slices(texts, _TRAINING_SLICE_BYTES):
        tokens = tokenize(texts[batch])
        is_original = mark_non_duplicates(tokens, is_toxic[batch], seen)[tokens.row]
        rows = tokens.row[is_original]
        dest = slice(n_tokens, n_tokens + len(rows))
        features[:, dest] = tokens.features[:, is_original]
        is_first[dest], is_positive[dest], n_tokens = (
            mark_run_starts(rows),
            is_toxic[batch][rows],
            dest.stop,
        )
    return features[:, :n_tokens], is_first[:n_tokens], is_positive[:n_tokens]


def _build_training_sequences(
    features: np.ndarray, is_first: np.ndarray, is_positive: np.ndarray
) -> tuple[np.ndarray, ...] | None:
    """Return the training tokens' features, sequence starts, tags and sample weights, or None if none has a cue."""
    is_cue = has_cue(features, is_positive)
    if not is_cue.any():
        return None

    is_first[::_CHAIN_TOKENS] = True
    starts = np.flatnonzero(is_first)
    lengths = np.diff(starts, append=len(is_first))
    contains_cue = np.logical_or.reduceat(is_cue, starts)
    stride = (len(starts) + 1) // _PLAIN_CHAINS + 1
    is_sampled = contains_cue.copy()
    is_sampled[stride - 1 :: stride] = True
    token_idx = np.flatnonzero(np.repeat(is_sampled, lengths))
    sample_weights = np.repeat(
        np.where(contains_cue[is_sampled], 1.0, stride), lengths[is_sampled]
    )
    return (
        features[:, token_idx],
        is_first[token_idx],
        is_cue[token_idx] & is_positive[token_idx],
        sample_weights,
    )


def _release_memory() -> None:
    """Release freed memory to the OS. Arrow and glibc would otherwise retain it for the rest of the job."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    most_documents: int,
    most_bytes: int,
    key: str,
    text: str,
    label: str,
) -> tuple[pa.Array, np.ndarray]:
    texts = docs.select(quote_identifier(key), sanitize_text(text)).toDF("key", "text")
    valid_labels = (
        labels.selectExpr(quote_identifier(key), f"int({quote_identifier(label)}) > 0")
        .toDF("key", "is_toxic")
        .dropna()
    )
    valid_labels = (
        valid_labels.groupBy("key")
        .agg(F.max("is_toxic").alias("is_toxic"))
        .join(texts, "key", "left_semi")
    )
    sampled_labels = (
        valid_labels.withColumn("lot", F.xxhash64("key"))
        .orderBy("lot")
        .limit(most_documents)
    )
    candidates = texts.join(F.broadcast(sampled_labels), "key").filter(
        f"octet_length(text) <= {most_bytes // 10}"
    )
    candidates = store(
        candidates.groupBy("lot", "is_toxic").agg(F.max("text").alias("text"))
    )
    sizes = (
        candidates.selectExpr("lot", "octet_length(text) AS size")
        .toArrow()
        .sort_by("lot")
    )
    over_budget = sizes["lot"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > most_bytes
    ]
    sample = (
        (
            candidates.filter(F.col("lot") < int(over_budget[0]))
            if len(over_budget)
            else candidates
        )
        .toArrow()
        .sort_by("lot")
    )
    return sample["text"].combine_chunks(), sample["is_toxic"].to_numpy().astype(bool)
