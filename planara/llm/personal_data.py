"""Finding and redacting personal data by weak supervision (Ratner et al., "Data programming", 2016), in Spark SQL.

Patterns propose spans, and regex, gazetteer and context labelers vote on each. Spark counts how often every combination
of votes and span shape occurs in the corpus. From that table, whose size does not depend on the corpus,
expectation-maximisation estimates how reliable each labeler is for each kind, and its soft labels train a logistic span
classifier. The classifier's weights go back into the SQL as constants.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planara.functions.literals import Sql, doubles, string
from planara.llm.columns import (
    with_struct_fields,
    restore_columns_with_updates,
    array_scan,
    stash_columns,
    text_or_empty,
)
from planara.llm.labelers import PRIOR_ACCURACY, PII_TYPES, PiiType
from planara.llm.logistic import fit_logistic, logit, sigmoid
from planara.plans.frames import with_column_once, let

_CONTEXT_CHARS = 40
# Additional span features for the classifier that no labeler votes on.
_SHAPE_FEATURES = (
    "length(found) > 24",
    "found RLIKE '[ .-]'",
    r"before RLIKE r'[:=]\W{0,3}\z'",
)
# Weight of the prior accuracies, as a pseudo-count of votes.
_PRIOR_VOTE_COUNT = 20
# Clip estimates so that no labeler is worse than chance or infallible, and the class prior cannot outvote a good one.
_ACCURACY_RANGE = (0.55, 0.95)
_SHARE_RANGE = (0.3, 0.7)
_MOST_ROUNDS, _TOLERANCE = 100_000, 1e-7


class SpanModel(NamedTuple):
    """Fitted model for one PII type: labeler accuracies, and weights for the intercept, votes and shape features."""

    accuracy: dict[str, float]
    weights: tuple[float, ...]


def train_span_models(
    docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES, text: str = "text"
) -> dict[PiiType, SpanModel]:
    """Train one model per PII type from the votes on all candidate spans. Types with no candidates keep the priors."""
    candidates = _map_candidates(
        text,
        {
            pii_type: f"named_struct('kind', {i}, 'features', features)"
            for i, pii_type in enumerate(pii_types)
        },
    )
    feature_counts = (
        docs.selectExpr(f"inline({candidates})")
        .groupBy("kind", "features")
        .count()
        .collect()
    )
    n_features = 1 + len(PRIOR_ACCURACY) + len(_SHAPE_FEATURES)
    models = {}
    for i, pii_type in enumerate(pii_types):
        table = [
            [*features, count]
            for type_index, features, count in sorted(feature_counts)
            if type_index == i
        ]
        table = np.array(table, float).reshape(-1, n_features + 1)
        models[pii_type] = fit_span_model(table[:, :-1], table[:, -1])
    return models


def fit_span_model(features: np.ndarray, counts: np.ndarray) -> SpanModel:
    """Fit the label model with EM, then the classifier, on distinct rows of intercept, votes and shape features."""
    votes = features[:, : 1 + len(PRIOR_ACCURACY)]
    # The intercept acts as a labeler that always votes positive, so its accuracy is the fraction of true spans.
    prior = np.array([0.5, *PRIOR_ACCURACY.values()])
    lower_bounds, upper_bounds = np.transpose(
        [_SHARE_RANGE, *[_ACCURACY_RANGE] * len(PRIOR_ACCURACY)]
    )
    accuracy = prior
    for _ in range(_MOST_ROUNDS):
        soft_labels = sigmoid(votes @ logit(accuracy))
        n_correct = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        estimate = (n_correct + _PRIOR_VOTE_COUNT * prior) / (
            counts @ (votes != 0) + _PRIOR_VOTE_COUNT
        )
        prev_accuracy = accuracy
        accuracy = estimate.clip(lower_bounds, upper_bounds)
        if np.abs(accuracy - prev_accuracy).max() < _TOLERANCE:
            weights = fit_logistic(
                features,
                soft_labels,
                counts,
                np.pad(logit(accuracy), (0, len(_SHAPE_FEATURES))),
                pull=1.0,
            )
            return SpanModel(
                dict(zip(PRIOR_ACCURACY, accuracy[1:].tolist())),
                tuple(weights.tolist()),
            )
    raise ArithmeticError(
        f"the labelers' accuracies did not settle in {_MOST_ROUNDS} steps"
    )


def find_personal_data(
    docs: DataFrame, models: Mapping[PiiType, SpanModel], text: str = "text"
) -> DataFrame:
    """Add ``spans``: the personal data of each whole text, by start and then by the order of the kinds.

    A span has ``start`` and exclusive ``end`` in code points, its ``kind`` and that kind's ``order``, the classifier's
    ``score``, and whether it ``is_certain`` by its kind's validity rule. Certain spans are always reported, others if
    their score is above one half and they reach beyond the span before them. Spans of different kinds may overlap.
    A null or empty text has an empty list.
    """
    return with_struct_fields(
        docs, F.expr(f"named_struct('spans', {_detect_spans(text, models)})")
    )


def redact(
    docs: DataFrame,
    models: Mapping[PiiType, SpanModel],
    text: str = "text",
    length: str = "n_chars",
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder for its type, such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans collapse into the first span's placeholder. The ``length``
    column, if present, is updated to match. Rows without spans, including those with null text, are unchanged.
    """

    def slice_chars(start: Sql, end: Sql) -> Sql:
        return f"IF({start} < {end}, array_join(transform(sequence({start}, {end} - 1), n -> chars[n]), ''), '')"

    placeholder = "IF(span.start < covered[at], '', concat('[', upper(span.kind), ']'))"
    segments = f"transform(spans, (span, at) -> concat({slice_chars('covered[at]', 'span.start')}, {placeholder}))"
    rewritten = let(
        f"concat(array_join({segments}, ''), {slice_chars('element_at(covered, -1)', 'size(chars)')})",
        chars="split(given, '')",
        covered=array_scan("spans", "0", "greatest(so_far, item.end)"),
    )
    redacted = let(
        f"IF(size(spans) > 0, {rewritten}, NULL)", spans=_detect_spans("given", models)
    )
    rows = with_column_once(
        stash_columns(docs, given=text_or_empty(text)), "redacted", redacted
    )
    return restore_columns_with_updates(
        rows, docs, {text: "redacted", length: "length(redacted)"}
    )


def _detect_spans(text: str, models: Mapping[PiiType, SpanModel]) -> Sql:
    span_exprs = {
        pii_type: f"""named_struct(
            'start', start, 'order', {i}, 'end', start + length(found), 'kind', {string(pii_type.name)},
            'score', 1 / (1 + exp(-aggregate(
                zip_with(features, {doubles(model.weights)}, (feature, weight) -> feature * weight),
                0D, (total, term) -> total + term))),
            'is_certain', {"is_valid" if pii_type.certain else "false"})"""
        for i, (pii_type, model) in enumerate(models.items())
    }
    return let(
        "filter(accepted, (span, at) -> span.is_certain OR span.end > coalesce(get(accepted, at - 1).end, 0))",
        accepted=f"sort_array(filter({_map_candidates(text, span_exprs)}, span -> span.is_certain OR span.score > 0.5))",
    )


def _map_candidates(text: str, result_exprs: Mapping[PiiType, Sql]) -> Sql:
    """Build an array expression with one result for each candidate span that has at least one positive vote.

    Result expressions may reference ``found`` (the matched text), ``start``, ``is_valid`` and the classifier's
    ``features``.
    """
    hint_aliases = {
        hint: f"hint_{i}"
        for i, hint in enumerate(sorted({pii_type.hint for pii_type in result_exprs}))
    }
    arrays_by_type = (
        f"IF({hint_aliases[pii_type.hint]}, {_map_candidates_of_type(pii_type, expr)}, array())"
        for pii_type, expr in result_exprs.items()
    )
    hint_checks = {
        alias: f"body RLIKE {string(hint)}" for hint, alias in hint_aliases.items()
    }
    return let(
        f"concat({', '.join(arrays_by_type)})", body=text_or_empty(text), **hint_checks
    )


def _map_candidates_of_type(pii_type: PiiType, result_expr: Sql) -> Sql:
    result_or_null = let(
        "IF(array_contains(votes, 1), "
        + let(
            result_expr,
            start="ends[at + 1] - length(found)",
            features=f"concat(array(1), votes, array({', '.join(f'int({shape})' for shape in _SHAPE_FEATURES)}))",
        )
        + ", NULL)",
        before=f"substring(gaps[at], -{_CONTEXT_CHARS})",
        after="substring(gaps[at + 1], 1, 2)",
        is_valid=f"boolean({pii_type.valid})",
        votes=pii_type.votes(),
    )
    results = let(
        f"filter(transform(matches, (found, at) -> {result_or_null}), one -> one IS NOT NULL)",
        gaps=f"split(body, {string(pii_type.candidate)})",
        steps="transform(matches, (found, at) -> length(gaps[at]) + length(found))",
        ends=array_scan("steps", "0", "so_far + item"),
    )
    matches = f"regexp_extract_all(body, {string(pii_type.candidate)}, 0)"
    return let(f"IF(size(matches) > 0, {results}, array())", matches=matches)
