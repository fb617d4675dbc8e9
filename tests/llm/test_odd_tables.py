"""Test every column-adding operator and every pipeline stage on edge-case rows and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from planara.llm.contamination import find_contamination
from planara.llm.language import identify_language, fit_language_profiles
from planara.llm.licences import scan_licences
from planara.llm.merging import resolve_vocabulary_path
from planara.llm.personal_data import find_personal_data, train_span_models
from planara.llm.pieces import encode_pieces, load_piece_model
from planara.llm.quality import compute_text_metrics, remove_frequent_lines
from planara.llm.queries import BYTE_VOCABULARY, PIECE_MODEL
from planara.llm.sharding import assign_shards
from planara.llm.token_counts import count_tokens, load_vocabulary
from planara.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import COLLIDING_COLUMNS, edge_case_documents, edge_case_rows

# Each operator, paired with its documented output columns that appear in COLLIDING_COLUMNS.
OPERATORS = {
    "language": (
        lambda docs: identify_language(docs, fit_language_profiles(docs)),
        {"score"},
    ),
    "quality": (
        lambda docs: remove_frequent_lines(compute_text_metrics(docs)),
        {"n_words"},
    ),
    "licences": (scan_licences, {"n_words"}),
    "personal data": (
        lambda docs: find_personal_data(docs, train_span_models(docs)),
        {"spans"},
    ),
    "token counts": (
        lambda docs: count_tokens(
            docs, load_vocabulary(resolve_vocabulary_path(BYTE_VOCABULARY))
        ),
        {"n_tokens"},
    ),
    "pieces": (
        lambda docs: encode_pieces(
            docs, load_piece_model(resolve_vocabulary_path(PIECE_MODEL))
        ),
        {"piece_ids"},
    ),
    "toxicity": (
        lambda docs: score_toxicity(
            docs, fit_toxicity_model(docs, docs, label="n_chars")
        ),
        {"score"},
    ),
    "sharding": (
        lambda docs: assign_shards(docs, 16),
        {"size", "n_tokens", "shard", "slot"},
    ),
    "contamination": (
        lambda docs: find_contamination(
            docs, docs.filter("doc_id = 102"), item_key="doc_id"
        ),
        {"leaks"},
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_overwrites_only_output_columns(spark, name):
    operator, overwritten_columns = OPERATORS[name]
    rows = operator(edge_case_documents(spark)).collect()
    assert Counter(row[:5] for row in rows) == Counter(edge_case_rows())
    assert {
        name for row in rows for name in COLLIDING_COLUMNS if row[name] != "given"
    } == overwritten_columns
    nulls = {
        (name, row.text)
        for row in rows
        for name, value in list(row.asDict().items())[5:]
        if value is None
    }
    assert nulls <= {("clean_text", None)}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_input(spark, name):
    assert OPERATORS[name][0](edge_case_documents(spark).limit(0)).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_clean_edge_case_rows(spark, folder, name, stage):
    docs = edge_case_documents(spark)
    result_df = stage(spark, docs, folder)
    expected = set(edge_case_rows()) if name == "near_dedup" else edge_case_rows()
    assert Counter(row[:5] for row in result_df.collect()) == Counter(expected)
    assert name == "sentencepiece" or result_df.dtypes == docs.dtypes


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, edge_case_documents(spark).limit(0), folder).collect() == []
