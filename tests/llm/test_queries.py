"""Test the built-in corpus queries and the pipeline against the shared test tables."""

import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from planara.llm import queries
from planara.llm.merging import resolve_vocabulary_path
from tests.llm import plain


@pytest.fixture(scope="module")
def read(folder):
    def read_column_by_id(table_name: str, column_name: str) -> dict:
        table = pq.read_table(f"{folder}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))

    return read_column_by_id


@pytest.fixture(scope="module")
def texts(read):
    return read("documents", "text")


@pytest.fixture
def run(spark, folder, texts):
    def run_and_validate(query, expected_schema: str) -> list:
        result_df = query(spark, folder)
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
            f"doc_id bigint, {expected_schema}"
        )
        rows = sorted(result_df.collect())
        assert [row.doc_id for row in rows] == sorted(texts)
        return rows

    return run_and_validate


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_near_duplicate_groups(run, texts):
    rows = run(
        queries.near_duplicate_groups,
        "n_shingles bigint, component_id bigint, kept boolean",
    )
    assert rows == plain.near_duplicate_components(texts)


def test_document_languages(run, read, texts):
    rows = run(
        queries.document_languages, "held_out boolean, lang_pred string, score double"
    )
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    true_langs = read("documents", "lang")
    eval_rows = [
        row
        for row in rows
        if row.held_out and true_langs[row.doc_id] and texts[row.doc_id]
    ]
    is_correct = [row.lang_pred == true_langs[row.doc_id] for row in eval_rows]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_verdicts(run, texts):
    count_columns = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    for row in run(
        queries.quality_verdicts, f"{count_columns}, base_failed boolean, kept boolean"
    ):
        assert row[1:6] == plain.quality_metrics(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert row.kept == (
            not row.base_failed and 2 * row.n_removed_words <= row.n_words
        )


def test_licence_labels(run, texts):
    mention_columns = (
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint"
    )
    for row in run(
        queries.licence_labels,
        f"{mention_columns}, base_labels string, labels string, score double",
    ):
        n_words, mentions = plain.find_mentions(texts[row.doc_id])
        starts = [start for start, _ in mentions] or [None]
        labels = sorted({label for _, label in mentions})
        assert row[1:6] == (
            n_words,
            len(mentions),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
        assert "mit" in row.labels or "Released under the MIT License" not in (
            texts[row.doc_id] or ""
        )


def test_personal_data_spans(run, texts):
    count_columns = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint"
    for row in run(
        queries.personal_data_spans,
        f"{count_columns}, base_sha256 string, spans string",
    ):
        spans = plain.high_confidence_spans(texts[row.doc_id])
        kind_counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == (
            kind_counts["email"],
            kind_counts["ip"],
            kind_counts["card"],
            kind_counts["phone"],
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_document_token_counts(run, texts):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.BYTE_VOCABULARY))
    for row in run(
        queries.document_token_counts,
        "n_bytes bigint, n_tokens bigint, over_limit boolean",
    ):
        text = texts[row.doc_id] or ""
        assert row[1:] == (
            len(text.encode()),
            n_tokens := len(tokenizer.encode(text).ids),
            n_tokens > 1024,
        )


def test_document_pieces(run, texts):
    processor = SentencePieceProcessor(
        model_file=resolve_vocabulary_path(queries.PIECE_MODEL)
    )
    for row in run(
        queries.document_pieces,
        "n_pieces bigint, piece_ids array<int>, round_trip boolean",
    ):
        assert row[1:] == (
            len(ids := processor.encode(texts[row.doc_id] or "")),
            ids,
            True,
        )


def test_toxicity_scores(run, read):
    rows = run(queries.toxicity_scores, "held_out boolean, score double, predicted int")
    true_labels = read("labels", "toxic")
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 4 * (confusion_matrix[1, 0] + confusion_matrix[0, 1])
        and confusion_matrix[1, 1] > 0
    )


def test_shard_assignment(run, texts):
    columns = "size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    rows = run(queries.shard_assignment, columns)
    for row in rows:
        text_bytes = (texts[row.doc_id] or "").encode()
        assert (*row[1:4], row.grown_shard) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "bytes",
            None,
        )
    shards = [[row for row in rows if row.shard == shard] for shard in range(16)]
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    sizes = [sum(row.size for row in shard) for shard in shards]
    assert max(sizes) - min(sizes) <= max(row.size for row in rows)


def test_benchmark_leaks(run, read, texts):
    rows = run(
        queries.benchmark_leaks, "contaminated boolean, n_items bigint, item_ids string"
    )
    actual = {
        (row.doc_id, int(item_id))
        for row in rows
        if row.contaminated
        for item_id in row.item_ids.split(",")
    }
    assert actual == plain.leaks(texts, read("benchmark", "text")).keys() != set()


@pytest.mark.parametrize("query", [queries.licence_labels, queries.personal_data_spans])
def test_row_level_scans_avoid_python_udfs_and_shuffles(spark, folder, capsys, query):
    query(spark, folder).explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_pipeline_applies_every_stage(spark, folder, read, texts):
    rows = corpus_pipeline.run(spark, folder).collect()
    true_labels = read("labels", "toxic")
    toxic_ids = {
        row.doc_id
        for row in queries.toxicity_scores(spark, folder)
        .filter("predicted = 1")
        .collect()
    }
    non_toxic_texts = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in toxic_ids
    }
    deduped_texts = {
        doc_id: texts[doc_id]
        for doc_id, _, _, is_kept in plain.near_duplicate_components(non_toxic_texts)
        if is_kept
    }
    contaminated_ids = {
        doc_id for doc_id, _ in plain.leaks(deduped_texts, read("benchmark", "text"))
    }
    assert sorted(row.doc_id for row in rows) == sorted(
        deduped_texts.keys() - contaminated_ids
    )
    assert sum(true_labels.get(row.doc_id) == 1 for row in rows) < 0.2 * list(
        true_labels.values()
    ).count(1)
    processor = SentencePieceProcessor(
        model_file=resolve_vocabulary_path(queries.PIECE_MODEL)
    )
    for row in rows:
        assert not plain.high_confidence_spans(
            row.text
        ) and row.piece_ids == processor.encode(row.text or "")
        assert row.text == texts[row.doc_id] or any(map(str.isdigit, texts[row.doc_id]))
