"""Queries that run the corpus operators on a folder containing the ``documents``, ``labels`` and ``benchmark`` tables."""

from pyspark.sql import DataFrame, SparkSession

from planara.functions.literals import Sql
from planara.llm.contamination import find_contamination
from planara.llm.language import identify_language, fit_language_profiles
from planara.llm.licences import scan_licences
from planara.llm.merging import resolve_vocabulary_path
from planara.llm.near_duplicates import near_duplicates
from planara.llm.personal_data import find_personal_data, train_span_models
from planara.llm.pieces import decode_pieces, encode_pieces, load_piece_model
from planara.llm.quality import compute_text_metrics, remove_frequent_lines
from planara.llm.sharding import assign_shards
from planara.llm.token_counts import count_tokens, load_vocabulary
from planara.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
MIN_WORDS = 50
N_SHARDS = 16
# Hold out 20% of the documents from training for model evaluation.
HOLDOUT_FILTER = "crc32(string(doc_id)) % 5 <=> 0"


def table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labels, excluding the holdout set."""
    return fit_toxicity_model(
        table(spark, folder),
        table(spark, folder, "labels").filter(f"NOT ({HOLDOUT_FILTER})"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return near_duplicates(table(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = table(spark, folder)
    predictions = identify_language(
        docs, fit_language_profiles(docs.filter(f"NOT ({HOLDOUT_FILTER})"))
    )
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_FILTER} AS held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return quality metrics and a ``kept`` flag that is false for short, repetitive or mostly boilerplate documents."""
    failure_condition = f"n_words < {MIN_WORDS} OR 2 * n_repeat_words > n_words"
    return remove_frequent_lines(compute_text_metrics(table(spark, folder))).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{failure_condition} AS base_failed",
        f"NOT ({failure_condition} OR depleted) AS kept",
        "n_removed_lines",
        "n_removed_words",
    )


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences detected in each document. The ``base`` columns cover only direct mentions."""
    scanned = scan_licences(table(spark, folder).select("doc_id", "text"))
    return scanned.selectExpr(
        "*", "filter(licences, one -> one.is_mention) AS mentions"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licences.label)), ',') AS labels",
        "coalesce(array_max(licences.score), 0D) AS score",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document; the counts and the digest cover the spans that are certain by rule."""

    def format_spans(column: str) -> Sql:
        return f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = table(spark, folder).select("doc_id", "text")
    detections = find_personal_data(docs, train_span_models(docs))
    return detections.selectExpr(
        "*", "filter(spans, span -> span.is_certain) AS certain"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(certain, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in ("email", "ip", "card", "phone")
        ),
        f"sha2({format_spans('certain')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def document_token_counts(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        table(spark, folder),
        load_vocabulary(resolve_vocabulary_path(BYTE_VOCABULARY, vocabularies)),
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def document_pieces(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they round-trip to the original text."""
    model = load_piece_model(resolve_vocabulary_path(PIECE_MODEL, vocabularies))
    return decode_pieces(encode_pieces(table(spark, folder), model), model).selectExpr(
        "doc_id",
        "bigint(size(piece_ids)) AS n_pieces",
        "piece_ids",
        "decoded = coalesce(text, '') AS round_trip",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and the offsets of its toxic spans."""
    return score_toxicity(
        table(spark, folder), train_toxicity_model(spark, folder)
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_FILTER} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
        "array_join(transform(toxic_spans, span -> concat_ws(':', span.start, span.end)), ',') AS spans",
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, keeping the shards roughly equal in bytes."""
    docs = table(spark, folder).selectExpr(
        "doc_id", "text", "crc32(coalesce(text, '')) AS text_crc32"
    )
    return assign_shards(docs, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and highest similarity."""
    return find_contamination(
        table(spark, folder), table(spark, folder, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(transform(leaks, leak -> string(leak.item_id)), ',') AS item_ids",
        "coalesce(array_max(leaks.similarity), 0D) AS similarity",
        "array_min(leaks.word) AS first_word",
    )
