"""From raw documents to training tokens: drop toxic, duplicate and contaminated documents, redact PII, and tokenize.

Each stage takes a SparkSession, the output of the previous stage, and the directory of input tables. All but the last
preserve their input columns, regardless of column names. Null and empty texts pass every filter and encode to zero
tokens, texts are never truncated, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planara.llm.contamination import drop_contaminated
from planara.llm.merging import resolve_vocabulary_path
from planara.llm.near_duplicates import drop_near_duplicates
from planara.llm.personal_data import train_span_models, redact
from planara.llm.pieces import encode_pieces, load_piece_model
from planara.llm.queries import PIECE_MODEL, table, train_toxicity_model
from planara.llm.toxicity import drop_toxic
from planara.plans.staging import store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Duplicate rows are all kept or all dropped."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data by marks such as ``[EMAIL]`` in every row that has any, and update its ``n_chars``."""
    return redact(docs, train_span_models(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into ``piece_ids`` and ``n_pieces``, overwriting any existing columns with those names."""
    encoded_df = encode_pieces(
        docs, load_piece_model(resolve_vocabulary_path(PIECE_MODEL))
    )
    return encoded_df.withColumn("n_pieces", F.size("piece_ids").cast("bigint"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
