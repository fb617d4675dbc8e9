"""Queries that impute missing values. A 20% holdout of the known values is also predicted to evaluate accuracy."""

from pyspark.sql import DataFrame, SparkSession

from planara.functions.text import trim_blanks
from planara.models.gap_fill import fill_gaps
from planara.models.labels import predict_labels
from planara.models.signal import predict_signal
from planara.plans.staging import stage
from planara.queries.tables import Tables


def signal_level_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the signal level of unlabelled and holdout probes."""
    tables = Tables(spark, folder)
    predictions = predict_signal(
        tables.probes("payload"),
        tables.coverage("payload"),
        held_out="point_id % 5 = 0",
    )
    return predictions.select("point_id", "payload", "predicted")


def landmark_kind_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the ``kind`` of unlabelled and holdout landmarks."""
    kind_expr = trim_blanks("substring_index(rest, ',', 1)")
    landmarks = stage(
        Tables(spark, folder).landmarks(f"nullif(lower({kind_expr}), '') AS kind")
    )
    is_training = "kind IS NOT NULL AND landmark_id % 5 != 0"
    inference_df = landmarks.filter(f"NOT ({is_training})")
    train_df = landmarks.filter(is_training)
    return predict_labels(inference_df, train_df, "landmark_id", "kind").select(
        "landmark_id", "kind", "predicted"
    )


def swath_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the temperature of cloud-covered cells and of holdout blocks of clear cells that simulate clouds."""
    is_holdout = "(floor(scan_row / 3) + 2 * floor(scan_col / 3)) % 5 = 0"
    return fill_gaps(Tables(spark, folder).listed_cells(), is_holdout)
