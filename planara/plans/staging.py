"""Materialize intermediate results so they are computed once and survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse
from weakref import WeakSet

from pyspark.sql import DataFrame, Observation, SparkSession

from planara.functions.literals import Sql
from planara.plans.frames import named

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Dictionary encoding does not help with coordinates, hashes or text, and nothing depends on the _SUCCESS marker.
_STORE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
_folder_lock = threading.Lock()
_staged_frames: WeakSet[DataFrame] = WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        configured_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if current_dir and (
            not configured_dir
            or urlparse(configured_dir).path.rstrip("/") in current_dir
        ):
            return current_dir
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {_CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="planara-"))
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def stage(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame unless it is already staged."""
    if frame not in _staged_frames:
        shared_folder(frame.sparkSession)
        frame = frame.checkpoint()
        _staged_frames.add(frame)
    return frame


def store(frame: DataFrame) -> DataFrame:
    """Stage a DataFrame as Parquet: more overhead than a checkpoint, but much smaller and allows column pruning."""
    if frame not in _staged_frames:
        spark = frame.sparkSession
        path = scratch_folder(spark, "stored")
        with _shuffle_cleanup(spark):
            frame.write.options(**_STORE_OPTIONS).parquet(path)
        frame = spark.read.schema(frame.schema).parquet(path)
        _staged_frames.add(frame)
    return frame


def stage_measured(
    frame: DataFrame, **aggregates: Sql
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    return _materialize_with_metrics(stage, frame, aggregates)


def store_measured(
    frame: DataFrame, **aggregates: Sql
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage a DataFrame as Parquet and compute aggregate metrics in the same pass."""
    return _materialize_with_metrics(store, frame, aggregates)


def mark_recomputable(frame: DataFrame) -> DataFrame:
    """Skip staging for a DataFrame that is cheap to recompute, such as a projection over a file scan."""
    _staged_frames.add(frame)
    return frame


def _materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame],
    frame: DataFrame,
    aggregates: dict[str, Sql],
) -> tuple[DataFrame, dict[str, Any]]:
    if frame in _staged_frames:
        return frame, frame.agg(*named(**aggregates)).first().asDict()
    observation = Observation()
    return (
        materialize(frame.observe(observation, *named(**aggregates))),
        observation.get,
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after writes, unless the session configures it explicitly."""
    if spark.conf.get(_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEANUP_SETTING)
