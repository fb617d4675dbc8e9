"""File-based streaming sources, processed in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from planara.files import HadoopFileSystem
from planara.functions.literals import is_in
from planara.plans.staging import stage_measured
from planara.sinks.incremental import DailyLog


@dataclass(frozen=True)
class Feed:
    """A streaming source backed by a directory of incoming files or by a single file.

    By default a job processes the available files and returns. With an ``interval``, such as ``"1 minute"``, it polls
    for new files until it is stopped.
    """

    location: str
    format: Literal["parquet", "text"] = "parquet"
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        # The file source requires a directory or a glob, so address a single file with a glob that matches only it.
        path = (
            f"{self.location[:-1]}[{self.location[-1]}]"
            if HadoopFileSystem(spark).is_file(self.location)
            else self.location
        )
        return spark.readStream.load(
            path, self.format, schema, maxFilesPerTrigger=self.files_per_batch
        )

    def run(
        self,
        stream: DataFrame,
        output: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` on each micro-batch, resuming from the checkpoint under ``output``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        query = writer.option("checkpointLocation", f"{output}/progress").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


class ProbeDeduplicator:
    """Deduplicates probes across the micro-batches of a stream.

    A redelivered probe keeps its original arrival time. Seen IDs are partitioned by arrival day and sorted by arrival
    hour, so each batch reads only the partitions and row groups for the days and hours it contains.
    """

    _HOUR = "unix_date(date(arrived_at)) * 24L + hour(arrived_at)"

    def __init__(self, spark: SparkSession, output: str):
        self._seen = DailyLog(
            spark,
            f"{output}/seen",
            "day bigint, hour bigint, point_id bigint, batch bigint",
        )

    def admit(self, probes: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's distinct, previously unseen probes and mark them as seen for later batches."""
        hourly_df = probes.selectExpr(
            "* EXCEPT (arrived_at)", f"coalesce({self._HOUR}, 0) AS hour"
        )
        deduped_df, stats = stage_measured(
            hourly_df.dropDuplicates(["point_id"]), hours="collect_set(hour)"
        )
        seen_df = self._seen.read({hour // 24 for hour in stats["hours"]})
        seen_df = seen_df.filter(
            f"batch < {batch_id} AND {is_in('hour', stats['hours'])}"
        )
        self._seen.append(
            deduped_df.selectExpr(
                "*", "floor(hour / 24) AS day", f"{batch_id} AS batch"
            ),
            order=["hour"],
        )
        return deduped_df.drop("hour").join(
            seen_df.select("point_id").distinct(), "point_id", "left_anti"
        )
