"""Incrementally updated Parquet tables that tolerate interrupted or retried batches."""

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from planara.files import HadoopFileSystem
from planara.functions.literals import Sql
from planara.plans.skew import lookup
from planara.plans.staging import mark_recomputable, stage, stage_measured
from planara.sinks.tables import write_with_metrics, write_table


class BatchLog:
    """An append-only table partitioned by batch ID. A retried batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return a DataFrame that reads the written files."""
        return write_table(rows.to(self._schema), f"{self._path}/batch={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        if before == 0 or not HadoopFileSystem(self._spark).exists(self._path):
            return _read_parquet(self._spark, self._schema, [])
        df = _read_parquet(
            self._spark,
            StructType(list(self._schema)).add("batch", "long"),
            [self._path],
        )
        return (df if before is None else df.filter(f"batch < {before}")).drop("batch")


class DailyLog:
    """An append-only table partitioned by ``day``. Reads list only the requested partitions.

    Appends are not idempotent: a retried batch writes its rows again, so readers must tolerate duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)

    def append(self, rows: DataFrame, order: Sequence[str]) -> None:
        rebalanced_df = (
            rows.to(self._schema)
            .selectExpr("*", "day AS folder")
            .hint("rebalance", "folder")
        )
        rebalanced_df.sortWithinPartitions("folder", *order).write.mode(
            "append"
        ).partitionBy("folder").parquet(self._path)

    def read(self, days: Collection[int]) -> DataFrame:
        paths = (f"{self._path}/folder={day}" for day in days)
        return _read_parquet(
            self._spark,
            self._schema,
            list(filter(HadoopFileSystem(self._spark).exists, paths)),
        )


class RevisedTable:
    """A merge-on-read table made of a large immutable base and smaller deltas. Supports one writer at a time.

    ``deduplicate`` selects the latest record for each ``key``. Each upsert writes only a delta. Once the deltas exceed
    a set fraction of the base, they are compacted into a new base; until then, they are compacted into a single delta
    whenever there are too many.
    """

    _SHARE_WORTH_FOLDING, _MOST_FOLDERS = 0.25, 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        deduplicate: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._key = key
        self._newest = deduplicate
        self._files = HadoopFileSystem(spark)
        self.version = _latest_version(self._files, path)
        # Row count of each active directory, starting with the base.
        self._sizes = (
            json.loads(self._files.read(_manifest_path(path, self.version)))
            if self.version >= 0
            else {}
        )

    def create(self, get_initial_rows: Callable[[], DataFrame]) -> None:
        """Write the initial base if the table does not exist yet."""
        if self.version < 0:
            self._publish([], get_initial_rows())

    def read(self) -> DataFrame:
        """Read the current snapshot. The base is not shuffled as long as the delta keys can be broadcast."""
        base_dir, *delta_dirs = self._sizes
        if not delta_dirs:
            return self._rows([base_dir])
        delta_df = self._rows(delta_dirs)
        unchanged_df = lookup(
            self._rows([base_dir]),
            delta_df.select(self._key).distinct(),
            [self._key],
            "left_anti",
        )
        return unchanged_df.union(self._newest(delta_df))

    def revise(self, rows: DataFrame) -> None:
        """Upsert rows, which may arrive out of order. Rows superseded by the base have no effect."""
        base_dir, *delta_dirs = self._sizes
        if (
            sum(map(self._sizes.get, delta_dirs))
            > self._SHARE_WORTH_FOLDING * self._sizes[base_dir]
        ):
            self._publish([], self.read())
        elif len(delta_dirs) >= self._MOST_FOLDERS:
            self._publish([base_dir], self._newest(self._rows(delta_dirs)))
        rows = stage(rows.to(self._schema))
        active_dirs = list(self._sizes)
        matched_df = lookup(
            self._rows(active_dirs[:1]),
            rows.select(self._key).distinct(),
            [self._key],
            "left_semi",
        )
        self._publish(active_dirs, self._newest(rows.union(matched_df)))

    def _publish(self, retained_dirs: list[str], rows: DataFrame) -> None:
        version_dir = f"version-{self.version + 1:010d}"
        metrics = write_with_metrics(
            rows.to(self._schema), f"{self._path}/{version_dir}", n_rows="count(*)"
        )
        row_counts = {name: self._sizes[name] for name in retained_dirs} | {
            version_dir: metrics["n_rows"]
        }
        self._files.publish(
            _manifest_path(self._path, self.version + 1),
            json.dumps(row_counts).encode(),
        )
        self.version, self._sizes = self.version + 1, row_counts

    def _rows(self, dir_names: list[str]) -> DataFrame:
        return mark_recomputable(
            _read_parquet(
                self._spark,
                self._schema,
                [f"{self._path}/{name}" for name in dir_names],
            )
        )


class MergedTable:
    """A copy-on-write table whose updates rewrite only the affected partitions. Supports one writer at a time.

    ``part`` is a SQL expression for the integer partition key. An update writes its partitions to a new directory, then
    commits a small manifest that maps every partition to its current directory. Updates are therefore atomic for
    readers. No files are ever deleted, so earlier versions remain readable.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, part: Sql):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._part = part
        self._files = HadoopFileSystem(spark)
        self.version = _latest_version(self._files, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "MergedTable":
        """Open an existing table, using the schema and partition expression from its latest manifest."""
        fs = HadoopFileSystem(spark)
        if (version := _latest_version(fs, path)) < 0:
            raise FileNotFoundError(f"no table has been published in {path}")
        manifest = json.loads(fs.read(_manifest_path(path, version)))
        return cls(spark, path, manifest["schema"], manifest["part"])

    def read(
        self, partitions: Collection[int] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the latest snapshot or an earlier ``version``, optionally limited to the given partitions."""
        partition_versions = self._holders(self.version if version is None else version)
        paths = [
            f"{self._folder(v)}/part={part}"
            for part, v in partition_versions.items()
            if partitions is None or part in partitions
        ]
        return _read_parquet(self._spark, self._schema, paths)

    def create(self, get_initial_rows: Callable[[], DataFrame]) -> None:
        """Write the initial version if the table does not exist yet."""
        if self.version < 0:
            self.replace((), get_initial_rows(), 0)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to the union of their rows and ``changes``.

        Versions that are already committed are skipped, so passing the batch ID makes the merge idempotent.
        """
        version = self.version + 1 if version is None else version
        if version <= self.version:
            return
        df, partitions = changes.to(self._schema), []
        if self.version >= 0:
            df, metrics = stage_measured(df, parts=f"collect_set({self._part})")
            partitions = metrics["parts"]
            df = df.unionByName(self.read(partitions))
        self.replace(partitions, merge_fn(df), version)

    def replace(
        self, partitions: Collection[int], rows: DataFrame, version: int
    ) -> None:
        """Commit a version in which ``rows`` overwrite the given partitions and every partition they belong to."""
        version_dir = self._folder(version)
        write_table(
            rows.to(self._schema).selectExpr("*", f"bigint({self._part}) AS part"),
            version_dir,
            folders=["part"],
        )
        written = [
            int(name.removeprefix("part="))
            for name in self._files.names_in(version_dir)
            if name.startswith("part=")
        ]
        retained = {
            part: v
            for part, v in self._holders(self.version).items()
            if part not in partitions
        }
        partition_versions = retained | dict.fromkeys(written, version)
        manifest = {
            "schema": self._schema.toDDL(),
            "part": self._part,
            "holders": partition_versions,
        }
        self._files.publish(
            _manifest_path(self._path, version), json.dumps(manifest).encode()
        )
        self.version = version

    def _holders(self, version: int) -> dict[int, int]:
        """Map each partition to the version whose directory contains its data."""
        if version < 0:
            return {}
        manifest = json.loads(self._files.read(_manifest_path(self._path, version)))
        if manifest["part"] != self._part:
            raise ValueError(
                f"{self._path} is divided by {manifest['part']}, not by {self._part}"
            )
        return {int(part): v for part, v in manifest["holders"].items()}

    def _folder(self, version: int) -> str:
        return f"{self._path}/version-{version:010d}"


def _manifest_path(table_path: str, version: int) -> str:
    return f"{table_path}/manifests/{version:010d}.json"


def _latest_version(fs: HadoopFileSystem, table_path: str) -> int:
    names = fs.names_in(f"{table_path}/manifests")
    return max(
        (int(name.removesuffix(".json")) for name in names if name.endswith(".json")),
        default=-1,
    )


def _read_parquet(
    spark: SparkSession, schema: StructType, paths: list[str]
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.range(0).limit(0).select().to(schema)
    )
