"""Readers that load the standard tables of a data folder as geometry collections."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from planara.jobs.warehouse import EDIT_SCHEMA
from planara.operators.collections import select_attributes
from planara.plans.staging import scratch_folder
from planara.sources import probes, swaths
from planara.sources.lines import Source, ensure_parallelism
from planara.sources.loading import load
from planara.sources.wkt import from_wkt

SCHEMAS = {
    "stored_shapes": "shape_id bigint, wkt string, payload int",
    "shape_edits": EDIT_SCHEMA,
    "districts": "district_id bigint, district_name string, wkt string",
    "swath_granules": swaths.GRANULE_SCHEMA,
    "swath_cells": swaths.CELL_SCHEMA,
    "probe_points": probes.PROBE_SCHEMA,
}

# Tables that store text files as one row per line, mapped to their line format.
LINE_TABLES = {
    "coverage_lines": "wkt",
    "zone_lines": "polygons",
    "landmark_lines": "points",
    "box_lines": "rectangles",
    "road_lines": "paths",
}


@dataclass(frozen=True)
class Tables:
    """Reader for a folder with one ``<name>.parquet`` per table. Collections include only the requested attributes."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def source(self, name: str, offset: int = 0) -> Source:
        return Source(self.path(name), "parquet", offset=offset)

    def inputs(self, *names: str) -> dict[str, tuple[Source, str]]:
        return {name: (self.source(name), LINE_TABLES[name]) for name in names}

    def output(self, name: str) -> str:
        """Return a new scratch folder for a query's output."""
        return scratch_folder(self.spark, name)

    def collection(self, name: str, *attributes: str) -> DataFrame:
        return select_attributes(
            load(self.spark, self.source(name), LINE_TABLES[name]), *attributes
        )

    def coverage(self, *attributes: str) -> DataFrame:
        return self.collection("coverage_lines", "line_id AS window_id", *attributes)

    def zones(self) -> DataFrame:
        return self.collection("zone_lines", "line_id AS zone_id")

    def landmarks(self, *attributes: str) -> DataFrame:
        return self.collection("landmark_lines", "line_id AS landmark_id", *attributes)

    def boxes(self) -> DataFrame:
        return self.collection("box_lines", "line_id AS box_id")

    def roads(self) -> DataFrame:
        return self.collection("road_lines", "line_id AS road_id")

    def shape_texts(self) -> DataFrame:
        return ensure_parallelism(self.table("stored_shapes"), "shape_id")

    def edits(self) -> DataFrame:
        return ensure_parallelism(self.table("shape_edits"), "edit_id")

    def shapes(self, *attributes: str) -> DataFrame:
        return select_attributes(from_wkt(self.shape_texts()), "shape_id", *attributes)

    def districts(self, *attributes: str) -> DataFrame:
        return select_attributes(
            from_wkt(self.table("districts")), "district_id", *attributes
        )

    def deliveries(self) -> DataFrame:
        """Return the probes with a valid position, including duplicate deliveries."""
        return probes.filter_valid_positions(self.table("probe_points"))

    def probes(self, *attributes: str) -> DataFrame:
        """Return the deduplicated probes with a valid position."""
        return probes.deduplicate_probes(self.deliveries(), *attributes)

    def scenes(self) -> tuple[DataFrame, DataFrame]:
        """Return the satellite scene cells and the granule index."""
        return self.table("swath_cells"), self.table("swath_granules")

    def listed_cells(self) -> DataFrame:
        return swaths.listed(*self.scenes())
