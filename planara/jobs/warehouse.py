"""Maintenance jobs for warehouse tables of ``shape_id``, ``wkt`` and ``payload``: edits, point counts and repair.

For each shape, the valid edit with the latest ``edited_at`` wins, with ties broken by the highest ``edit_id``. Tables
store the winning edit, including deletes, so edits may arrive late, duplicated or split across any number of batches.
"""

from pyspark.sql import DataFrame, SparkSession

from planara.functions import wkt
from planara.functions.vertices import fingerprint
from planara.operators.candidates import index_shapes
from planara.operators.collections import group_by_geometry, select_attributes
from planara.operators.joins import spatial_join
from planara.operators.validity import repair_shapes
from planara.plans.concurrency import run_concurrently
from planara.plans.frames import named, union_all
from planara.plans.skew import lookup, top_per_group
from planara.plans.staging import stage
from planara.sinks.incremental import RevisedTable
from planara.sinks.tables import write_table
from planara.sources.wkt import from_wkt

EDIT_SCHEMA = "edit_id bigint, shape_id bigint, edited_at timestamp_ntz, edit_kind string, wkt string, payload int"

_LATEST_EDIT_SCHEMA = "edit_id bigint, edited_at timestamp_ntz"


def get_shape_table(spark: SparkSession, output: str) -> RevisedTable:
    """Return the ``shapes`` table maintained by :func:`merge_edits`, including deleted shapes."""
    schema = f"shape_id bigint, wkt string, payload int, {_LATEST_EDIT_SCHEMA}, edit_kind string"
    return RevisedTable(spark, f"{output}/shapes", schema, "shape_id", _newest)


def get_quarantine_table(spark: SparkSession, output: str) -> RevisedTable:
    """Return the ``rejected_edits`` table maintained by :func:`merge_edits`."""
    return RevisedTable(
        spark,
        f"{output}/rejected_edits",
        f"{EDIT_SCHEMA}, reason string",
        "edit_id",
        _deduplicate_edits,
    )


def get_count_table(spark: SparkSession, output: str) -> RevisedTable:
    """Return the ``counts`` table maintained by :func:`refresh_counts`."""
    schema = f"shape_id bigint, n_points bigint, {_LATEST_EDIT_SCHEMA}"
    return RevisedTable(spark, f"{output}/counts", schema, "shape_id", _newest)


def merge_edits(
    spark: SparkSession, shapes: DataFrame, edits: DataFrame, output: str
) -> DataFrame:
    """Merge edits into the ``shapes`` table, initializing it on the first run, and return the non-deleted shapes.

    Invalid edits are deduplicated and quarantined in the ``rejected_edits`` table with their rejection reason.
    """
    table = get_shape_table(spark, output)
    quarantine = get_quarantine_table(spark, output)
    _, validated_edits = run_concurrently(
        spark,
        lambda: table.create(lambda: shapes),
        lambda: stage(validate_edits(edits)),
    )

    def quarantine_invalid_edits() -> None:
        quarantine.create(lambda: validated_edits.limit(0))
        quarantine.revise(validated_edits.filter("reason IS NOT NULL"))

    run_concurrently(
        spark,
        lambda: table.revise(validated_edits.filter("reason IS NULL")),
        quarantine_invalid_edits,
    )
    return (
        table.read()
        .filter("edit_kind IS DISTINCT FROM 'delete'")
        .select("shape_id", "wkt", "payload", "edit_id")
    )


def refresh_counts(
    spark: SparkSession,
    shapes: DataFrame,
    edits: DataFrame,
    points: DataFrame,
    output: str,
) -> DataFrame:
    """Incrementally update the ``counts`` table of points per shape and return the counts changed by the edits.

    The first run counts points for all shapes; later runs join only the edited shapes. A shape that is missing or has
    invalid WKT has a null count.
    """
    table = get_count_table(spark, output)
    grouped_points, latest_edits = run_concurrently(
        spark,
        lambda: stage(group_by_geometry(points)),
        lambda: stage(_newest(validate_edits(edits).filter("reason IS NULL"))),
    )
    _, upsert_counts = run_concurrently(
        spark,
        lambda: table.create(lambda: _count_points(shapes, grouped_points)),
        lambda: _count_points(
            latest_edits.filter("edit_kind = 'upsert'"), grouped_points
        ),
    )
    old_counts = table.read().selectExpr("shape_id", "n_points AS old_count")
    table.revise(latest_edits.join(upsert_counts, "shape_id", "left"))
    new_counts = (
        table.read()
        .join(latest_edits, "shape_id", "left_semi")
        .selectExpr("shape_id", "n_points AS new_count")
    )
    changed = new_counts.join(old_counts, "shape_id", "left").filter(
        "old_count IS DISTINCT FROM new_count"
    )
    return changed.select("shape_id", "old_count", "new_count")


def repair_table(spark: SparkSession, shapes: DataFrame, output: str) -> DataFrame:
    """Convert each shape with parseable WKT to valid polygons of the same region and write the ``repaired`` table."""
    repaired = repair_shapes(shapes.select("shape_id", "wkt", "payload"))
    return write_table(
        repaired.select("shape_id", "wkt", "area", "payload"), f"{output}/repaired"
    )


def validate_edits(edits: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each edit's rejection reason, or null if the edit is valid."""
    return edits.selectExpr(
        "*",
        f"""CASE
            WHEN shape_id IS NULL THEN 'no_shape'
            WHEN edited_at IS NULL THEN 'no_time'
            WHEN edit_kind = 'delete' THEN NULL
            WHEN edit_kind IS DISTINCT FROM 'upsert' THEN 'unknown_kind'
            WHEN NOT {wkt.has_valid_coordinates(wkt.parse_coordinates("wkt"))} THEN 'geometry' END AS reason""",
    )


def _deduplicate_edits(edits: DataFrame) -> DataFrame:
    return edits.dropDuplicates(["edit_id"])


def _newest(versions: DataFrame) -> DataFrame:
    return top_per_group(
        versions, ["shape_id"], "edited_at DESC NULLS LAST, edit_id DESC", 1
    ).drop("rank")


def _count_points(shapes: DataFrame, grouped_points: DataFrame) -> DataFrame:
    """Return ``n_points`` for each shape with valid WKT. Duplicate WKT is joined once; no point is double-counted."""
    fingerprinted = shapes.selectExpr(
        "shape_id", "wkt", f"{fingerprint('wkt')} AS text"
    )
    indexed_shapes = index_shapes(
        select_attributes(from_wkt(fingerprinted.dropDuplicates(["text"])), "text")
    )
    matches = union_all(
        [
            spatial_join(indexed_shapes, grouped_points).distinct(),
            indexed_shapes.attribute_rows(),
        ]
    )
    counts = matches.groupBy("text").agg(*named(n_points="coalesce(sum(n_copies), 0)"))
    return lookup(fingerprinted.drop("wkt"), counts, ["text"]).drop("text")
