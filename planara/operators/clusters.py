"""Grid-based DBSCAN clustering, following Gan and Tao, "DBSCAN revisited" (2015).

Cells are small enough that any two points in the same cell are neighbours. Every point in a dense cell is therefore
a core point with no distance checks, and clusters are connected components of cells. Point pairs are enumerated only
around sparse cells, so the cost of a hotspot is linear in its size.
"""

from itertools import product

from pyspark.sql import DataFrame

from planara.functions.boxes import Box
from planara.functions.literals import Sql, double, inline_int_rows
from planara.functions.measures import squared_distance, squared_box_distance
from planara.operators.collections import group_by_geometry
from planara.operators.components import connected_components
from planara.operators.distance import distance_join
from planara.plans.frames import named, union_all
from planara.plans.skew import lookup, measure
from planara.plans.staging import stage, stage_measured
from planara.session import task_rows

# A cell is 0.7 radii wide: its diagonal is just below the radius, and neighbours are at most two cells apart.
_CELL_SIZE_FACTOR = 0.7
_FORWARD_CELL_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=2) if offset > (0, 0)
]
_CELL_KEY = ["cx", "cy"]
_MEMBER_COLUMNS = ["patch", "site", "x", "y"]
_PARTS_PER_AXIS = 4
# Beyond this index, rounding could put non-neighbouring points in the same cell, so each position gets its own cell.
_MAX_CELL_INDEX = 2**40
_OUT_OF_RANGE_CX = 2**50


def density_clusters(
    points: DataFrame, key: str, radius: float, min_points: int
) -> DataFrame:
    """Run DBSCAN and return each point's ``role`` (``core``, ``border`` or ``noise``) and ``cluster_id``.

    A core point has at least ``min_points`` within ``radius``, including itself. Connected core points form a cluster
    whose id is their minimum ``key``. A border point takes the minimum cluster id among its core neighbours.
    """
    points = stage(points.select(key, "x", "y"))
    sites = _distinct_sites(points, key, radius * _CELL_SIZE_FACTOR, min_points)
    is_out_of_range = f"cx = {_OUT_OF_RANGE_CX} AS is_remote"
    sparse_sites = sites.filter("is_crowded IS NULL").selectExpr(
        "site AS sparse_site", is_out_of_range, "x", "y"
    )
    sparse_neighbours = stage(
        distance_join(sparse_sites, sites, radius).select(
            "sparse_site", "is_remote", "site", "n_copies"
        )
    )
    non_core_sites = (
        sparse_neighbours.groupBy("sparse_site")
        .agg(*named(is_thin=f"sum(n_copies) < {min_points}"))
        .filter("is_thin")
    )
    sites = stage(
        sites.join(
            non_core_sites.withColumnRenamed("sparse_site", "site"), "site", "left"
        )
    )

    core_sites = sites.filter("is_thin IS NULL")
    cell_clusters = _cluster_cells(
        core_sites, sparse_neighbours.filter("is_remote"), radius
    )
    core_clusters = measure(
        lookup(core_sites, cell_clusters, _CELL_KEY).select("site", "cluster_id")
    )
    neighbour_clusters = lookup(sparse_neighbours, core_clusters, ["site"]).selectExpr(
        "sparse_site AS site", "cluster_id"
    )
    cluster_ids = (
        neighbour_clusters.unionByName(core_clusters.rows)
        .groupBy("site")
        .agg(*named(cluster_id="min(cluster_id)"))
    )
    members = sites.join(cluster_ids, "site").select("x", "y", "is_thin", "cluster_id")
    role_expr = "CASE WHEN cluster_id IS NULL THEN 'noise' WHEN is_thin THEN 'border' ELSE 'core' END AS role"
    return lookup(points, members, ["x", "y"], "left").selectExpr(
        key, role_expr, "cluster_id"
    )


def _distinct_sites(
    points: DataFrame, key: str, cell_size: float, min_points: int
) -> DataFrame:
    """Deduplicate positions and assign grid cells. ``is_crowded`` flags in-range cells with at least ``min_points``."""
    size = double(cell_size)
    is_out_of_range = f"greatest(abs(x), abs(y)) / {size} > {_MAX_CELL_INDEX}"
    cell_exprs = (
        f"IF({is_out_of_range}, {_OUT_OF_RANGE_CX}, floor(x / {size})) AS cx",
        f"IF({is_out_of_range}, site, floor(y / {size})) AS cy",
    )
    sites = stage(
        group_by_geometry(points, site=f"min({key})").selectExpr("*", *cell_exprs)
    )
    cells = (
        sites.filter(f"NOT {is_out_of_range}")
        .groupBy(*_CELL_KEY)
        .agg(*named(is_crowded=f"sum(n_copies) >= {min_points}"))
    )
    return stage(lookup(sites, cells.filter("is_crowded"), _CELL_KEY, "left"))


def _cluster_cells(
    core_sites: DataFrame, out_of_range_pairs: DataFrame, radius: float
) -> DataFrame:
    """Return the ``cluster_id`` of each cell that contains core points."""
    cells = stage(
        core_sites.groupBy(*_CELL_KEY).agg(
            *named(node="min(site)", summary=_patch_summary_expr())
        )
    )
    links = _cell_links(cells, core_sites, radius)
    if not out_of_range_pairs.isEmpty():
        nodes = lookup(core_sites, cells.select(*_CELL_KEY, "node"), _CELL_KEY).select(
            "site", "node"
        )
        out_of_range_links = out_of_range_pairs.join(nodes, "site").join(
            nodes.toDF("sparse_site", "other"), "sparse_site"
        )
        links = links.union(out_of_range_links.select("node", "other"))
    labelled = stage(connected_components(cells.select(*_CELL_KEY, "node"), links))
    clusters = labelled.groupBy("component").agg(*named(cluster_id="min(node)"))
    return lookup(labelled, clusters, ["component"]).select(*_CELL_KEY, "cluster_id")


def _patch_summary_expr() -> Sql:
    """Return the aggregate expression for a patch's bounding box, extreme points and site count."""
    extremes = ", ".join(
        f"{agg_func}(struct(x, y), {axis})"
        for agg_func in ("min_by", "max_by")
        for axis in "xy"
    )
    bounds = ", ".join(
        f"{bound} AS {name}" for name, bound in Box.point().overall().items()
    )
    return f"struct({bounds}, array_distinct(array({extremes})) AS extremes, count(*) AS n_sites)"


def _cell_links(cells: DataFrame, core_sites: DataFrame, radius: float) -> DataFrame:
    """Return the pairs of cells that have neighbouring core points.

    Each cell starts as a single patch (group of sites). Bounding boxes and extreme points resolve most patch pairs,
    and small pairs are compared point by point. The rest are subdivided, and most of the resulting pairs are then
    pruned by distance.
    """
    within_radius = f"<= {double(radius * radius)}"
    boxes_in_range = f"{squared_box_distance(Box.named('summary.'), Box.named('other_summary.'))} {within_radius}"
    extremes_in_range = f"""exists(summary.extremes, _one -> exists(other_summary.extremes, _other ->
        {squared_distance("_one.x", "_one.y", "_other.x", "_other.y")} {within_radius}))"""
    is_large = f"double(summary.n_sites) * other_summary.n_sites > {task_rows(core_sites.sparkSession)}"
    other_cells = cells.selectExpr(
        "cx AS other_cx", "cy AS other_cy", "node AS other", "summary AS other_summary"
    )
    pairs = (
        cells.selectExpr("*", inline_int_rows(_FORWARD_CELL_OFFSETS, "dx", "dy"))
        .selectExpr(
            *cells.columns, "cx + dx AS other_cx", "try_add(cy, dy) AS other_cy"
        )
        .join(other_cells, ["other_cx", "other_cy"])
        .selectExpr(
            "node",
            "other",
            "node AS patch",
            "other AS other_patch",
            "summary",
            "other_summary",
        )
    )
    members = lookup(
        core_sites, cells.selectExpr(*_CELL_KEY, "node AS patch"), _CELL_KEY
    ).select(*_MEMBER_COLUMNS)
    links = []
    while True:
        candidates = pairs.filter(boxes_in_range).selectExpr(
            "*", f"{extremes_in_range} AS is_linked"
        )
        candidates, stats = stage_measured(
            candidates, n_large=f"count_if(NOT is_linked AND {is_large})"
        )
        linked_pairs = candidates.filter("is_linked").select("node", "other")
        small_pairs = candidates.filter(f"NOT (is_linked OR {is_large})")
        links += [linked_pairs, _links_by_points(small_pairs, members, within_radius)]
        if not stats["n_large"]:
            return union_all(links)
        pairs, members = _subdivide_patches(
            stage(
                candidates.filter(is_large).join(
                    linked_pairs, ["node", "other"], "left_anti"
                )
            ),
            members,
        )


def _links_by_points(
    pairs: DataFrame, members: DataFrame, within_radius: Sql
) -> DataFrame:
    """Find links by semi-joining the points near the other patch's bounding box against that patch's points."""
    candidates = lookup(members, pairs.drop("summary"), ["patch"])
    candidates = candidates.filter(
        f"{squared_box_distance(Box.point(), Box.named('other_summary.'))} {within_radius}"
    ).drop("other_summary")
    is_neighbour = f"{squared_distance('x', 'y', 'other_x', 'other_y')} {within_radius}"
    return lookup(
        candidates,
        _with_other_prefix(members),
        ["other_patch"],
        "left_semi",
        is_neighbour,
    ).select("node", "other")


def _subdivide_patches(
    pairs: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split each paired patch's bounding box into equal parts, and return the sub-patch pairs and their members."""
    buckets = (
        f"width_bucket({axis}, summary.min{axis}, summary.max{axis}, {_PARTS_PER_AXIS})"
        for axis in "xy"
    )
    # width_bucket returns null for a zero-width box, so all of its points go to the last bucket.
    part_expr = f"array({', '.join(f'least({bucket}, {_PARTS_PER_AXIS})' for bucket in buckets)})"
    parents = pairs.select("patch", "summary").union(
        pairs.select("other_patch", "other_summary")
    )
    members = lookup(members, parents.dropDuplicates(["patch"]), ["patch"])
    members = stage(
        members.selectExpr("patch AS parent", f"{part_expr} AS part", "site", "x", "y")
    )
    subpatches = stage(
        members.groupBy("parent", "part").agg(
            *named(patch="min(site)", summary=_patch_summary_expr())
        )
    )
    pairs = pairs.selectExpr(
        "node", "other", "patch AS parent", "other_patch AS other_parent"
    )
    pairs = pairs.join(subpatches.drop("part"), "parent").join(
        _with_other_prefix(subpatches.drop("part")), "other_parent"
    )
    members = lookup(members, subpatches.drop("summary"), ["parent", "part"]).select(
        *_MEMBER_COLUMNS
    )
    return pairs.drop("parent", "other_parent"), members


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))
