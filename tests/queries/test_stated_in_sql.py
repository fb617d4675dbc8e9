"""Tests for queries that have a reference implementation in SQL."""

from planara.queries import grids, joins, loading, shapes, streams
from tests.support.comparing import assert_rows_equal, covers_queries

EXACT_MATCH_QUERIES = [
    loading.wkt_ingest,
    loading.wkt_bad_records,
    loading.wkt_vertices,
    loading.read_point_csv,
    loading.read_rect_csv,
    loading.swath_sample_points,
    loading.custom_mapper_segments,
    loading.load_union,
    loading.stored_shape_load,
    loading.boundary_envelope,
    loading.viewport_filter,
    joins.rect_intersects_join,
    joins.count_by_window,
    joins.point_range_query,
    joins.distance_join,
    joins.knn_query,
    grids.grid_cells,
    grids.quadtree_grid,
    shapes.shape_upsert,
    streams.stream_wkt_ingest,
    streams.stream_swath_composite,
]
APPROX_LENGTH_QUERIES = [loading.read_polygon_csv, loading.read_line_csv]


@covers_queries(*EXACT_MATCH_QUERIES)
def test_matches_reference_sql(rows, plain, query):
    assert_rows_equal(rows, plain.stated(query.__name__))


@covers_queries(*APPROX_LENGTH_QUERIES)
def test_matches_reference_sql_within_tolerance(rows, plain, query):
    assert_rows_equal(rows, plain.stated(query.__name__), tolerance=1e-13)
