from planara.queries import loading
from tests.support.comparing import assert_rows_equal, covers_queries
from tests.support.geometry import parse_wkt, make_rectangle
from tests.support.tables import box_of


@covers_queries(loading.wkt_table_roundtrip)
def test_wkt_table_roundtrip_is_lossless(rows, plain):
    assert all(wkt.startswith("POLYGON ((") for _, _, wkt, *_ in rows)
    assert_rows_equal(
        [
            (line_id, piece, parse_wkt(wkt), *rest)
            for line_id, piece, wkt, *rest in rows
        ],
        [
            (
                row.line_id,
                row.piece,
                [row.rings],
                row.payload,
                row.n_rings,
                row.n_vertices,
            )
            for row in plain.coverage
        ],
    )


@covers_queries(loading.csv_to_wkt_export)
def test_wkt_export_preserves_vertices(rows, plain):
    expected = [
        *(
            ("landmark_lines", row.line_id, "POINT", [(row.x, row.y)], 1)
            for row in plain.landmarks
        ),
        *(
            ("road_lines", row.line_id, "LINESTRING", row.path, len(row.path))
            for row in plain.roads
        ),
        *(
            ("box_lines", row.line_id, "POLYGON", [make_rectangle(*box_of(row))], 5)
            for row in plain.boxes
        ),
        *(
            ("zone_lines", row.line_id, "POLYGON", [row.rings], len(row.rings[0]))
            for row in plain.zones
        ),
    ]
    assert all(wkt.startswith(f"{geom_type} (") for _, _, geom_type, wkt, _ in rows)
    assert_rows_equal(
        [(*key, parse_wkt(wkt), n_vertices) for *key, wkt, n_vertices in rows], expected
    )
