SELECT source, id AS source_id, piece, file_name, payload, n_vertices, minx, miny, maxx, maxy
FROM wkt_polygons
WHERE source = 'stored_shapes' OR (source = 'coverage_lines' AND payload IS NOT NULL)
UNION ALL SELECT source, line_id, 0, file_name, NULL, len(rings[1])::INTEGER, minx, miny, maxx, maxy FROM zones
UNION ALL SELECT source, line_id, 0, file_name, NULL, 5, minx, miny, maxx, maxy FROM boxes
