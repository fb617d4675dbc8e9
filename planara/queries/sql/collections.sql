-- The geometries of the standard tables. A vertex is a list [x, y].
WITH delimited_lines AS NOT MATERIALIZED (
    SELECT source, line_id, file_name,
        string_split(rtrim(line_text, ','), ',') AS fields,
        [try_cast(regexp_extract(field, '^[ \t]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[ \t]*$', 1) AS DOUBLE)
            FOR field IN fields] AS decimals,
        [CASE WHEN isfinite(value) THEN value END FOR value IN decimals] AS numbers
    FROM (
        SELECT 'zone_lines' AS source, * FROM zone_lines
        UNION ALL SELECT 'road_lines', * FROM road_lines
        UNION ALL SELECT 'box_lines', * FROM box_lines
        UNION ALL SELECT 'landmark_lines', * FROM landmark_lines
    )
),
vertex_lists AS NOT MATERIALIZED (
    SELECT source, line_id, file_name,
        [numbers[i : i + 1] FOR i IN range(1, len(numbers), 2)] AS path,
        list_min([v[1] FOR v IN path]) AS minx, list_min([v[2] FOR v IN path]) AS miny,
        list_max([v[1] FOR v IN path]) AS maxx, list_max([v[2] FOR v IN path]) AS maxy
    FROM delimited_lines
    WHERE list_count(numbers) = len(numbers) AND len(numbers) % 2 = 0
),
roads AS (SELECT * FROM vertex_lists WHERE source = 'road_lines' AND len(path) >= 2),
zones AS (
    SELECT *, path[1] != path[-1] AS was_open, [if(was_open, list_append(path, path[1]), path)] AS rings
    FROM vertex_lists
    WHERE source = 'zone_lines' AND len(rings[1]) >= 4
),
boxes AS (
    SELECT source, line_id, file_name,
        least(numbers[1], numbers[3]) AS minx, least(numbers[2], numbers[4]) AS miny,
        greatest(numbers[1], numbers[3]) AS maxx, greatest(numbers[2], numbers[4]) AS maxy
    FROM delimited_lines
    WHERE source = 'box_lines' AND list_count(numbers[1 : 4]) = 4
),
landmarks AS (
    SELECT line_id, numbers[1] AS x, numbers[2] AS y, nullif(lower(trim(fields[3], ' ' || chr(9))), '') AS kind
    FROM delimited_lines
    WHERE source = 'landmark_lines' AND list_count(numbers[1 : 2]) = 2
),
coverage_fields AS NOT MATERIALIZED (
    SELECT *, string_split(rtrim(line_text, ';'), ';') AS fields,
        if(len(fields) > 1, try_cast(regexp_extract(fields[-1], '^[ \t]*([+-]?\d+)[ \t]*$', 1) AS INTEGER), NULL)
            AS payload
    FROM coverage_lines
),
wkt_texts AS NOT MATERIALIZED (
    SELECT *,
        nullif(upper(regexp_extract(wkt, '^[ \t]*([A-Za-z]*)', 1)), '') AS geom_type,
        regexp_replace(regexp_replace(wkt, '^[ \t]*[A-Za-z]*', ''), '[ \t]+', ' ', 'g') AS spaced,
        regexp_replace(spaced, ' ?([(),]) ?', '\1', 'g') AS body,
        if(geom_type = 'POLYGON', '(' || body || ')', body) AS nested
    FROM (
        SELECT 'coverage_lines' AS source, line_id AS id, file_name, fields[1] AS wkt, payload FROM coverage_fields
        UNION ALL SELECT 'stored_shapes', shape_id, NULL, wkt, payload FROM stored_shapes
        UNION ALL SELECT DISTINCT 'shape_edits', edit_id, NULL, wkt, payload FROM shape_edits
        UNION ALL SELECT 'districts', district_id, NULL, wkt, NULL FROM districts
    )
),
wkt_numbers AS NOT MATERIALIZED (
    SELECT *,
        [[[[try_cast(number AS DOUBLE) FOR number IN string_split(vertex, ' ')]
            FOR vertex IN string_split(ring, ',')]
            FOR ring IN string_split(piece, '),(')]
            FOR piece IN string_split(nested[4 : -4], ')),((')] AS pieces
    FROM wkt_texts
),
wkt_rows AS NOT MATERIALIZED (
    SELECT *, coalesce(
        geom_type IN ('POLYGON', 'MULTIPOLYGON')
        AND regexp_full_match(nested, '\(\(\([-+.0-9eE (),]*\)\)\)')
        AND list_bool_and([len(ring) >= 4 AND ring[1] = ring[-1] FOR ring IN flatten(pieces)])
        AND list_bool_and([coalesce(len(v) = 2 AND isfinite(v[1]) AND isfinite(v[2]), false)
            FOR v IN flatten(flatten(pieces))]),
        false) AS is_good
    FROM wkt_numbers
),
wkt_polygons AS NOT MATERIALIZED (
    SELECT *, len(rings)::INTEGER AS n_rings, len(flatten(rings))::INTEGER AS n_vertices,
        list_min([v[1] FOR v IN flatten(rings)]) AS minx, list_min([v[2] FOR v IN flatten(rings)]) AS miny,
        list_max([v[1] FOR v IN flatten(rings)]) AS maxx, list_max([v[2] FOR v IN flatten(rings)]) AS maxy
    FROM (
        SELECT source, id, file_name, payload,
            (generate_subscripts(pieces, 1) - 1)::INTEGER AS piece, unnest(pieces) AS rings
        FROM wkt_rows
        WHERE is_good
    )
),
coverage AS (SELECT id AS line_id, * FROM wkt_polygons WHERE source = 'coverage_lines' AND payload IS NOT NULL),
probes AS (SELECT DISTINCT * FROM probe_points WHERE abs(x) <= 180 AND abs(y) <= 90),
granules AS (SELECT DISTINCT granule_id, acquired_at FROM swath_granules),
listed_cells AS (SELECT DISTINCT * FROM swath_cells JOIN granules USING (granule_id)),
located_cells AS (SELECT *, lon AS x, lat AS y FROM listed_cells WHERE abs(lon) <= 180 AND abs(lat) <= 90)
