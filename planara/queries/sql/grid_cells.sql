SELECT source, line_id, piece, cx, cy, cx = floor(minx * 8) AND cy = floor(miny * 8) AS is_first
FROM (
    SELECT *, unnest(generate_series(floor(miny * 8)::BIGINT, floor(maxy * 8)::BIGINT)) AS cy
    FROM (
        SELECT *, unnest(generate_series(floor(minx * 8)::BIGINT, floor(maxx * 8)::BIGINT)) AS cx
        FROM (
            SELECT source, line_id, piece, minx, miny, maxx, maxy FROM coverage
            UNION ALL SELECT source, line_id, 0, minx, miny, maxx, maxy FROM zones
        )
    )
)
