SELECT line_id, CASE WHEN len(fields) < 4 THEN 'short' WHEN minx IS NULL THEN 'not_number' ELSE 'ok' END AS status,
    minx, miny, maxx, maxy
FROM delimited_lines LEFT JOIN boxes USING (source, line_id)
WHERE source = 'box_lines'
