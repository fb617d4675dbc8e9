SELECT file_name, count(DISTINCT line_id) AS n_lines,
    count(*) FILTER (starts_with(line_text, 'WKT')) AS n_headers,
    count(*) FILTER (piece IS NULL AND NOT starts_with(line_text, 'WKT')) AS n_bad,
    count(piece) AS n_polygons,
    min(minx) AS minx, min(miny) AS miny, max(maxx) AS maxx, max(maxy) AS maxy
FROM coverage_lines LEFT JOIN coverage USING (file_name, line_id)
GROUP BY file_name
