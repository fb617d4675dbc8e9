SELECT line_id AS window_id, count(point_id) AS n_points, count(DISTINCT device_id) AS n_devices
FROM boxes LEFT JOIN (
    SELECT line_id, point_id, device_id FROM boxes JOIN probes ON x BETWEEN minx AND maxx AND y BETWEEN miny AND maxy
) USING (line_id)
GROUP BY line_id
