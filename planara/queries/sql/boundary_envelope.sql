SELECT 'coverage_lines' AS source, count(*) AS n_geometries,
    min(minx) AS minx, min(miny) AS miny, max(maxx) AS maxx, max(maxy) AS maxy
FROM coverage
UNION ALL SELECT 'zone_lines', count(*), min(minx), min(miny), max(maxx), max(maxy) FROM zones
UNION ALL SELECT 'box_lines', count(*), min(minx), min(miny), max(maxx), max(maxy) FROM boxes
UNION ALL SELECT 'road_lines', count(*), min(minx), min(miny), max(maxx), max(maxy) FROM roads
UNION ALL SELECT 'landmark_lines', count(*), min(x), min(y), max(x), max(y) FROM landmarks
UNION ALL SELECT 'probe_points', count(*), min(x), min(y), max(x), max(y) FROM probes
