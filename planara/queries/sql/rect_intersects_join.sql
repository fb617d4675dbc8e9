SELECT a.line_id AS left_id, b.line_id AS right_id,
    greatest(a.minx, b.minx) AS minx, greatest(a.miny, b.miny) AS miny,
    least(a.maxx, b.maxx) AS maxx, least(a.maxy, b.maxy) AS maxy
FROM boxes AS a JOIN boxes AS b ON a.minx <= b.maxx AND b.minx <= a.maxx AND a.miny <= b.maxy AND b.miny <= a.maxy
WHERE a.line_id < b.line_id
