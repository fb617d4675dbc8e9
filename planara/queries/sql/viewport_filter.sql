SELECT *, minx >= -126.79018 AND maxx <= -64.630926 AND miny >= 24.863836 AND maxy <= 50 AS wholly_inside
FROM (
    SELECT source, line_id, minx, miny, maxx, maxy FROM zones
    UNION ALL SELECT source, line_id, minx, miny, maxx, maxy FROM boxes
    UNION ALL SELECT source, line_id, minx, miny, maxx, maxy FROM roads
)
WHERE maxx >= -126.79018 AND minx <= -64.630926 AND maxy >= 24.863836 AND miny <= 50
