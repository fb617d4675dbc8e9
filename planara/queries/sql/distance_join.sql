SELECT landmark_id, point_id, sqrt(dx * dx + dy * dy) AS distance
FROM (
    SELECT line_id AS landmark_id, point_id, l.x - p.x AS dx, l.y - p.y AS dy
    FROM landmarks AS l JOIN probes AS p ON p.x BETWEEN l.x - 0.011 AND l.x + 0.011
)
WHERE dx * dx + dy * dy <= 1e-4
