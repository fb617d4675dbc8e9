SELECT line_id, (place - 1)::INTEGER AS seq, here[1] AS x1, here[2] AS y1, there[1] AS x2, there[2] AS y2
FROM (
    SELECT line_id, generate_subscripts(path, 1) AS place, unnest(path) AS here, unnest(path[2 :]) AS there
    FROM roads
)
WHERE here != there
