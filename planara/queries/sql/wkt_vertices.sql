SELECT line_id, piece, (ring - 1)::INTEGER AS ring, (seq - 1)::INTEGER AS seq, vertex[1] AS x, vertex[2] AS y, payload
FROM (
    SELECT line_id, piece, payload, ring, generate_subscripts(vertices, 1) AS seq, unnest(vertices) AS vertex
    FROM (
        SELECT line_id, piece, payload, generate_subscripts(rings, 1) AS ring, unnest(rings) AS vertices
        FROM coverage
    )
)
