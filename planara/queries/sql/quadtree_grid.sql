SELECT DISTINCT depth, cx, cy, n_points
FROM (
    SELECT *, count(*) OVER (PARTITION BY depth, cx, cy) AS n_points
    FROM (
        SELECT point_id, depth::INTEGER AS depth,
            floor(x / 256 * 2 ** depth)::BIGINT AS cx, floor(y / 256 * 2 ** depth)::BIGINT AS cy
        FROM (SELECT *, unnest(range(21)) AS depth FROM probes)
    )
    QUALIFY n_points <= 500 OR depth = 20
)
QUALIFY depth = min(depth) OVER (PARTITION BY point_id)
