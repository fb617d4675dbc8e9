SELECT (row_number() OVER (ORDER BY squared, point_id))::INTEGER AS rank, point_id, x, y, sqrt(squared) AS distance
FROM (SELECT *, (x + 97.25) * (x + 97.25) + (y - 38.6) * (y - 38.6) AS squared FROM probes)
QUALIFY rank <= 100
