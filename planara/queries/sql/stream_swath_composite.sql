SELECT floor(lon * 64)::BIGINT AS cx, floor(lat * 64)::BIGINT AS cy, acquired_at, granule_id, lst
FROM located_cells
WHERE lst > 0 AND acquired_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cx, cy ORDER BY acquired_at DESC, granule_id DESC, lst DESC) = 1
