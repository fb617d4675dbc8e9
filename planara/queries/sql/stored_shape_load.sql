SELECT id AS shape_id, geom_type,
    CASE
        WHEN regexp_full_match(coalesce(wkt, ''), '[ \t]*') THEN 'missing'
        WHEN geom_type IS DISTINCT FROM 'POLYGON' THEN 'unsupported'
        WHEN is_good THEN 'ok'
        ELSE 'malformed'
    END AS status,
    payload,
    if(status = 'ok', len(pieces[1]), NULL)::INTEGER AS n_rings,
    if(status = 'ok', len(flatten(pieces[1])), NULL)::INTEGER AS n_vertices
FROM wkt_rows
WHERE source = 'stored_shapes'
