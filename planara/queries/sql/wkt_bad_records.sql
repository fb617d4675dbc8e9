SELECT line_id, lines.file_name, line_text,
    CASE
        WHEN starts_with(line_text, 'WKT') THEN 'header'
        WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
        WHEN payload IS NULL THEN 'payload'
        WHEN geom_type IN ('POLYGON', 'MULTIPOLYGON') THEN 'geometry'
        ELSE 'type'
    END AS reason
FROM coverage_lines AS lines JOIN wkt_rows ON source = 'coverage_lines' AND id = line_id
WHERE NOT is_good OR payload IS NULL
