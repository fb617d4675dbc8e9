SELECT source, line_id, numbers[skipped + 1] AS x, numbers[skipped + 2] AS y,
    nullif(array_to_string(fields[skipped + 3 :], ','), '') AS rest
FROM delimited_lines JOIN (VALUES ('landmark_lines', 0), ('box_lines', 2)) AS offsets(source, skipped) USING (source)
WHERE x IS NOT NULL AND y IS NOT NULL
