SELECT granule_id, scan_row, scan_col, variable, x, y, z
FROM located_cells UNPIVOT (z FOR variable IN (lst, qc, error_lst, emis_31, emis_32))
WHERE (scan_row - 2) % 5 = 0 AND (scan_col - 2) % 5 = 0
