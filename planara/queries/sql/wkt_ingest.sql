SELECT line_id, piece, file_name, payload, n_rings, n_vertices, minx, miny, maxx, maxy FROM coverage
