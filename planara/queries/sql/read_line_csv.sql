SELECT line_id, len(path)::INTEGER AS n_vertices, path[1] = path[-1] AS is_closed,
    list_sum([list_distance(edge[1], edge[2]) FOR edge IN list_zip(path, path[2 :], true)]) AS path_length,
    minx, miny, maxx, maxy
FROM roads
