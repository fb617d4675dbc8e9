SELECT line_id, was_open, len(rings[1])::INTEGER AS n_vertices, minx, miny, maxx, maxy,
    list_sum([list_distance(edge[1], edge[2]) FOR edge IN list_zip(rings[1], rings[1][2 :], true)]) AS perimeter
FROM zones
