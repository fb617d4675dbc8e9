SELECT point_id, device_id, x, y, payload FROM probes WHERE x BETWEEN -100 AND -90 AND y BETWEEN 35 AND 42
