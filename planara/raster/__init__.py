"""Images as sparse pixel tables, with one row per drawn pixel ``px, py`` and the origin at the top left."""
