"""Read geometries from text files, line tables and warehouse tables."""
