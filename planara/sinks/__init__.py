"""Writers for tables and images."""
