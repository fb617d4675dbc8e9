"""Reports on signal coverage, districts and surface temperature, built from the spatial operators."""
