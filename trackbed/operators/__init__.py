"""General-purpose DataFrame operators for spatial joins, windows along lines, graphs, rasters and keys."""
