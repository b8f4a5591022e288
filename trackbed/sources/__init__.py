"""Readers for input tables, OSM responses, feeds, shapefiles, lidar archives and GeoTIFFs."""
