"""Measurements, transformations and spatial joins on DataFrames of lines, routes and polygons."""
