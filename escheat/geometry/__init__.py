"""Coordinate operations on batches of geometries, for steps that have no built-in Spark function."""
