"""Batch jobs for address files: geocoding, result caching and input profiling."""
