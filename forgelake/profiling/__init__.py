"""Data profiling: catalogs, samples, JSON payload profiles and low-cost approximate statistics."""
