"""Reusable DataFrame operators: parsing, counting, ranking, sketches, graphs, series."""
