"""Reusable DataFrame operators: reshaping, dimensions, ordered sequences, graphs, checks."""
