"""Domain-neutral DataFrame operators."""

from crease.operators import columns, graph, incremental, matching, relational

__all__ = ["columns", "graph", "incremental", "matching", "relational"]
