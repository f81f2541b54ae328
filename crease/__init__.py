"""crease: incremental batch and streaming analytics for ball-by-ball cricket feeds, on Spark.

The package is split by concern:

- ``functions``: column expressions (text normalisation, initials and phonetic keys, content hashes).
- ``operators``: domain-neutral DataFrame operators (change capture, ranking, name matching,
  quality checks, sketches, connected components).
- ``sources`` / ``sinks``: readers for SQLite, JSON and CSV landings, and a versioned table store
  with staged publishing, upserts and appends.
- ``plans.cricket``: the cricket tables and reports composed from the operators, plus the
  whole refresh flow.
- ``streaming``: Structured Streaming forms of the change capture and live reports.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
