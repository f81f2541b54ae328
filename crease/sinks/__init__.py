"""Sinks: a versioned Parquet table store with staged publishing, upserts and appends."""

from crease.sinks.store import TableStore

__all__ = ["TableStore"]
