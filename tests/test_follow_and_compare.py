"""Following growing database files, and comparing the rows of two tables."""

from __future__ import annotations

import sqlite3

import pytest
from crease.plans.cricket import flow
from crease.sinks.store import TableStore
from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType())])


def add_rows(path, rows):
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE IF NOT EXISTS feed (Name TEXT, ID INTEGER)")
    con.executemany("INSERT INTO feed VALUES (?, ?)", [(name, i) for i, name in rows])
    con.commit()
    con.close()


def test_two_builds_are_compared_in_one_pass_that_keeps_only_what_differs(spark, tmp_path):
    before, after, report = (TableStore(spark, str(tmp_path / name)) for name in ("before", "after", "report"))
    for name in flow.LOAD_TABLES + flow.CAPTURE_TABLES + flow.MODEL_TABLES:
        rows = [] if name == "team" else [(1, "x"), (1, "x"), (2, None)]
        changed = [(3, "y"), (2, None), (1, "x")] if name == "deliveries" else rows
        before.rebuild(spark.createDataFrame(rows, "match_id long, v string"), name)
        after.rebuild(spark.createDataFrame(changed, "match_id long, v string"), name)
    counts = {r[0]: tuple(r[1:]) for r in flow.compare_builds(before, after, report).collect()}
    assert counts.pop("deliveries") == (3, 3, 2, 1, 1) and counts.pop("team") == (0, 0, 0, 0, 0) and set(counts.values()) == {(3, 3, 3, 0, 0)}
    assert {tuple(r) for r in report.read("changed_deliveries").collect()} == {(1, "x", "removed", 1), (3, "y", "added", 1)}
    assert not [folder.name for folder in (tmp_path / "report").iterdir() if not folder.name.startswith("changed_")]
