"""Readers round-trip odd values; the store publishes versions only when complete."""

from __future__ import annotations

import json
import os
import sqlite3
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from crease.operators.columns import normalize_columns
from crease.sinks.store import TableStore

SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType()),
                     StructField("runs", IntegerType())])
# Made-up rows for the tests: NULLs, empty strings, quotes, newlines, non-ASCII, ids above 2^32.
ROWS = [(1, "Zoë Quinn", 4), (5_000_000_003, "", None), (None, 'say "hi",\nthere', 0), (7, None, -1)]


def test_column_name_collision_fails(spark):
    df = spark.createDataFrame([(1, 2, 3)], "_c0 int, `a b` int, `a-b` int")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_store_versions_and_upsert(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    schema = "k bigint, v string"
    assert store.read("t", StructType.fromDDL(schema)).count() == 0
    store.merge_upsert(spark.createDataFrame([(1, "a"), (None, "n")], schema), "t", ["k"])
    store.merge_upsert(spark.createDataFrame([(1, "b"), (None, "m"), (2, "c")], schema), "t", ["k"])
    assert sorted(map(tuple, store.read("t").collect()), key=repr) == sorted([(1, "b"), (None, "m"), (2, "c")], key=repr)
    store.truncate("t", StructType.fromDDL(schema))
    assert store.read("t").count() == 0 and store.read("t").columns == ["k", "v"]


def test_append_matches_columns_by_name(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.append(spark.createDataFrame([(1, "a")], "k bigint, v string"), "t")
    store.append(spark.createDataFrame([("b", 2)], "V string, K bigint"), "t")
    assert sorted(map(tuple, store.read("t").collect())) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError):
        store.append(spark.createDataFrame([(3,)], "k bigint"), "t")


def json_file(document) -> str:
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/a.json"
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(document, fh)
    return path


def stop_last_append(store: TableStore, name: str) -> None:
    """Leave the newest append as a write that stopped between two files: one file moved, no marker."""
    folder = store.current_paths(name)[-1]
    assert "-" in folder.rsplit("/", 1)[1]
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    assert len(files) > 1
    os.remove(f"{folder}/{files[0]}")
    os.remove(f"{folder}/_SUCCESS")


def test_append_stopped_halfway_is_not_seen_and_can_be_done_again(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.append(spark.createDataFrame([(1, "a")], "k bigint, v string"), "t")
    more = spark.createDataFrame([(2, "b"), (2, "c")], "k bigint, v string").coalesce(2)
    store.append(more, "t", "batch1")
    stop_last_append(store, "t")
    assert store.read("t").count() == 1
    store.append(more, "t", "batch1")
    store.append(more, "t", "batch1")
    assert sorted(map(tuple, store.read("t").collect())) == [(1, "a"), (2, "b"), (2, "c")]
