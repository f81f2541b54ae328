"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import datetime, timezone

import pytest


@pytest.fixture(scope="session")
def spark():
    from crease.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "crease-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints", "spark.sql.warehouse.dir": f"{scratch}/warehouse",
               "spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.skip("TEST_DATA_DIR is not set")
    return path


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "to_pydatetime"):
        return _norm_value(v.to_pydatetime())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm_value(x) for x in seq)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows_of_spark(df):
    return Counter(tuple(_norm_value(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql):
    return Counter(tuple(_norm_value(x) for x in r) for r in con.execute(sql).fetchall())


def duck_views(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("deliveries", "match_info", "players_info", "team_aliases"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def assert_same_bag(spark_rows: Counter, duck_rows: Counter, label: str):
    if spark_rows == duck_rows:
        return
    only_spark = spark_rows - duck_rows
    only_duck = duck_rows - spark_rows
    raise AssertionError(f"{label}: {sum(only_spark.values())} rows only in Spark, {sum(only_duck.values())} only in "
                         f"SQL; e.g. spark={list(only_spark)[:3]} sql={list(only_duck)[:3]}")
