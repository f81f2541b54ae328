"""The sinks of live reports: replays change nothing, and each key has its newest row."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from crease.sinks.store import TableStore
from crease.streaming import live


def test_rows_are_updated_in_place_and_replays_change_nothing(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    write = live.update_rows(store, "sink", ["k", "part"], ["k"])
    schema = "k bigint, part string, v bigint"
    write(spark.createDataFrame([(1, "a", 10), (2, None, 20)], schema), 0)
    write(spark.createDataFrame([(1, "a", 11)], schema), 1)
    write(spark.createDataFrame([(1, "a", 11)], schema), 1)  # a replay of batch 1
    write(spark.createDataFrame([(3, "a", 30), (2, None, 21), (1, "b", 5)], schema), 2)
    assert sorted(map(tuple, store.read("sink").collect())) == [(1, "a", 11), (1, "b", 5), (2, None, 21), (3, "a", 30)]


def landed(spark, rows):
    """Made-up balls: match id and landing time as epoch seconds."""
    return spark.createDataFrame(rows, "match_id bigint, at bigint").select(
        "match_id", F.timestamp_seconds("at").alias("elt_update_ts"))


def test_late_rows_compare_instants_over_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        write = live.count_landings(store, "landings")
        start = 1710014400  # 2024-03-09 20:00 UTC: the clocks move forward the night after
        write(landed(spark, [(1, start), (2, start)]), 0)
        write(landed(spark, [(1, start + 84600), (2, start + 86400), (2, start + 86401), (2, start + 86401)]), 1)
        assert [(r.match_id, r.late_rows) for r in live.late_deliveries(store.read("landings")).collect()] == [(2, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_days_close_once_and_the_open_day_is_read(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    write = live.close_days(store, "landings", "closed")
    day = 86400

    def volumes(df):
        return sorted((int(r.window_start.timestamp()) // day, r.rows, r.matches) for r in df.collect())

    write(landed(spark, [(1, 0), (1, 5), (2, 5)]), 0)
    assert volumes(store.read("closed")) == []
    assert volumes(live.volume_windows(store, "landings", "closed")) == [(0, 3, 2)]
    write(landed(spark, [(2, day - 1), (3, day)]), 1)
    write(landed(spark, [(2, day - 1), (3, day)]), 1)  # replayed
    write(landed(spark, [(3, day + 1), (4, 3 * day)]), 2)
    assert volumes(store.read("closed")) == [(0, 4, 2), (1, 2, 1)]
    assert volumes(live.volume_windows(store, "landings", "closed")) == [(0, 4, 2), (1, 2, 1), (3, 1, 1)]
