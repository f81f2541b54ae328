"""Tables in buckets: writes touch only the buckets of their rows; capture and profile history follow new loads only."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from crease.operators.incremental import first_landed_contents
from crease.plans.cricket import capture, current, models, queries
from crease.plans.cricket.schemas import DELIVERIES, DELIVERY_COLUMNS, TS
from crease.session import SPLIT_CONF
from crease.sinks.store import DEALT, TableStore
from tests import cricket_fixture as fx
from tests.conftest import rows_of_spark


def test_merge_rewrites_one_bucket_and_a_stopped_one_nothing(spark, tmp_path):
    store, schema = TableStore(spark, str(tmp_path)), "k long, v string"
    rows = {i: str(i) for i in range(200)} | {None: "n"}
    store.merge_into_buckets(spark.createDataFrame(list(rows.items()), schema), "t", ["k"], ["k"], buckets=16)
    before = store.current_paths("t")
    assert len(before) == 17 and rows_of_spark(store.read("t")) == {r: 1 for r in rows.items()}
    store.merge_into_buckets(spark.createDataFrame([(7, "new")], schema), "t", ["k"], ["k"])
    after = store.current_paths("t")
    assert len(set(after) - set(before)) == len(set(before) - set(after)) == 1
    with pytest.raises(Exception):
        store.merge_into_buckets(spark.createDataFrame([(8, "x"), (9, "y")], schema).withColumn("v", F.when(F.col("k") == 9, F.raise_error(F.lit("stopped"))).otherwise("x")),
                                 "t", ["k"], ["k"])
    assert store.current_paths("t") == after and rows_of_spark(store.read("t")) == {r: 1 for r in (rows | {7: "new"}).items()}
    store.add_to_buckets(spark.createDataFrame([(7, "twice")], schema), "t", ["k"], "a")
    store.add_to_buckets(spark.createDataFrame([(7, "twice")], schema), "t", ["k"], "a")
    assert rows_of_spark(store.read("t").filter("k = 7")) == {(7, "new"): 1, (7, "twice"): 1}
    store.merge_into_buckets(spark.createDataFrame([(None, "m")], schema), "t", ["k"], ["k"])
    assert store.read("t").filter("k IS NULL").collect() == [(None, "m")] and store.read("t").count() == 202


def test_an_empty_table_in_buckets_keeps_its_columns(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    capture.run_deliveries_cdc(store, spark.createDataFrame([], DELIVERIES))
    assert store.exists("deliveries_cdc") and store.read("deliveries_cdc").count() == 0 and "row_hash_id" in store.read("deliveries_cdc").columns
    capture.run_deliveries_cdc(store, fx.deliveries(spark))
    assert store.read("deliveries_cdc").count() == 6


def test_capture_reads_only_the_buckets_of_new_matches(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    many = [fx.ball(i, 1, 1, b, fx.HK, fx.DD, "RK Mehta", "IA Qadir", total=1) for i in range(100, 400) for b in (1, 2)]
    capture.run_deliveries_cdc(store, fx.deliveries(spark, extra=many))
    paths, reads, read = store.current_paths("deliveries_cdc"), [], store.read

    def noted(name, schema=None, buckets=None):
        df = read(name, schema, buckets)
        reads.append((buckets, df))
        return df

    monkeypatch.setattr(store, "read", noted)
    late = [fx.ball(100, 1, 1, b, fx.HK, fx.DD, "RK Mehta", "IA Qadir", total=t, ts=fx.LOAD2) for b, t in ((1, 1), (2, 1), (2, 5))]
    capture.run_deliveries_cdc(store, fx.deliveries(spark, extra=many + late))
    # Besides the search for the newest load, the plan's files are those of one bucket.
    (buckets, compared), = [r for r in reads if r[0] is not None]
    assert len(paths) == 65 and len(buckets) == 1 and len({f.rsplit("/", 2)[1] for f in compared.inputFiles() if "bucket_no" in f}) == 1
    assert read("deliveries_cdc").count() == 607 and len(set(store.current_paths("deliveries_cdc")) - set(paths)) == 1
    newest = store.current_paths("deliveries_cdc")
    capture.run_deliveries_cdc(store, fx.deliveries(spark, extra=many + late))
    assert store.current_paths("deliveries_cdc") == newest


def test_stored_history_equals_a_full_one_and_reruns_write_nothing(spark, data_dir, tmp_path):
    people, store = queries.Landing(spark, f"{data_dir}/odd").players_info, TableStore(spark, str(tmp_path))
    times = [r[0] for r in people.select(TS).distinct().orderBy(TS).collect()]
    for upto in (times[len(times) // 3], times[2 * len(times) // 3], times[-1]):
        current.run_person_history(store, people.filter(F.col(TS) <= upto))
    assert rows_of_spark(store.read("person_history")) == rows_of_spark(current.person_history(people))
    paths = store.current_paths("person_history")
    current.run_person_history(store, people)
    later = people.filter(F.col(TS) == times[-1]).withColumn(TS, F.lit(datetime(2030, 1, 1, tzinfo=timezone.utc)))
    current.run_person_history(store, people.unionByName(later))
    assert store.current_paths("person_history") == paths


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().replace("BroadcastExchange ", "").count("Exchange ")


def test_balls_are_shuffled_once(spark, tmp_path):
    balls, store = fx.deliveries(spark), TableStore(spark, str(tmp_path))
    assert _exchanges(models.innings_totals(capture.delivery_contents(balls))) == 1
    assert _exchanges(current.current_deliveries(capture.deliveries_captured(balls))) == 1
    dealt = store.dealt(balls, "t", ["match_id"])
    assert _exchanges(first_landed_contents(dealt, DELIVERY_COLUMNS, within=DEALT)) == 1


def test_later_captures_shuffle_balls_once_too(spark, tmp_path, monkeypatch):
    store, steps = TableStore(spark, str(tmp_path)), []
    monkeypatch.setattr(store, "add_to_buckets", lambda df, *more, add=store.add_to_buckets: steps.append(df) or add(df, *more))
    capture.run_deliveries_cdc(store, fx.deliveries(spark))
    late = [fx.ball(1, 1, 1, 1, fx.HK, fx.DD, "RK Mehta", "IA Qadir", total=t, ts=fx.LOAD2) for t in (5, 5)]
    capture.run_deliveries_cdc(store, fx.deliveries(spark, extra=late), ignore_mark=True)
    assert [_exchanges(df) for df in steps] == [1, 1] and store.read("deliveries_cdc").count() == 7


def test_rows_dealt_by_bucket_are_found_there(spark, tmp_path):
    store, rows = TableStore(spark, str(tmp_path)), spark.range(5000).withColumnRenamed("id", "k")
    for name, per_task in (("few", 10_000), ("many", 20)):
        dealt = store.dealt(rows, name, ["k"], buckets=16, rows_per_task=per_task)
        assert dealt.rdd.getNumPartitions() == (1 if name == "few" else 256)
        store.add_to_buckets(dealt, name, ["k"], buckets=16)
        table = store.read(name, buckets=store.touched_buckets(rows.filter("k = 7"), name, ["k"]))
        assert table.columns == ["k"] and table.filter("k = 7").count() == 1 and table.count() < 1000
        assert store.read(name).count() == 5000


def test_captured_balls_of_a_match_lie_together_in_their_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    many = [fx.ball(i, 1, over, b, fx.HK, fx.DD, "RK Mehta", "IA Qadir", total=1) for over in (1, 2) for b in (1, 2, 3) for i in range(100, 400)]
    capture.run_deliveries_cdc(store, fx.deliveries(spark, extra=many))
    for file in store.read("deliveries_cdc").inputFiles():
        lying = [r[0] for r in spark.read.parquet(file).select("match_id").collect()]
        assert lying == sorted(lying)


def test_landed_files_are_read_in_small_splits_unless_the_session_has_its_own(spark, tmp_path):
    fx.deliveries(spark).write.parquet(str(tmp_path / "deliveries.parquet"))
    for own, used in ((None, "24m"), ("64m", "64m")):
        session = spark.newSession()
        if own:
            session.conf.set(SPLIT_CONF, own)
        capture.read_landing(session, str(tmp_path), "deliveries")
        assert session.conf.get(SPLIT_CONF) == used
