"""Repeated runs of the capture and merge jobs on a changing feed."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from crease.operators.incremental import cdc_classify, cdc_new_by_key
from crease.plans.cricket import capture, models
from crease.plans.cricket.flow import run_players_upsert
from crease.sinks.store import TableStore
from tests import cricket_fixture as fx

RUN1 = datetime(2019, 5, 2, tzinfo=timezone.utc)
RUN2 = datetime(2019, 6, 2, tzinfo=timezone.utc)


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rerun_without_new_load_changes_nothing(spark):
    store = _store(spark)
    m = fx.matches(spark)
    capture.run_match_info_cdc(store, m)
    models.run_game(store, store.read("match_info_cdc"), fx.aliases(spark), RUN1)
    before = (_bag(store.read("match_info_cdc")), _bag(store.read("game")))
    capture.run_match_info_cdc(store, m)
    models.run_game(store, store.read("match_info_cdc"), fx.aliases(spark), RUN2)
    assert (_bag(store.read("match_info_cdc")), _bag(store.read("game"))) == before


def test_edit_and_removal_change_nothing_but_are_classified(spark):
    store = _store(spark)
    capture.run_match_info_cdc(store, fx.matches(spark))
    first = _bag(store.read("match_info_cdc"))
    later = fx.matches(spark).filter("id <> 2").withColumn(
        "winner", F.when(F.col("id") == 1, F.lit(fx.DD)).otherwise(F.col("winner"))).withColumn(
        "elt_update_ts", F.lit(fx.LOAD2))
    capture.run_match_info_cdc(store, fx.matches(spark).unionByName(later))
    assert _bag(store.read("match_info_cdc")) == first
    labels = dict((r.id, r.change) for r in cdc_classify(later, fx.matches(spark), ["id"]).collect())
    assert labels[1] == "NO_CHANGE" and labels[2] == "DELETE"


def test_added_match_appends_one_row_and_keeps_old_stamps(spark):
    store = _store(spark)
    capture.run_match_info_cdc(store, fx.matches(spark))
    models.run_game(store, store.read("match_info_cdc"), fx.aliases(spark), RUN1)
    feed = fx.matches(spark, extra=[fx.match_row(7, 2019, fx.HK, fx.VR, fx.VR, ts=fx.LOAD2)])
    capture.run_match_info_cdc(store, feed)
    models.run_game(store, store.read("match_info_cdc"), fx.aliases(spark), RUN2)
    game = store.read("game")
    assert store.read("match_info_cdc").count() == 7 and game.count() == 7
    stamps = {r.match_id: r.elt_update_ts for r in game.collect()}
    assert stamps[7] > stamps[1] and len({stamps[i] for i in range(1, 7)}) == 1


def test_corrected_ball_keeps_both_versions(spark):
    store = _store(spark)
    capture.run_deliveries_cdc(store, fx.deliveries(spark))
    corrected = fx.deliveries(spark, first_ball_runs=6).filter("match_id = 1 AND over = 1 AND ball = 1") \
        .withColumn("elt_update_ts", F.lit(fx.LOAD2))
    capture.run_deliveries_cdc(store, fx.deliveries(spark).unionByName(corrected))
    cdc = store.read("deliveries_cdc")
    assert cdc.count() == 7
    totals = models.innings_totals(cdc.select(*capture.DELIVERY_COLUMNS)).filter("match_id = 1 AND inning = 1")
    assert totals.first().runs == 11


def test_null_keys_are_captured_once(spark):
    store = _store(spark)
    feed = fx.matches(spark, extra=[fx.match_row(None, 2018, fx.HK, fx.VR, fx.VR),
                                    fx.match_row(None, 2018, fx.HK, fx.VR, fx.VR, ts=fx.LOAD2)])
    capture.run_match_info_cdc(store, feed)
    capture.run_match_info_cdc(store, feed)
    assert store.read("match_info_cdc").filter("id IS NULL").count() == 1


def test_catch_up_run_equals_one_run_per_load(spark):
    loads = [fx.LOAD1, fx.LOAD2, datetime(2019, 7, 1, tzinfo=timezone.utc)]
    feed = fx.matches(spark, extra=[
        fx.match_row(7, 2019, fx.HK, fx.VR, fx.VR, ts=loads[1]), fx.match_row(7, 2019, fx.HK, fx.VR, fx.HK, ts=loads[2]),
        fx.match_row(8, 2019, fx.HG, fx.VR, fx.HG, ts=loads[2]), fx.match_row(8, 2019, fx.HG, fx.VR, fx.HG, ts=loads[2])])
    once, stepwise = _store(spark), _store(spark)
    capture.run_match_info_cdc(once, feed)
    for ts in loads:
        capture.run_match_info_cdc(stepwise, feed.filter(F.col("elt_update_ts") <= F.lit(ts)))
    assert _bag(once.read("match_info_cdc")) == _bag(stepwise.read("match_info_cdc"))
    assert _bag(once.read("match_info_cdc")) == _bag(capture.match_info_captured(feed))


def test_new_by_key_equals_insert_class(spark):
    source = fx.matches(spark, extra=[fx.match_row(7, 2019, fx.HK, fx.VR, fx.VR)]).filter("id <> 3")
    target = fx.matches(spark).filter("id < 5")
    inserted = {r.id for r in cdc_classify(source, target, ["id"]).filter("change = 'INSERT'").collect()}
    assert {r.id for r in cdc_new_by_key(source, target, ["id"]).collect()} == inserted == {5, 6, 7}


def test_players_upsert_keeps_latest_load(spark):
    store = _store(spark)
    base = fx.players(spark)
    edited = base.filter("id = 10").withColumn("batting_style", F.lit("Left-hand bat")) \
        .withColumn("elt_update_ts", F.lit(fx.LOAD2))
    run_players_upsert(store, base)
    run_players_upsert(store, base.unionByName(edited))
    rows = {r.id: r for r in store.read("players_current").collect()}
    assert rows[10].batting_style == "Left-hand bat" and len(rows) == 5
