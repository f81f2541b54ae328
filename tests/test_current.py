"""Statistics of profiles and figures per person, on rows made up for the tests and on the landing tables."""

from __future__ import annotations

from datetime import datetime

from crease.plans.cricket import current, queries
from crease.plans.cricket.schemas import TS


def test_statistics_are_numbers_of_the_latest_load(spark):
    old, new = datetime(2020, 1, 1), datetime(2021, 1, 1)
    rows = [(1, "right", 5.0, "7", old), (1, "right", float("nan"), " -2.50 ", new), (1, "left", 0.0, "NA", new), (2, None, None, "1e3", new),
            (None, None, 1.0, "1", new)]
    df = spark.createDataFrame(rows, f"id long, batting_style string, batting_runs double, bowling_list_a_econ string, {TS} timestamp")
    assert sorted(map(tuple, current.player_statistics(df).collect())) == [
        (1, "batting", "", "runs", 0.0), (1, "bowling", "list_a", "econ", -2.5)]


def test_a_rerun_without_new_loads_keeps_the_current_balls(spark, data_dir, tmp_path):
    from crease.sinks.store import TableStore

    balls = queries.Landing(spark, f"{data_dir}/sf0.001").deliveries
    captured = current.capture.deliveries_captured(balls)
    store, middle = TableStore(spark, str(tmp_path)), balls.selectExpr(f"percentile_approx(unix_seconds({TS}), 0.5)").first()[0]
    current.run_current_deliveries(store, captured.filter(f"unix_seconds({TS}) <= {middle}"))
    current.run_current_deliveries(store, captured)
    paths = store.current_paths("current_deliveries")
    current.run_current_deliveries(store, captured)
    assert store.current_paths("current_deliveries") == paths
    at_once, stored = current.current_deliveries(captured), store.read("current_deliveries")
    assert at_once.exceptAll(stored).isEmpty() and stored.count() == at_once.count()


def test_season_figures_lose_and_repeat_nothing(spark, data_dir):
    figures = queries.player_season_figures(spark, f"{data_dir}/sf0.001").collect()
    balls = queries.Landing(spark, f"{data_dir}/sf0.001").current_balls.selectExpr(
        "sum(batsman_runs)", "count_if(wide_runs = 0)", "count(player_dismissed)", "count_if(wide_runs = 0 AND noball_runs = 0)").first()
    assert tuple(sum(r[f] for r in figures) for f in ("runs", "balls_faced", "outs", "legal_balls")) == tuple(balls)
    assert len({(r.season, r.person_id) for r in figures}) == len(figures)
    assert any(r.person_id is not None for r in figures)


def test_figures_of_resolved_people_read_the_feed_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    land, kept = queries.Landing(spark, folder), queries.Landing(spark, folder).keep_balls()
    for name in ("contents", "current_balls"):
        plain = getattr(land, name)
        assert plain.count() == getattr(kept, name).count() and plain.select(*kept.contents.columns).exceptAll(getattr(kept, name)).isEmpty()
    for report in (queries.batter_against_bowler, queries.player_season_figures):
        assert not [f for f in report(spark, folder).inputFiles() if "/deliveries.parquet" in f]
