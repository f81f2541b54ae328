"""Published names, tests of declared keys, and the chance of a chase."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from crease.plans.cricket import chase, queries


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    return queries.Landing(spark, f"{data_dir}/sf0.01")


def test_chances_are_much_better_than_a_constant(spark, landing):
    states = chase.chase_states(landing.match_cdc, landing.current_balls).select("match_id", "over", "ball", "season", "won").cache()
    share = states.filter("season < 2022").agg(F.avg("won")).first()[0]
    scored = states.filter("season >= 2022").join(chase.chase_win_probability(landing.match_cdc, landing.current_balls), ["match_id", "over", "ball"], "left")
    row = scored.agg(F.avg((F.col("won") - F.col("win_probability"))**2).alias("own"), F.avg((F.col("won") - share)**2).alias("constant"),
                     F.count_if(F.col("win_probability").isNull()).alias("missing"), F.count(F.lit(1)).alias("n")).first()
    assert row.missing == 0 and row.n > 5000 and row.own < 0.5 * row.constant


def test_chances_know_nothing_of_later_balls_or_the_result(spark, landing):
    balls, matches = landing.current_balls.cache(), landing.match_cdc.cache()
    some = [r.match_id for r in chase.chase_states(matches, balls).filter("season >= 2022").select("match_id").distinct().orderBy("match_id").limit(9).collect()]
    later = F.col("match_id").isin(some) & (F.col("inning") == 2) & ((F.col("over") > 9) | (F.col("over") == 9) & (F.col("ball") >= 3))
    changed = balls.withColumns({"total_runs": F.when(later, 6).otherwise(F.col("total_runs")), "dismissal_kind": F.when(later, "bowled").otherwise(F.col("dismissal_kind"))})
    other = matches.withColumn("winner", F.when(F.col("id").isin(some), F.col("team1")).otherwise(F.col("winner")))
    known = lambda df: {(r.match_id, r.over, r.ball): r.win_probability for r in df.filter(F.col("match_id").isin(some) & F.expr("over < 9 OR over = 9 AND ball <= 3")).collect()}
    before = known(chase.chase_win_probability(matches, balls))
    assert len(before) > 300 and before == known(chase.chase_win_probability(other, changed))


def test_chances_without_learning_seasons(spark, landing):
    rows = chase.chase_win_probability(landing.match_cdc, landing.current_balls, first_season=1900).agg(F.min("win_probability"), F.max("win_probability")).first()
    assert tuple(rows) == (0.5, 0.5)
