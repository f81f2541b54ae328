"""How likely the chasing side is to win, before every ball of a second innings.

The chance depends on the runs still needed, the balls and wickets left, and how these go together. A logistic regression
learns that from the second innings of past seasons; later seasons play no part in it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.session import written

BALLS, WICKETS = 120, 10
#: What the state of a chase says about its end. Runs still to come spread with the square root of the balls left.
FEATURES = {
    "needed_spread": "need / sqrt(balls)", "balls_spread": "balls / sqrt(balls)", "batting_spread": "balls * wickets / sqrt(balls)",
    "wickets": "wickets", "needed": "need", "balls": "balls", "needed_by_wickets": "need * wickets / sqrt(balls)"}


def chase_states(match_cdc: DataFrame, balls: DataFrame) -> DataFrame:
    """Every ball of a second innings with the season, the features before it, and whether its batting side won.

    Counted are matches captured once that have a winner. Runs, wickets and balls of the innings are those of earlier balls.
    """
    clean = lambda c: F.upper(F.trim(c))
    matches = (match_cdc.filter("id IS NOT NULL").groupBy(F.col("id").alias("match_id"))
               .agg(F.count(F.lit(1)).alias("_rows"), F.max("season").alias("season"), F.max("winner").alias("winner")).filter("_rows = 1 AND winner IS NOT NULL"))
    whole = Window.partitionBy("match_id")
    before = Window.partitionBy("match_id", "inning").orderBy("over", "ball").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda condition, amount=F.lit(1): F.coalesce(F.sum(F.when(condition, amount)).over(before), F.lit(0))
    out = F.coalesce(~F.col("dismissal_kind").isin("", "retired hurt"), F.lit(False))
    played = balls.filter("is_super_over = 0 AND inning IN (1, 2)").select(
        "match_id", "inning", "over", "ball", "batting_team",
        F.coalesce(F.sum(F.when(F.col("inning") == 1, F.col("total_runs"))).over(whole), F.lit(0)).alias("_first"),
        so_far(F.lit(True), F.col("total_runs")).alias("_runs"), so_far(out).alias("_out"), so_far(F.expr("wide_runs = 0 AND noball_runs = 0")).alias("_legal"))
    states = played.filter("inning = 2").withColumns({
        "need": F.expr("(_first + 1 - _runs) / 100D"), "balls": F.expr(f"greatest({BALLS} - _legal, 1) / {BALLS}D"),
        "wickets": F.expr(f"greatest({WICKETS} - _out, 0) / {WICKETS}D")})
    return (states.join(matches, "match_id").withColumn("won", (clean("batting_team") == clean("winner")).cast("double"))
            .select("match_id", "over", "ball", "season", "won", *[F.expr(e).cast("double").alias(f"_{n}") for n, e in FEATURES.items()]))


def fit_chance(learning: DataFrame) -> Column:
    """The chance of winning as an expression over the features; a constant if all learning balls end alike or there are none."""
    n, won = learning.agg(F.count(F.lit(1)), F.coalesce(F.sum("won"), F.lit(0.0))).first()
    if not 0 < won < n:
        return F.lit((won + 1) / (n + 2))
    names = [f"_{n}" for n in FEATURES]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(learning).select("features", "won")
    model = LogisticRegression(labelCol="won", maxIter=100, regParam=1e-5, tol=1e-9).fit(rows)
    # Rounded, so that the order in which tasks add up their rows doesn't show.
    score = F.lit(round(model.intercept, 5))
    for name, weight in zip(names, model.coefficients.toArray().tolist()):
        score += F.lit(round(weight, 5)) * F.col(name)
    return 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), score))))


def chase_win_probability(match_cdc: DataFrame, balls: DataFrame, first_season: int = 2022) -> DataFrame:
    """(match_id, over, ball, win_probability) of every ball of a second innings from ``first_season`` on.

    ``balls`` are current balls, one per position. Nothing of the ball itself, of later ones or of the result is used.
    """
    states = written(chase_states(match_cdc, balls), "chase")
    chance = fit_chance(states.filter(F.col("season") < first_season))
    return states.filter(F.col("season") >= first_season).select("match_id", "over", "ball", chance.alias("win_probability"))
