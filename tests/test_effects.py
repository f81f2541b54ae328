"""Effects of batters and bowlers, against the normal equations solved directly."""

from __future__ import annotations

import numpy as np
import pytest
from crease.plans.cricket import current, queries


def test_ratings_of_the_landing_tables(spark, data_dir):
    land = queries.Landing(spark, f"{data_dir}/sf0.001")
    pairs = current.batter_against_bowler(land.current_balls.filter("wide_runs = 0"), land.resolved).collect()
    mean = sum(p.runs for p in pairs) / sum(p.balls_faced for p in pairs)
    rated = {(r.role, r.person_id): r for r in queries.adjusted_player_ratings(spark, f"{data_dir}/sf0.001").collect()}
    effect = lambda role, i: rated[role, i].adjusted_runs_per_ball - mean if i is not None else 0
    left = dict.fromkeys(rated, 0.0)
    for p in pairs:
        rest = p.runs - p.balls_faced * (mean + effect("BATSMAN", p.batter_id) + effect("BOWLER", p.bowler_id))
        for key in (("BATSMAN", p.batter_id), ("BOWLER", p.bowler_id)):
            if key[1] is not None:
                left[key] += rest
    assert rated and all(100 * effect(*key) == pytest.approx(rest, abs=1e-6) for key, rest in left.items())
