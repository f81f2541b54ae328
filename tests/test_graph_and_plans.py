"""Connected components against union-find; plan shapes of the matching and ranking jobs."""

from __future__ import annotations

import random

from crease.operators.graph import connected_components
from crease.plans.cricket import queries


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(i, i + 1) for i in range(0, 60)]  # a long chain
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(250)]
    edges += [(1000, 1000), (2 ** 40, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == _union_find(edges)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_matching_plans_have_no_nested_loops_or_python(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for name in ["exact_name_matches", "phonetic_name_matches", "umpire_matches", "resolved_mentions"]:
        plan = _plan(getattr(queries, name)(spark, folder))
        for bad in ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]:
            assert bad not in plan, (name, bad)


def test_top_k_plans_limit_groups_before_shuffle(spark, data_dir):
    plan = _plan(queries.top_innings_per_season(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_scans_prune_columns(spark, data_dir):
    import re

    plan = _plan(queries.toss_outcome(spark, f"{data_dir}/sf0.001"))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("umpire1" not in s and "venue" not in s for s in schemas)


def test_ball_reports_read_and_reduce_the_balls_once(spark, data_dir):
    land = queries.Landing(spark, f"{data_dir}/sf0.001")
    for df in [land.scorecards, queries.batting_by_name(spark, f"{data_dir}/sf0.001")]:
        assert _plan(df).count("deliveries.parquet") == 1
