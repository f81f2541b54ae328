"""Dimensions against their SQL, the appended roster, and name components by brute force."""

from __future__ import annotations

from collections import Counter

import pytest

from crease.plans.cricket import queries
from crease.plans.cricket.reference_sql import DIMENSION_SQL_WITHOUT_RUN_TIME
from tests.conftest import assert_same_bag, duck_views, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(DIMENSION_SQL_WITHOUT_RUN_TIME))
def test_dimension_rows(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    df = getattr(queries, name)(spark, path)
    stamps = {r[0] for r in df.select("elt_update_ts").distinct().collect()}
    assert len(stamps) == 1 and None not in stamps
    assert_same_bag(rows_of_spark(df.drop("elt_update_ts")),
                    rows_of_duck(duck_views(path), DIMENSION_SQL_WITHOUT_RUN_TIME[name]), f"{name}@{folder}")


def test_appended_roster_holds_each_row_twice(spark, data_dir):
    path = f"{data_dir}/odd"
    once = rows_of_spark(queries.game_player(spark, path))
    twice = rows_of_spark(queries.game_player_appended(spark, path))
    assert twice == Counter({k: 2 * v for k, v in once.items()})


def test_name_components_by_brute_force(spark, data_dir):
    path = f"{data_dir}/odd"
    edges = {(r.team_name, r.player_name, r.person_id)
             for r in queries.exact_name_matches(spark, path).unionByName(queries.phonetic_name_matches(spark, path))
             .filter("person_id IS NOT NULL").collect()}
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for team, player, person in edges:
        a, b = find(("m", team, player)), find(("p", person))
        if a != b:
            parent[a] = b
    groups: dict = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    expected = {}
    for members in groups.values():
        people = [n[1] for n in members if n[0] == "p"]
        mentions = [n for n in members if n[0] == "m"]
        for p in people:
            expected[p] = (min(people), len(people), len(mentions))
    got = {r.person_id: (r.component_id, r.component_persons, r.component_mentions)
           for r in queries.name_link_components(spark, path).collect()}
    assert got == expected
