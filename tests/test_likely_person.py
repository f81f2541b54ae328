"""The most likely person behind a name, on copies of the landing tables that the tests change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.plans.cricket import likely, queries, roster


@pytest.fixture(scope="module")
def land(spark, data_dir):
    from crease.session import written

    land = queries.Landing(spark, f"{data_dir}/sf0.01")
    land.mentions, land.candidates, land.players_cdc = (written(t, "test") for t in (land.mentions, land.candidates, land.players_cdc))
    return land


def _by_mention(df):
    rows = df.collect()
    found = {(r.team_name, r.original_name): (r.person_id, r.probability) for r in rows}
    assert len(found) == len(rows)
    return found


def test_names_keep_their_person_when_a_vowel_changes(land):
    exact = land.exact.filter("person_id IS NOT NULL").groupBy("team_name", "original_name").agg(F.collect_set("person_id").alias("ids")).collect()
    exact = {(r.team_name, r.original_name): set(r.ids) for r in exact}
    found = _by_mention(likely.likely_person(land.mentions, land.players_cdc, land.candidates))
    assert len(found) == land.mentions.count()
    assert all(found[m][0] in ids for m, ids in exact.items())
    assert all(0 <= p <= 1 for _, p in found.values())

    # Misspellings made up for the test: every tenth name gets another vowel after its first letter.
    changed = {}
    for team, name in sorted(m for m, ids in exact.items() if len(ids) == 1)[::10]:
        at = [i for i, c in enumerate(name) if i and c.lower() in "aeiou"]
        if at:
            i = at[len(name) % len(at)]
            new = "aeiou"["aeiou".index(name[i].lower()) - 2]
            changed[name] = name[:i] + (new.upper() if name[i].isupper() else new) + name[i + 1:]
    spelling = F.create_map(*[F.lit(x) for pair in changed.items() for x in pair])
    swap = lambda c: F.coalesce(spelling[F.col(c)], F.col(c)).alias(c)
    contents = land.contents.withColumns({c: swap(c) for c in ("batsman", "bowler", "fielder")})
    after = _by_mention(likely.likely_person(roster.mention_roles(contents), land.players_cdc, land.candidates))
    kept = [after[t, changed[n]][0] in ids for (t, n), ids in exact.items() if n in changed and len(ids) == 1]
    assert len(kept) > 30 and sum(kept) >= 0.9 * len(kept)


def test_a_person_listed_twice_gets_at_most_half(land):
    twice = [r.person_id for r in land.exact.filter("person_id IS NOT NULL").select("person_id").distinct().orderBy("person_id").limit(20).collect()]
    again = lambda df, key: df.unionByName(df.filter(F.col(key).isin(twice)).withColumn(key, F.col(key) + 10**12))
    found = _by_mention(likely.likely_person(land.mentions, again(land.players_cdc, "id"), again(land.candidates, "person_id")))
    shares = [p for i, p in found.values() if i is not None and i % 10**12 in twice]
    assert shares and max(shares) <= 0.5


def test_empty_tables_and_missing_names(spark, land):
    nobody = likely.likely_person(land.mentions, land.players_cdc.limit(0), land.candidates.limit(0)).agg(F.count("person_id"), F.min("probability")).first()
    assert nobody[0] == 0 and nobody[1] > 0.9
    assert likely.likely_person(land.mentions.limit(0), land.players_cdc, land.candidates).isEmpty()
