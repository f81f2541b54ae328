"""The one most likely person behind every name in the ball feed, with a probability learned without labels.

A name is compared with the people who share a key with it: anywhere the same spelling or consonants, and within the
team also a first word, a last word or a sound. Each pair falls into a pattern: how close the names are, and whether the
person is listed for the team. How often different people agree in a pattern by chance is counted on the profiles
themselves. How often a name agrees with its own person is learned by expectation maximisation over all names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.text import normalize_text
from crease.plans.cricket.roster import person_name_keys
from crease.session import written

#: How close a name is to a form of a person's name, from a shared part to the same spelling.
PART, SOUND, LETTER, EQUAL = range(4)
#: Whether the person is listed for the name's team; a name may have no team.
ELSEWHERE, LISTED, NO_TEAM = range(3)
PATTERNS = 12


def _consonants(name: str):
    return F.concat(F.substring(name, 1, 1), F.translate(F.expr(f"substring({name}, 2)"), "AEIOU", ""))


def _keyed(names: DataFrame) -> DataFrame:
    """Names once for each key under which they may meet; keys of parts and sounds hold within a team only."""
    words = F.split("name", " ")
    anywhere = F.array(F.struct(F.lit("").alias("place"), F.concat(F.lit("="), _consonants("name")).alias("key")))
    inside = F.array_distinct(F.array(*[F.struct(F.concat(F.lit("in "), "team").alias("place"), k.alias("key")) for k in (
        words[0], F.element_at(words, -1), F.concat(F.lit("~"), F.soundex("name")))]))
    return names.select("*", F.inline(F.when(F.col("team").isNull(), anywhere).otherwise(F.concat(anywhere, inside))))


def _closeness(name: str, form: str):
    last = lambda c: F.element_at(F.split(c, " "), -1)
    part = F.when(F.instr(name, " ") == 0, F.array_contains(F.split(form, " "), F.col(name))).otherwise(
        (last(name) == last(form)) & (F.substring(name, 1, 1) == F.substring(form, 1, 1)))
    return (F.when(F.col(name) == F.col(form), EQUAL).when(F.levenshtein(name, form, 1) >= 0, LETTER)
            .when((F.soundex(name) == F.soundex(form)) | (_consonants(name) == _consonants(form)), SOUND).when(part, PART))


def _patterns(names: DataFrame, forms: DataFrame, listed: DataFrame) -> DataFrame:
    """(team, name, own, person_id, pattern) of the people whom a name may mean; ``own`` is whom it is known to mean."""
    placed = forms.withColumn("team", F.lit(None).cast("string")).unionByName(forms.join(listed, "person_id"))
    people = _keyed(placed).select("place", "key", "person_id", F.col("name").alias("form")).distinct()
    pairs = (_keyed(names).join(people, ["place", "key"]).withColumn("close", _closeness("name", "form")).filter("close IS NOT NULL")
             .groupBy("team", "name", "own", "person_id").agg(F.max("close").alias("close")))
    at = F.when(F.col("team").isNull(), NO_TEAM).when(F.col("_in").isNotNull(), LISTED).otherwise(ELSEWHERE)
    teams = listed.select("person_id", "team", F.lit(True).alias("_in"))
    return pairs.join(teams, ["person_id", "team"], "left").select("team", "name", "own", "person_id", (at * 4 + F.col("close")).alias("pattern"))


def _sums(rows: DataFrame, values: list) -> list[float]:
    return [float(v or 0) for v in rows.agg(*[F.sum(v) for v in values]).first()]


def _learn(names: DataFrame, pairs: DataFrame, chance: list[float], rounds: int) -> tuple[list[float], list[float]]:
    """(weight of each pattern, weight of nobody for names with and without a team), to be compared within a name.

    Names with equal numbers of people in each pattern count as one row, so a round reads a small table.
    """
    tallies = [F.count_if(F.col("pattern") == p).alias(f"n{p}") for p in range(PATTERNS)]
    columns = [f"n{p}" for p in range(PATTERNS)]
    alike = written(names.select("team", "name").join(pairs.withColumnsRenamed({"team": "_t", "name": "_n"}), F.col("team").eqNullSafe(F.col("_t")) & (F.col("name") == F.col("_n")), "left")
                    .groupBy("team", "name").agg(*tallies).groupBy(F.col("team").isNull().alias("no_team"), *columns).agg(F.count("*").alias("names")), "likely-person")
    without, all_ = _sums(alike, [F.when(F.col("no_team"), F.col("names")), F.col("names")])
    totals = [all_ - without] * 8 + [without] * 4
    share, nobody = [0.1] * PATTERNS, [0.2, 0.6]
    for _ in range(rounds):
        weights = [s / c for s, c in zip(share, chance)]
        found = [F.col(n) * F.lit(w) for n, w in zip(columns, weights)]
        whole = sum(found, F.when(F.col("no_team"), F.lit(nobody[1])).otherwise(F.lit(nobody[0])))
        meant = _sums(alike, [F.col("names") * f / whole for f in found])
        # Half a name is added to every pattern and to nobody, so that none becomes impossible; rounding makes reruns equal.
        before, share = share, [round((m + 0.5) / (t + 4.5), 9) for m, t in zip(meant, totals)]
        nobody = [max(1e-6, 1 - sum(share[:8])), max(1e-6, 1 - sum(share[8:]))]
        if max(abs(a - b) for a, b in zip(before, share)) < 1e-4:
            break
    return [s / c for s, c in zip(share, chance)], nobody


def likely_person(mentions: DataFrame, players_cdc: DataFrame, candidates: DataFrame, rounds: int = 50) -> DataFrame:
    """(team_name, original_name, person_id, probability) of every mention; ``person_id`` is NULL if most likely nobody listed is meant.

    People of the team with exactly the mention's name go before all others. Of people who are equally likely the
    smallest id is named, and they share the probability, so a person listed twice never gets more than half.
    """
    keys = person_name_keys(players_cdc).filter("person_id IS NOT NULL")
    forms = keys.select("person_id", F.explode(F.array("name_key", "full_key", "initials_key")).alias("name")).withColumn("name", normalize_text("name")).filter("name <> ''").distinct()
    listed = candidates.filter("person_id IS NOT NULL").select("person_id", normalize_text("team_item").alias("team")).distinct()
    forms, listed = written(forms, "likely-person"), written(listed, "likely-person")

    known = keys.select("person_id", F.col("name_key").alias("name")).filter("name <> ''").distinct()
    known = known.join(listed, "person_id").unionByName(known.withColumn("team", F.lit(None).cast("string"))).withColumnRenamed("person_id", "own")
    without, all_ = _sums(known, [F.col("team").isNull().cast("int"), F.lit(1)])
    others = _patterns(known, forms, listed).filter("own <> person_id")
    agree = _sums(others, [(F.col("pattern") == p).cast("int") for p in range(PATTERNS)])
    chance = [(a + 0.5) / (n + 1) for a, n in zip(agree, [all_ - without] * 8 + [without] * 4)]

    named = mentions.select("team_name", "original_name", normalize_text("team_name").alias("team"), normalize_text("player_name").alias("name"))
    named = written(named, "likely-person")
    names = named.select("team", "name", F.lit(None).cast("long").alias("own")).distinct()
    pairs = written(_patterns(names, forms, listed).drop("own"), "likely-person")
    weights, nobody = _learn(names, pairs, chance, rounds)

    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("pattern") + 1)
    exact = F.col("pattern") == LISTED * 4 + EQUAL
    best = pairs.groupBy(F.col("team").alias("_t"), F.col("name").alias("_n")).agg(
        F.sum(weight).alias("all"), F.max(F.struct(exact.alias("exact"), weight.alias("weight"), (-F.col("person_id")).alias("id"))).alias("best"))
    none = F.when(F.col("team").isNull(), F.lit(nobody[1])).otherwise(F.lit(nobody[0]))
    someone = F.coalesce(F.col("best.exact") | (F.col("best.weight") >= none), F.lit(False))
    return (named.join(best, F.col("team").eqNullSafe(F.col("_t")) & (F.col("name") == F.col("_n")), "left")
            .select("team_name", "original_name", F.when(someone, -F.col("best.id")).alias("person_id"),
                    F.round(F.when(someone, F.col("best.weight")).otherwise(none) / (none + F.coalesce("all", F.lit(0.0))), 6).alias("probability")))
