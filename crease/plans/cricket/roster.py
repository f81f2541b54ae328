"""The roster: resolve free-text names of batters, bowlers, fielders and umpires to people.

Steps: person-team candidates from the profiles' team lists; mentions per team with their
dominant role; exact then phonetic matching within a team; umpires matched exactly against all
people; the union with roles filled from profiles. Every match is an equi-join on (team, key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.text import (
    initials_key,
    last_word,
    normalize_text,
    phonetic_key,
    remove_marker,
    replace_literal,
    strip_characters,
)
from crease.operators.columns import label_by_presence
from crease.operators.graph import connected_components
from crease.operators.matching import (
    explode_list_text,
    fill_from_lookup,
    filter_by_normalized_key,
    match_any_key,
    match_any_key_unblocked,
    match_phonetic,
    prefer_match,
)
from crease.operators.relational import distinct_across, dominant_label, role_counts, union_padded
from crease.session import ensure_checkpoint_dir

ROLE_ORDER = ["BATSMAN", "BOWLER", ""]
# Characters deleted from each listed team name, and the two-character list separator.
TEAM_ITEM_STRIP = "',[-]"
TEAM_LIST_SEPARATOR = "',"


def person_name_keys(players_cdc: DataFrame) -> DataFrame:
    """Matching keys per captured profile: normalised names, initials keys and Soundex codes."""
    full_sp = replace_literal("full_name", "-", " ")
    return players_cdc.select(
        F.col("id").alias("person_id"),
        normalize_text("name").alias("name_key"),
        normalize_text(full_sp).alias("full_key"),
        initials_key(full_sp).alias("initials_key"),
        initials_key("full_name").alias("umpire_initials_key"),
        phonetic_key("name").alias("name_code"),
        phonetic_key(full_sp).alias("full_code"),
        phonetic_key(initials_key(full_sp)).alias("initials_code"),
    )


def team_items(players: DataFrame) -> DataFrame:
    """Each profile row with one row per piece of its team list, cleaned (``team_item``)."""
    pieces = explode_list_text(players, "major_teams", TEAM_LIST_SEPARATOR, "__piece")
    return pieces.withColumn("team_item", strip_characters("__piece", TEAM_ITEM_STRIP)).drop("__piece")


def player_team_candidates(players_cdc: DataFrame, teams: DataFrame) -> DataFrame:
    """Profiles paired with every listed team that is a known team (normalised comparison)."""
    prof = players_cdc.select("id", "name", replace_literal("full_name", "-", " ").alias("full_name"), "major_teams")
    items = filter_by_normalized_key(team_items(prof), teams, "team_item", "team_name")
    return items.select(F.col("id").alias("person_id"), "name", "full_name", "team_item",
                        initials_key("full_name").alias("initials_key")).distinct()


def mention_roles(contents: DataFrame) -> DataFrame:
    """Per (team, name as written): the dominant role by appearances and its count.

    Ties go to BATSMAN, then BOWLER, then fielding (''). ``player_name`` drops ``(sub)``.
    """
    counts = role_counts(contents, [("batting_team", "batsman", "BATSMAN"), ("bowling_team", "bowler", "BOWLER"),
                                    ("bowling_team", "fielder", "")])
    dominant = dominant_label(counts.filter(F.col("original_name").isNotNull()), ["team_name", "original_name"],
                              "cnt", "role", ROLE_ORDER)
    player = remove_marker("original_name")
    return dominant.select("team_name", "original_name", player.alias("player_name"),
                           last_word(player).alias("player_last_name"), "role", "cnt")


_MENTION_COLS = ["team_name", "original_name", "player_name", "role"]
_CANDIDATE_ALIASES = ["name", "full_name", "initials_key"]


def exact_name_matches(mentions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates whose name, full name or initials key equals the mention's name, in its team."""
    return match_any_key(mentions.select(*_MENTION_COLS), candidates, "team_name", "player_name",
                         "team_item", _CANDIDATE_ALIASES, ["person_id", "full_name"])


def phonetic_name_matches(mentions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates whose name, full name or initials key sounds like the mention's name, in its team."""
    return match_phonetic(mentions.select(*_MENTION_COLS), candidates, "team_name", "player_name",
                          "team_item", _CANDIDATE_ALIASES, ["person_id", "full_name"])


def resolved_mentions(exact: DataFrame, phonetic: DataFrame) -> DataFrame:
    """Exact matches when a mention has any, otherwise every phonetic match (whole rows)."""
    cols = ["team_name", "player_name", "role", "person_id", "full_name"]
    return prefer_match(exact, phonetic, ["team_name", "player_name"], "person_id").select(*cols).distinct()


def distinct_umpires(match_cdc: DataFrame) -> DataFrame:
    """Distinct umpire names across the three umpire columns, as written (a NULL counts once)."""
    return distinct_across(match_cdc, ["umpire1", "umpire2", "umpire3"], "umpire")


def umpire_matches(umpires: DataFrame, players_cdc: DataFrame) -> DataFrame:
    """Umpires matched by exact name, full name or initials key to any person; no team, no Soundex."""
    people = players_cdc.select(F.col("id").alias("person_id"), "name", "full_name",
                                initials_key("full_name").alias("umpire_initials_key"))
    return match_any_key_unblocked(umpires, people, "umpire", ["name", "full_name", "umpire_initials_key"],
                                   ["person_id", "full_name"])


def game_player(resolved: DataFrame, umpires: DataFrame, players_cdc: DataFrame) -> DataFrame:
    """The roster: resolved players (fielding role filled from the profile) and umpires."""
    profile_role = players_cdc.select(
        "id", label_by_presence([("batting_style", "BATSMAN"), ("bowling_style", "BOWLER")], "").alias("profile_role"))
    players = fill_from_lookup(resolved, profile_role, "person_id", "id", "role", "profile_role", "")
    umps = umpires.select("person_id", F.lit(None).cast("string").alias("team_name"),
                          F.col("umpire").alias("player_name"), "full_name", F.lit("UMPIRE").alias("role"))
    cols = ["person_id", "team_name", "player_name", "full_name", "role"]
    return (union_padded(players.select(*cols), umps.select(*cols)).distinct()
            .filter(F.col("person_id").isNotNull()))


def unresolved_mentions(mentions: DataFrame, resolved: DataFrame) -> DataFrame:
    """Mentions under a NULL team, or whose (team, name) resolved to nobody."""
    found = resolved.filter(F.col("person_id").isNotNull()).select("team_name", "player_name").distinct()
    return mentions.join(found, ["team_name", "player_name"], "left_anti").select(*mentions.columns)


def ambiguous_mentions(resolved: DataFrame) -> DataFrame:
    """(team, name) pairs resolved to two or more distinct people, with the ids in ascending order."""
    pairs = resolved.filter(F.col("person_id").isNotNull()).select("team_name", "player_name", "person_id").distinct()
    return (pairs.groupBy("team_name", "player_name")
            .agg(F.count(F.lit(1)).alias("persons"), F.array_sort(F.collect_list("person_id")).alias("person_ids"))
            .filter(F.col("persons") >= 2))


def umpire_workload(match_cdc: DataFrame, umpires: DataFrame) -> DataFrame:
    """Captured match rows officiated per umpire person (a row counts once per person).

    Rows are first counted per umpire triple, so the join works on distinct triples and a row
    whose two columns resolve to one person is still counted once, without row identifiers.
    """
    triples = match_cdc.groupBy("umpire1", "umpire2", "umpire3").agg(F.count(F.lit(1)).alias("__rows"))
    per_triple = triples.select("umpire1", "umpire2", "umpire3", "__rows",
                                F.explode(F.array_distinct(F.array("umpire1", "umpire2", "umpire3"))).alias("umpire"))
    hits = umpires.filter(F.col("person_id").isNotNull()).select("umpire", "person_id").distinct()
    return (per_triple.join(hits, "umpire").select("umpire1", "umpire2", "umpire3", "__rows", "person_id").distinct()
            .groupBy("person_id").agg(F.sum("__rows").cast("bigint").alias("matches")))


def name_link_components(mentions: DataFrame, exact: DataFrame, phonetic: DataFrame) -> DataFrame:
    """Components of people and mentions linked, directly or through others, by any name match.

    Each mention links its people to the smallest of them (a star, never all pairs), which keeps
    the people connected exactly as the mention would; components are then found on people.
    The linked edges are checkpointed once, so the matching above runs a single time.
    """
    ensure_checkpoint_dir(exact.sparkSession)
    edges = (exact.unionByName(phonetic).filter(F.col("person_id").isNotNull())
             .select("team_name", "player_name", "person_id").distinct())
    hub = edges.groupBy("team_name", "player_name").agg(F.min("person_id").alias("hub"))
    linked = edges.join(hub, ["team_name", "player_name"]).checkpoint()
    links = linked.select(F.col("hub").alias("src"), F.col("person_id").alias("dst"))
    labels = connected_components(links.unionByName(links.select(F.col("dst").alias("src"), F.col("dst"))))
    persons = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_persons"))
    hubs = linked.select("team_name", "player_name", "hub").distinct()
    mention_comp = (hubs.join(labels, hubs["hub"] == labels["node"])
                    .groupBy("component").agg(F.count(F.lit(1)).alias("component_mentions")))
    return (labels.join(persons, "component").join(mention_comp, "component", "left")
            .select(F.col("node").alias("person_id"), F.col("component").alias("component_id"),
                    "component_persons", F.coalesce("component_mentions", F.lit(0)).cast("bigint").alias("component_mentions")))
