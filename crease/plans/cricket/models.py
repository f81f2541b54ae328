"""The modelled tables: team, game, person, standings, top three and scorecards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.columns import canonicalize_values, project_rename, stamp_audit
from crease.operators.incremental import after_high_water_mark, null_safe_anti_join
from crease.operators.relational import (
    award_points,
    count_where,
    distinct_across,
    join_dimension,
    rank_within,
)
from crease.plans.cricket.schemas import GAME, PERSON, TEAM, TS
from crease.sinks.store import TableStore

TEAM_COLUMNS_OF_MATCH = ["team1", "team2", "toss_winner", "winner"]


def map_teams(df: DataFrame, aliases: DataFrame, columns=("team1", "team2", "winner")) -> DataFrame:
    """Replace renamed team names by the name they map to, in each given column (exact match)."""
    return canonicalize_values(df, list(columns), aliases, "alias", "team_name")


# ----- team ---------------------------------------------------------------------------------------
def team(match_cdc: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct canonical team names from both sides of every captured match (a NULL counts once)."""
    return distinct_across(map_teams(match_cdc.select("team1", "team2"), aliases, ["team1", "team2"]),
                           ["team1", "team2"], "team_name")


def run_team(store: TableStore, match_cdc: DataFrame, aliases: DataFrame, name: str = "team") -> str:
    """Merge on ``team_name``: insert names not yet in the table; the table only grows."""
    names = team(match_cdc, aliases)
    if store.exists(name):
        names = null_safe_anti_join(names, store.read(name, TEAM), ["team_name"])
    return store.append(names.select(*TEAM.fieldNames()), name)


# ----- game ---------------------------------------------------------------------------------------
def game_rows(match_cdc: DataFrame, aliases: DataFrame, run_ts: datetime | str | None = None) -> DataFrame:
    """Match dimension rows: renamed columns, renamed teams mapped, upstream and run timestamps."""
    mapped = map_teams(match_cdc, aliases, TEAM_COLUMNS_OF_MATCH)
    rows = project_rename(mapped, [
        ("id", "match_id"), ("season", "season"), ("venue", "match_stadium"), ("city", "match_city"),
        ("date", "match_date"), ("team1", "team1"), ("team2", "team2"), ("toss_winner", "toss_winner"),
        ("toss_decision", "toss_decision"), ("result", "match_result"), ("dl_applied", "dl_applied"),
        ("winner", "match_winner"), ("win_by_runs", "win_by_runs"), ("win_by_wickets", "win_by_wickets"),
        ("player_of_match", "player_of_match"), ("umpire1", "umpire1"), ("umpire2", "umpire2"),
        ("umpire3", "umpire3"), (TS, TS)])
    return stamp_audit(rows, run_ts, TS, keep_as="src_ts").select(*GAME.fieldNames())


def run_game(store: TableStore, match_cdc: DataFrame, aliases: DataFrame,
             run_ts: datetime | str | None = None, name: str = "game") -> str:
    """Upsert on ``match_id`` the capture rows newer than the table's largest ``src_ts``."""
    target = store.read(name, GAME) if store.exists(name) else None
    batch = after_high_water_mark(match_cdc, target, TS, "src_ts")
    return store.merge_upsert(game_rows(batch, aliases, run_ts), name, ["match_id"])


# ----- person -------------------------------------------------------------------------------------
def person_rows(players_cdc: DataFrame, run_ts: datetime | str | None = None) -> DataFrame:
    """Person dimension rows: renamed columns, upstream and run timestamps."""
    rows = players_cdc.withColumnsRenamed({"id": "person_id", "name": "person_name"})
    return stamp_audit(rows, run_ts, TS, keep_as="src_ts").select(*PERSON.fieldNames())


def run_person(store: TableStore, players_cdc: DataFrame, run_ts: datetime | str | None = None,
               name: str = "person") -> str:
    """Upsert on ``person_id`` the capture rows newer than the table's largest ``src_ts``."""
    target = store.read(name, PERSON) if store.exists(name) else None
    batch = after_high_water_mark(players_cdc, target, TS, "src_ts")
    return store.merge_upsert(person_rows(batch, run_ts), name, ["person_id"])


# ----- standings ----------------------------------------------------------------------------------
def standing_order():
    """Points descending, then team name ascending in code-point order with NULL last."""
    return [F.col("total_points").desc(), F.col("team_name").asc_nulls_last()]


def points_table_season(match_cdc: DataFrame) -> DataFrame:
    """Two points per captured match row to its winner (as written), ranked within each season."""
    pts = award_points(match_cdc, "season", "winner")
    return rank_within(pts, ["season"], standing_order()).select("season", "team_name", "total_points", "rnk")


def points_table_canonical(match_cdc: DataFrame, aliases: DataFrame) -> DataFrame:
    """Standings after mapping renamed winners to their canonical team name."""
    return points_table_season(map_teams(match_cdc.select("season", "winner"), aliases, ["winner"]))


def season_top_three(points: DataFrame, k: int = 3) -> DataFrame:
    """The standings rows ranked 1..k in each season."""
    return points.filter(F.col("rnk") <= k)


# ----- scorecards ---------------------------------------------------------------------------------
def per_over(contents: DataFrame) -> DataFrame:
    """Runs, wickets and legal balls per (match, inning, batting team, over) of captured balls."""
    legal = (F.col("wide_runs") == 0) & (F.col("noball_runs") == 0)
    return (contents.groupBy("match_id", "inning", "batting_team", "over")
            .agg(F.sum("total_runs").alias("runs"), F.count("dismissal_kind").alias("wickets"),
                 count_where(legal).alias("legal_balls"), F.count(F.lit(1)).alias("deliveries")))


def legal_balls_per_over(contents: DataFrame) -> DataFrame:
    """Legal balls (neither wide nor no-ball; NULL does not count) per (match, inning, over)."""
    return (per_over(contents).groupBy("match_id", "inning", "over")
            .agg(F.sum("legal_balls").cast("bigint").alias("balls")))


def innings_totals(contents: DataFrame) -> DataFrame:
    """Runs, wickets, last over and balls of every innings in the feed, with or without a match."""
    return (per_over(contents).groupBy("match_id", "inning", "batting_team")
            .agg(F.sum("runs").cast("bigint").alias("runs"), F.sum("wickets").cast("bigint").alias("wickets"),
                 F.max("over").alias("last_over"), F.sum("deliveries").cast("bigint").alias("deliveries")))


def scorecard(contents: DataFrame, match_cdc: DataFrame) -> DataFrame:
    """Innings scorecards with match details.

    Balls are reduced to innings totals before the join, so the join moves a few rows per match
    instead of every ball; a match with k capture rows still counts its innings k times.
    ``balls`` is the legal balls of the innings' last over (any batting team).
    """
    overs = per_over(contents).withColumn(
        "balls", F.sum("legal_balls").over(Window.partitionBy("match_id", "inning", "over")))
    innings = (overs.groupBy("match_id", "inning", "batting_team")
               .agg(F.sum("runs").alias("runs"), F.sum("wickets").alias("wickets"), F.max("over").alias("last_over"),
                    F.max_by("balls", "over").alias("balls")))
    matches = match_cdc.select(F.col("id").alias("match_id"), "season", "venue", "city",
                               F.col("date").alias("match_date"), "winner")
    keys = ["match_id", "season", "venue", "city", "match_date", "winner", "inning", "batting_team"]
    totals = (join_dimension(innings, matches, "match_id")
              .groupBy(*keys)
              .agg(F.sum("runs").cast("bigint").alias("runs"), F.sum("wickets").cast("bigint").alias("wicket_gone"),
                   F.max("last_over").alias("over"),
                   F.max(F.when(F.col("inning").isNotNull(), F.col("balls"))).alias("balls")))
    return totals.select(*keys, "runs", "wicket_gone", "over",
                         F.coalesce("balls", F.lit(0)).cast("bigint").alias("balls"))
