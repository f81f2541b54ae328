"""Runnable jobs over a folder of landing tables: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds one Parquet file per landing table (``deliveries``, ``match_info``,
``players_info``, ``team_aliases``). Report jobs are pure plans over the landed rows. Jobs that
build a table (change capture, dimensions, quarantines) run their incremental write into a fresh
table store under the cluster's shared folder and return the written table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crease.plans.cricket import capture, chase, current, likely, models, roster, stats
from crease.session import fresh_dir, written
from crease.sinks.store import TableStore


class Landing:
    """Lazily read landing tables and the shared intermediate plans built from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return capture.read_landing(self.spark, self.folder, name)

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.table("deliveries")

    @cached_property
    def match_info(self) -> DataFrame:
        return self.table("match_info")

    @cached_property
    def players_info(self) -> DataFrame:
        return self.table("players_info")

    @cached_property
    def aliases(self) -> DataFrame:
        return self.table("team_aliases")

    @cached_property
    def match_cdc(self) -> DataFrame:
        return capture.match_info_captured(self.match_info)

    @cached_property
    def players_cdc(self) -> DataFrame:
        return capture.players_info_captured(self.players_info)

    @cached_property
    def contents(self) -> DataFrame:
        return capture.delivery_contents(self.deliveries)

    @cached_property
    def current_balls(self) -> DataFrame:
        return current.current_deliveries(capture.deliveries_captured(self.deliveries))

    def keep_balls(self) -> Landing:
        """Write the captured balls once, for reports that need them both as captured and as current."""
        balls = written(current.with_current(capture.deliveries_captured(self.deliveries)).drop("row_hash_id", capture.TS), "balls")
        self.contents, self.current_balls = balls.drop("is_current"), balls.filter("is_current").drop("is_current")
        return self

    @cached_property
    def scorecards(self) -> DataFrame:
        return models.scorecard(self.contents, self.match_cdc)

    @cached_property
    def teams(self) -> DataFrame:
        return models.team(self.match_cdc, self.aliases)

    @cached_property
    def mentions(self) -> DataFrame:
        return roster.mention_roles(self.contents)

    @cached_property
    def candidates(self) -> DataFrame:
        return roster.player_team_candidates(self.players_cdc, self.teams)

    @cached_property
    def exact(self) -> DataFrame:
        return roster.exact_name_matches(self.mentions, self.candidates)

    @cached_property
    def phonetic(self) -> DataFrame:
        return roster.phonetic_name_matches(self.mentions, self.candidates)

    @cached_property
    def resolved(self) -> DataFrame:
        return roster.resolved_mentions(self.exact, self.phonetic)

    @cached_property
    def umpires(self) -> DataFrame:
        return roster.umpire_matches(roster.distinct_umpires(self.match_cdc), self.players_cdc)

    @cached_property
    def roster(self) -> DataFrame:
        return roster.game_player(self.resolved, self.umpires, self.players_cdc)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, fresh_dir(spark, label))


# ----- change capture and dimensions ---------------------------------------------------------------
def match_info_cdc(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "match_info_cdc")
    capture.run_match_info_cdc(store, Landing(spark, folder).match_info)
    return store.read("match_info_cdc")


def players_info_cdc(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "players_info_cdc")
    capture.run_players_info_cdc(store, Landing(spark, folder).players_info)
    return store.read("players_info_cdc")


def deliveries_cdc(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "deliveries_cdc")
    capture.run_deliveries_cdc(store, Landing(spark, folder).deliveries)
    return store.read("deliveries_cdc")


def team(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    store = _store(spark, "team")
    models.run_team(store, land.match_cdc, land.aliases)
    return store.read("team")


def game(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    store = _store(spark, "game")
    models.run_game(store, land.match_cdc, land.aliases)
    return store.read("game")


def person(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    store = _store(spark, "person")
    models.run_person(store, land.players_cdc)
    return store.read("person")


def players_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "players_current")
    land = Landing(spark, folder)
    from crease.plans.cricket.flow import run_players_upsert
    run_players_upsert(store, land.players_info)
    return store.read("players_current")


def person_row_hash(spark: SparkSession, folder: str) -> DataFrame:
    return stats.person_row_hash(Landing(spark, folder).players_cdc)


def match_change_classes(spark: SparkSession, folder: str) -> DataFrame:
    return stats.match_change_classes(Landing(spark, folder).match_info)


# ----- standings and scorecards --------------------------------------------------------------------
def points_table_season(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "points_table_season")
    store.rebuild(models.points_table_season(Landing(spark, folder).match_cdc), "points_table_season")
    return store.read("points_table_season")


def season_top_three(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "season_top_three")
    store.rebuild(models.season_top_three(points_table_season(spark, folder)), "season_top_three")
    return store.read("season_top_three")


def points_table_canonical(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return models.points_table_canonical(land.match_cdc, land.aliases)


def scorecard(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "scorecard")
    store.rebuild(Landing(spark, folder).scorecards, "scorecard")
    return store.read("scorecard")


def legal_balls_per_over(spark: SparkSession, folder: str) -> DataFrame:
    return models.legal_balls_per_over(Landing(spark, folder).contents)


def innings_totals(spark: SparkSession, folder: str) -> DataFrame:
    return models.innings_totals(Landing(spark, folder).contents)


# ----- match records -------------------------------------------------------------------------------
def team_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return stats.team_head_to_head(land.match_cdc, land.aliases)


def toss_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return stats.toss_outcome(Landing(spark, folder).match_cdc)


def venue_summary(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return stats.venue_summary(land.match_cdc, land.scorecards)


def player_of_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stats.player_of_match_counts(Landing(spark, folder).match_cdc)


def innings_vs_result(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return stats.innings_vs_result(land.match_cdc, land.scorecards)


def season_team_record(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return stats.season_team_record(land.match_cdc, land.aliases)


def top_innings_per_season(spark: SparkSession, folder: str) -> DataFrame:
    return stats.top_innings_per_season(Landing(spark, folder).scorecards)


# ----- ball reports --------------------------------------------------------------------------------
def innings_progression(spark: SparkSession, folder: str) -> DataFrame:
    return stats.innings_progression(Landing(spark, folder).contents)


def batting_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return stats.batting_by_name(Landing(spark, folder).contents)


def bowling_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return stats.bowling_by_name(Landing(spark, folder).contents)


def fielding_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return stats.fielding_by_name(Landing(spark, folder).contents)


def extras_by_team(spark: SparkSession, folder: str) -> DataFrame:
    return stats.extras_by_team(Landing(spark, folder).contents)


def dismissal_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return stats.dismissal_breakdown(land.contents, land.match_info)


def super_over_results(spark: SparkSession, folder: str) -> DataFrame:
    return stats.super_over_results(Landing(spark, folder).contents)


def partnership_runs(spark: SparkSession, folder: str) -> DataFrame:
    return stats.partnership_runs(Landing(spark, folder).contents)


def bowler_spells(spark: SparkSession, folder: str) -> DataFrame:
    return stats.bowler_spells(Landing(spark, folder).contents)


def orphan_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return stats.orphan_deliveries(land.deliveries, land.match_info)


def corrected_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return stats.corrected_deliveries(Landing(spark, folder).deliveries)


def repeated_match_ids(spark: SparkSession, folder: str) -> DataFrame:
    return stats.repeated_match_ids(Landing(spark, folder).match_info)


def team_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return stats.team_name_variants(land.deliveries, land.match_info, land.players_info)


# ----- roster --------------------------------------------------------------------------------------
def person_name_keys(spark: SparkSession, folder: str) -> DataFrame:
    return roster.person_name_keys(Landing(spark, folder).players_cdc)


def player_team_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).candidates


def mention_roles(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).mentions


def exact_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).exact


def phonetic_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).phonetic


def resolved_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).resolved


def distinct_umpires(spark: SparkSession, folder: str) -> DataFrame:
    return roster.distinct_umpires(Landing(spark, folder).match_cdc)


def umpire_matches(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).umpires


def umpire_workload(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return roster.umpire_workload(land.match_cdc, land.umpires)


def game_player(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    store = _store(spark, "game_player")
    models.run_team(store, land.match_cdc, land.aliases)
    land.teams = store.read("team")
    store.rebuild(land.roster, "game_player")
    return store.read("game_player")


def game_player_appended(spark: SparkSession, folder: str, runs: int = 2) -> DataFrame:
    """The roster written as a keyless table that every run appends a full copy to."""
    land = Landing(spark, folder)
    store = _store(spark, "game_player_appended")
    built = _store(spark, "game_player_once")
    built.rebuild(land.roster, "game_player")
    for _ in range(runs):
        store.incremental_append(built.read("game_player"), "game_player_appended")
    return store.read("game_player_appended")


def unresolved_mentions(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return roster.unresolved_mentions(land.mentions, land.resolved)


def ambiguous_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return roster.ambiguous_mentions(Landing(spark, folder).resolved)


def name_link_components(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return roster.name_link_components(land.mentions, land.exact, land.phonetic)


def likely_person(spark: SparkSession, folder: str) -> DataFrame:
    """The most likely person behind every name of the feed, with its probability."""
    land = Landing(spark, folder)
    return likely.likely_person(land.mentions, land.players_cdc, land.candidates)


# ----- tables that follow edits --------------------------------------------------------------------
def current_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "current_deliveries")
    capture.run_deliveries_cdc(store, Landing(spark, folder).deliveries)
    current.run_current_deliveries(store, store.read("deliveries_cdc"))
    return store.read("current_deliveries")


def person_history(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "person_history")
    current.run_person_history(store, Landing(spark, folder).players_info)
    return store.read("person_history")


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return current.load_ledger(land.deliveries, land.match_info, land.players_info)


def player_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return current.player_statistics(Landing(spark, folder).players_info)


def league_table(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return current.league_table(land.match_cdc, land.current_balls)


def player_season_figures(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder).keep_balls()
    return current.player_season_figures(land.current_balls, land.match_cdc, land.resolved)


def batter_against_bowler(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder).keep_balls()
    return current.batter_against_bowler(land.current_balls, land.resolved)


def adjusted_player_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per ball of every batter and bowler, adjusted for their opponents."""
    land = Landing(spark, folder).keep_balls()
    return current.adjusted_player_ratings(land.current_balls, land.resolved)


def restated_standings(spark: SparkSession, folder: str) -> DataFrame:
    return current.restated_standings(Landing(spark, folder).match_info)


def chase_win_probability(spark: SparkSession, folder: str, first_season: int = 2022) -> DataFrame:
    """The chasing side's chance before every ball of the second innings of recent seasons, learned from earlier ones."""
    land = Landing(spark, folder)
    return chase.chase_win_probability(land.match_cdc, land.current_balls, first_season)


# ----- flows ---------------------------------------------------------------------------------------
def build_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Capture tables then the seven models, from the landing folder's published raw tables."""
    return _build(spark, folder, _store(spark, "models"))


def _build(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    from crease.plans.cricket.flow import build_all_models as build

    land = Landing(spark, folder)
    raw = {"deliveries": land.deliveries, "match_info": land.match_info, "players_info": land.players_info}
    return build(spark, store, raw, land.aliases)


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "DataFrame", "SparkSession", "TableStore", "Landing", "annotations", "cached_property", "capture", "chase", "checks",
    "current", "estimates", "likely", "models", "roster", "stats", "fresh_dir", "written"}]
