"""Tables that follow edits: current balls, profile history, the ledger of loads, and figures built on current balls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crease.functions.keys import surrogate_key
from crease.functions.text import remove_marker
from crease.operators.effects import two_way_effects
from crease.operators.incremental import after_high_water_mark, latest_by_key
from crease.operators.relational import count_where
from crease.plans.cricket import capture
from crease.plans.cricket.schemas import DELIVERIES_CDC, MATCH_COLUMNS, PROFILE_COLUMNS, TS
from crease.plans.cricket.models import points_table_season
from crease.plans.cricket.stats import NOT_BOWLER_WICKETS, POSITION
from crease.session import written
from crease.sinks.store import DEALT, TableStore

HISTORY_KEY = ["person_id", "valid_from"]
LEGAL = "wide_runs = 0 AND noball_runs = 0"


def current_deliveries(captured: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One captured ball per position: the version that first landed last, ties going to the smallest hash.

    ``within`` names columns that follow from the match and by which the balls already lie together.
    """
    newest = Window.partitionBy(*POSITION, *within).orderBy(F.desc(TS), "row_hash_id")
    return captured.withColumn("_nth", F.row_number().over(newest)).filter("_nth = 1").drop("_nth")


def with_current(captured: DataFrame) -> DataFrame:
    """Captured balls with ``is_current``: whether :func:`current_deliveries` keeps them."""
    newest = Window.partitionBy(*POSITION).orderBy(F.desc(TS), "row_hash_id")
    return captured.withColumn("is_current", F.row_number().over(newest) == 1)


def run_current_deliveries(store: TableStore, captured: DataFrame, name: str = "current_deliveries") -> None:
    """Replace the stored balls that captures newer than the table correct, and add new ones; else leave it alone."""
    target = store.read(name, DELIVERIES_CDC) if store.exists(name) else None
    pending = after_high_water_mark(captured, target, TS, TS)
    if target is None or not pending.isEmpty():
        newest = current_deliveries(store.dealt(pending, name, capture.BALL_BUCKETS), DEALT)
        store.merge_into_buckets(newest if target is None else written(newest, name), name, POSITION, capture.BALL_BUCKETS)


def person_history(players_info: DataFrame) -> DataFrame:
    """Every version of a person's profile with the period in which it was valid; the current one has no end.

    A version starts with the first load of an id and with each load whose profile differs from the one before it. Of an
    id's rows in one load, that with the largest ``row_index`` counts. Rows without an id have no history.
    """
    return _versions(_profile_per_load(players_info))


def _profile_per_load(players_info: DataFrame) -> DataFrame:
    in_load = Window.partitionBy("id", TS).orderBy(F.desc("row_index"), surrogate_key(PROFILE_COLUMNS))
    return players_info.filter("id IS NOT NULL").select(*PROFILE_COLUMNS, TS, F.row_number().over(in_load).alias("_nth")).filter("_nth = 1").drop("_nth")


def _versions(rows: DataFrame) -> DataFrame:
    in_time, profile = Window.partitionBy("id").orderBy(TS), F.struct(*PROFILE_COLUMNS)
    starts = rows.withColumn("_same", profile.eqNullSafe(F.lag(profile).over(in_time))).filter("NOT _same")
    return starts.select(F.col("id").alias("person_id"), *PROFILE_COLUMNS[1:], F.col(TS).alias("valid_from"), F.lead(TS).over(in_time).alias("valid_to"))


def run_person_history(store: TableStore, players_info: DataFrame, name: str = "person_history") -> None:
    """Add the versions of new loads to the stored history, and close the versions that they replace.

    Only loads after the newest stored version are read, and only the buckets of people in them. Without a changed profile
    nothing is written.
    """
    if not store.exists(name):
        return store.merge_into_buckets(written(person_history(players_info), name), name, HISTORY_KEY, HISTORY_KEY[:1])
    pending = _profile_per_load(after_high_water_mark(players_info, store.read(name), TS, "valid_from"))
    people = pending.select(F.col("id").alias("person_id"))
    current = store.read(name, buckets=store.touched_buckets(people, name, HISTORY_KEY[:1])).filter("valid_to IS NULL")
    open_ = current.join(people, "person_id", "left_semi").withColumnsRenamed({"person_id": "id", "valid_from": TS})
    versions = _versions(pending.unionByName(open_.select(*pending.columns)))
    unchanged = current.select("person_id", "valid_from", F.lit(True).alias("_known"))
    changed = written(versions.join(unchanged, HISTORY_KEY, "left").filter("_known IS NULL OR valid_to IS NOT NULL").drop("_known"), name)
    if not changed.isEmpty():
        store.merge_into_buckets(changed, name, HISTORY_KEY, HISTORY_KEY[:1])


def _keyed_ledger(landed: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Rows per load of a table captured by id: a content not in its id's first load is an edit that capture ignores."""
    contents = landed.groupBy(*columns, TS).agg(F.count(F.lit(1)).alias("n"))
    contents = contents.withColumn("_first", F.min(TS).over(Window.partitionBy(*columns)))
    ids = landed.groupBy(F.col("id").alias("_id")).agg(F.min(TS).alias("_captured"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return (contents.join(ids, F.col("id").eqNullSafe(F.col("_id"))).groupBy(F.lit(table).alias("table_name"), F.col(TS).alias("load_ts"))
            .agg(F.sum("n").alias("rows_landed"), total(F.col(TS) == F.col("_captured")).alias("rows_captured"),
                 total(F.col("_first") > F.col("_captured")).alias("edits_ignored")))


def load_ledger(deliveries: DataFrame, match_info: DataFrame, players_info: DataFrame) -> DataFrame:
    """What became of every landed row, per table and load: captured, an ignored edit, or a repeat."""
    captured = capture.deliveries_captured(deliveries).groupBy(F.col(TS).alias("load_ts")).agg(F.count(F.lit(1)).alias("rows_captured"))
    balls = (deliveries.groupBy(F.col(TS).alias("load_ts")).agg(F.count(F.lit(1)).alias("rows_landed")).join(captured, "load_ts", "left")
             .select(F.lit("deliveries").alias("table_name"), "load_ts", "rows_landed",
                     F.coalesce("rows_captured", F.lit(0)).alias("rows_captured"), F.lit(0).cast("long").alias("edits_ignored")))
    loads = balls.unionByName(_keyed_ledger(match_info, MATCH_COLUMNS, "match_info")).unionByName(_keyed_ledger(players_info, PROFILE_COLUMNS, "players_info"))
    return loads.withColumn("repeats", F.expr("rows_landed - rows_captured - edits_ignored"))


def player_statistics(players_info: DataFrame) -> DataFrame:
    """One row per number among the statistics of a person's latest load, whatever statistics columns there are.

    A column's name gives discipline, format and statistic: ``bowling_list_a_econ`` is bowling, list_a, econ. Cells that
    are not plain numbers give no row.
    """
    latest = latest_by_key(players_info.filter("id IS NOT NULL"), ["id"], TS)
    cells = []
    for field in players_info.schema:
        discipline, *middle = field.name.split("_")
        if discipline not in ("batting", "bowling") or not middle or middle == ["style"]:
            continue
        cell = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            cell = F.when(F.trim(cell).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), F.trim(cell))
        cells.append(F.struct(F.lit(discipline).alias("discipline"), F.lit("_".join(middle[:-1])).alias("format"),
                              F.lit(middle[-1]).alias("statistic"), cell.cast("double").alias("value")))
    if not cells:
        raise ValueError("the profiles have no statistics columns")
    return latest.select(F.col("id").alias("person_id"), F.inline(F.array(*cells))).filter("value IS NOT NULL AND NOT isnan(value)").distinct()


def league_table(match_cdc: DataFrame, balls: DataFrame) -> DataFrame:
    """Every team of a season by points, then by net run rate: runs per over scored minus those conceded.

    Wins give two points and matches without a winner one. Super overs and matches without a result don't count for the
    rate, and a side that is all out is taken to have faced its full 20 overs.
    """
    clean = lambda c: F.upper(F.trim(c))
    matches = match_cdc.filter("id IS NOT NULL").select("id", "season", "team1", "team2", "result", "winner").distinct()
    sides = (matches.filter(clean("team1") != clean("team2"))
             .select("id", "season", (F.col("result") != "no result").alias("rated"), clean("winner").alias("winner"),
                     F.explode(F.array(clean("team1"), clean("team2"))).alias("team_name")))
    out = F.col("dismissal_kind").isNotNull() & ~F.col("dismissal_kind").isin("", "retired hurt")
    innings = (balls.filter("is_super_over = 0").groupBy(F.col("match_id").alias("id"), "inning", clean("batting_team").alias("team_name"))
               .agg(F.sum("total_runs").alias("runs"), count_where(F.expr(LEGAL)).alias("legal"), count_where(out).alias("wickets"))
               .withColumn("legal", F.when(F.col("wickets") >= 10, F.greatest("legal", F.lit(120))).otherwise(F.col("legal"))))
    scored = innings.groupBy("id", "team_name").agg(F.sum("runs").alias("runs"), F.sum("legal").alias("legal"))
    both = scored.groupBy("id").agg(F.sum("runs").alias("all_runs"), F.sum("legal").alias("all_legal"))
    rated = lambda c: F.sum(F.when(F.col("rated"), F.coalesce(c, F.lit(0))).otherwise(0))
    rate = lambda runs, legal: F.col(runs) * 6.0 / F.nullif(F.col(legal), F.lit(0))
    teams = (sides.join(scored, ["id", "team_name"], "left").join(both, "id", "left").groupBy("season", "team_name")
             .agg(F.count(F.lit(1)).alias("played"), count_where(F.col("winner") == F.col("team_name")).alias("won"),
                  count_where(F.col("winner").isNull()).alias("no_winner"), rated("runs").alias("runs"), rated("legal").alias("legal"),
                  rated("all_runs").alias("all_runs"), rated("all_legal").alias("all_legal"))
             .withColumns({"points": F.expr("2 * won + no_winner"), "all_runs": F.expr("all_runs - runs"), "all_legal": F.expr("all_legal - legal")})
             .withColumn("net_run_rate", (rate("runs", "legal") - rate("all_runs", "all_legal")).cast("double")))
    order = Window.partitionBy("season").orderBy(F.desc("points"), F.desc_nulls_last("net_run_rate"), "team_name")
    return teams.select("season", "team_name", "played", "won", "no_winner", "points", "net_run_rate", F.row_number().over(order).alias("rnk"))


def credited_people(resolved: DataFrame) -> DataFrame:
    """(team, name, person_id) of the names that lead to exactly one person."""
    return (resolved.groupBy(F.col("team_name").alias("team"), F.col("player_name").alias("name"))
            .agg(F.min("person_id").alias("person_id"), F.max("person_id").alias("_other")).filter("person_id = _other").drop("_other"))


def batter_against_bowler(balls: DataFrame, resolved: DataFrame) -> DataFrame:
    """Balls, runs and dismissals of every batter against every bowler; names without a single person share a NULL one."""
    wicket = F.col("dismissal_kind").isNotNull() & ~F.col("dismissal_kind").isin(*NOT_BOWLER_WICKETS)
    figures = ["balls_faced", "runs", "dismissals"]
    sums = [F.sum(f).alias(f) for f in figures]
    rows = balls.groupBy("batting_team", "batsman", "bowling_team", "bowler").agg(
        count_where(F.col("wide_runs") == 0).alias("balls_faced"), F.sum("batsman_runs").alias("runs"), count_where(wicket).alias("dismissals"))
    for team, name, person in (("batting_team", "batsman", "batter_id"), ("bowling_team", "bowler", "bowler_id")):
        people = credited_people(resolved).select(F.col("team").alias("_team"), F.col("name").alias("_name"), F.col("person_id").alias(person))
        rows = rows.join(people, (F.col(team) == F.col("_team")) & (remove_marker(name) == F.col("_name")), "left").drop("_team", "_name")
    return rows.groupBy("batter_id", "bowler_id").agg(*sums)


def adjusted_player_ratings(balls: DataFrame, resolved: DataFrame, penalty: float = 100) -> DataFrame:
    """Runs per ball of every batter and bowler, as they are and adjusted for the opponents whom they faced.

    A batter's and a bowler's effect are added to the mean of all balls but wides. ``penalty`` draws the effects of
    people with few balls towards none.
    """
    pairs = batter_against_bowler(balls.filter("wide_runs = 0"), resolved)
    rated = two_way_effects(pairs.select(F.col("batter_id").alias("first"), F.col("bowler_id").alias("second"), F.col("balls_faced").alias("n"), F.col("runs").alias("total")), penalty)
    return rated.select(F.when(F.col("side") == 0, "BATSMAN").otherwise("BOWLER").alias("role"), F.col("id").alias("person_id"), F.col("n").alias("balls"),
                        (F.col("total") / F.col("n")).alias("runs_per_ball"), (F.col("mean") + F.col("effect")).alias("adjusted_runs_per_ball"))


def restated_standings(match_info: DataFrame) -> DataFrame:
    """The published standings beside those made from every match's current document, for each season and team in either.

    Of an id's rows in its latest load the smallest counts. Rows without an id count as they were captured.
    """
    captured = capture.match_info_captured(match_info)
    nth = F.row_number().over(Window.partitionBy("id").orderBy(*[F.asc_nulls_last(c) for c in MATCH_COLUMNS]))
    newest = latest_by_key(match_info.filter("id IS NOT NULL").select(*MATCH_COLUMNS, TS), ["id"], TS).withColumn("_nth", nth).filter("_nth = 1").drop("_nth")
    sides = []
    for name, matches in (("published", captured), ("restated", newest.unionByName(captured.filter("id IS NULL")))):
        points = {"published": (F.lit(0), F.lit(None)), "restated": (F.lit(0), F.lit(None)), name: (F.col("total_points"), F.col("rnk"))}
        sides.append(points_table_season(matches).select("season", "team_name", *[c.cast(t).alias(f"{n}_{k}") for n, both in points.items()
                                                                                   for c, k, t in zip(both, ("points", "rnk"), ("long", "int"))]))
    return sides[0].unionByName(sides[1]).groupBy("season", "team_name").agg(
        *[F.max(c).alias(c) for c in ("published_points", "restated_points", "published_rnk", "restated_rnk")])


def player_season_figures(balls: DataFrame, match_cdc: DataFrame, resolved: DataFrame) -> DataFrame:
    """Batting and bowling figures per season and person; names that don't lead to exactly one person share a NULL one."""
    seasons = match_cdc.filter("id IS NOT NULL").groupBy(F.col("id").alias("match_id")).agg(F.min("season").alias("season"))
    people = credited_people(resolved)
    figures = ["runs", "balls_faced", "outs", "legal_balls", "runs_conceded", "wickets"]

    def credit(team: str, name: str, **counts):
        return F.struct(F.col(team).alias("team"), F.col(name).alias("name"), *[counts.get(f, F.lit(0)).cast("long").alias(f) for f in figures])

    wicket = F.col("dismissal_kind").isNotNull() & ~F.col("dismissal_kind").isin(*NOT_BOWLER_WICKETS)
    credits = F.array(
        credit("batting_team", "batsman", runs=F.col("batsman_runs"), balls_faced=F.col("wide_runs") == 0),
        F.when(F.col("player_dismissed").isNotNull(), credit("batting_team", "player_dismissed", outs=F.lit(1))),
        credit("bowling_team", "bowler", legal_balls=F.expr(LEGAL), wickets=wicket,
               runs_conceded=F.col("batsman_runs") + F.col("wide_runs") + F.col("noball_runs")))
    sums = [F.sum(f).alias(f) for f in figures]
    named = balls.select("match_id", F.inline(F.filter(credits, lambda c: c.isNotNull()))).groupBy("match_id", "team", "name").agg(*sums)
    named = named.join(seasons, "match_id", "left").groupBy("season", "team", remove_marker("name").alias("name")).agg(*sums)
    return named.join(people, ["team", "name"], "left").groupBy("season", "person_id").agg(*sums)
