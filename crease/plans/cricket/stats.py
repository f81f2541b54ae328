"""Reports over captured matches and balls: records, batting/bowling figures, feed health.

Ball-level reports aggregate before any join, so joins move per-match rows, not per-ball rows;
every aggregate is partial (combined map-side), so a hot team or match is reduced in each task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.keys import surrogate_key
from crease.functions.text import normalize_text, remove_marker
from crease.operators.columns import utc_instant
from crease.operators.incremental import cdc_classify, latest_by_key
from crease.operators.relational import count_where, top_k_per_group
from crease.plans.cricket.models import map_teams
from crease.plans.cricket.roster import team_items
from crease.plans.cricket.schemas import DELIVERY_COLUMNS, MATCH_COLUMNS, PROFILE_COLUMNS, TS

POSITION = ["match_id", "inning", "is_super_over", "over", "ball"]


# ----- match records ------------------------------------------------------------------------------
def team_head_to_head(match_cdc: DataFrame, aliases: DataFrame) -> DataFrame:
    """Matches, wins per side and matches without a winner, per unordered pair of teams."""
    m = map_teams(match_cdc.select("team1", "team2", "winner"), aliases, ["team1", "team2", "winner"])
    m = m.filter(~F.col("team1").eqNullSafe(F.col("team2")))
    a, b = F.least("team1", "team2"), F.greatest("team1", "team2")
    pairs = m.select(a.alias("team_a"), b.alias("team_b"), "winner")
    return (pairs.groupBy("team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("matches"),
                 count_where(F.col("winner") == F.col("team_a")).alias("wins_a"),
                 count_where(F.col("winner") == F.col("team_b")).alias("wins_b"))
            .withColumn("no_winner", F.col("matches") - F.col("wins_a") - F.col("wins_b")))


def toss_outcome(match_cdc: DataFrame) -> DataFrame:
    """Per season and toss decision: matches with a winner, and those won by the toss winner."""
    return (match_cdc.filter(F.col("winner").isNotNull())
            .groupBy("season", "toss_decision")
            .agg(F.count(F.lit(1)).alias("matches"),
                 count_where(F.col("toss_winner") == F.col("winner")).alias("toss_winner_won")))


def season_team_record(match_cdc: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per season and team: played, won, lost and without a winner (renamed teams mapped)."""
    m = map_teams(match_cdc.select("season", "team1", "team2", "winner"), aliases, ["team1", "team2", "winner"])
    sides = m.select("season", "winner", F.explode(F.array_distinct(F.array("team1", "team2"))).alias("team_name"))
    return (sides.groupBy("season", "team_name")
            .agg(F.count(F.lit(1)).alias("played"),
                 count_where(F.col("winner") == F.col("team_name")).alias("won"),
                 count_where(F.col("winner").isNull()).alias("no_result"))
            .withColumn("lost", F.col("played") - F.col("won") - F.col("no_result"))
            .select("season", "team_name", "played", "won", "lost", "no_result"))


def player_of_match_counts(match_cdc: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` player-of-the-match names per season by awards (ties by name)."""
    awards = (match_cdc.filter(F.col("player_of_match").isNotNull())
              .groupBy("season", "player_of_match").agg(F.count(F.lit(1)).alias("awards")))
    return top_k_per_group(awards, ["season"], [F.col("awards").desc(), F.col("player_of_match").asc()], k)


def venue_summary(match_cdc: DataFrame, scorecards: DataFrame) -> DataFrame:
    """Per venue: captured match rows and the mean first-innings total of its scorecards."""
    matches = match_cdc.groupBy("venue").agg(F.count(F.lit(1)).alias("matches"))
    firsts = (scorecards.filter(F.col("inning") == 1).groupBy("venue")
              .agg(F.avg("runs").alias("avg_first_innings")))
    return matches.join(firsts, matches["venue"].eqNullSafe(firsts["venue"]), "left").select(
        matches["venue"], "matches", F.col("avg_first_innings").cast("double"))


def innings_vs_result(match_cdc: DataFrame, scorecards: DataFrame) -> DataFrame:
    """Each captured match row beside its first and second innings totals from the balls."""
    per_match = (scorecards.groupBy("match_id")
                 .agg(F.sum(F.when(F.col("inning") == 1, F.col("runs"))).alias("first_innings_runs"),
                      F.sum(F.when(F.col("inning") == 2, F.col("runs"))).alias("second_innings_runs"),
                      F.sum(F.when(F.col("inning") == 2, F.col("wicket_gone"))).alias("second_innings_wickets")))
    rows = match_cdc.select(F.col("id").alias("match_id"), "result", "winner", "win_by_runs", "win_by_wickets")
    return rows.join(per_match, "match_id", "left").select(
        "match_id", "result", "winner", "win_by_runs", "win_by_wickets",
        F.col("first_innings_runs").cast("bigint"), F.col("second_innings_runs").cast("bigint"),
        F.col("second_innings_wickets").cast("bigint"))


def top_innings_per_season(scorecards: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest innings totals of each season (``WindowGroupLimit`` keeps k per task)."""
    order = [F.col("runs").desc(), F.col("match_id").asc(), F.col("inning").asc(), F.col("batting_team").asc(),
             F.col("venue").asc_nulls_last(), F.col("city").asc_nulls_last(), F.col("match_date").asc_nulls_last(),
             F.col("winner").asc_nulls_last()]
    return top_k_per_group(scorecards, ["season"], order, k).select(
        "season", "rnk", "match_id", "inning", "batting_team", "runs")


# ----- ball reports -------------------------------------------------------------------------------
def innings_progression(contents: DataFrame) -> DataFrame:
    """Runs per over and running totals of runs and wickets within each innings.

    Balls are reduced to overs first; the running sums then order at most ~20 rows per innings.
    """
    overs = (contents.groupBy("match_id", "inning", "over")
             .agg(F.sum("total_runs").alias("over_runs"), F.count("dismissal_kind").alias("over_wickets")))
    w = Window.partitionBy("match_id", "inning").orderBy("over").rowsBetween(Window.unboundedPreceding, 0)
    return overs.select("match_id", "inning", "over", F.col("over_runs").cast("bigint"),
                        F.sum("over_runs").over(w).cast("bigint").alias("cum_runs"),
                        F.sum("over_wickets").over(w).cast("bigint").alias("cum_wickets"))


def batting_by_name(contents: DataFrame) -> DataFrame:
    """Per team and batter as written: runs, balls faced, fours, sixes and dismissals.

    Each ball gives a row to its batter and one to whoever it dismissed, so the balls are read once.
    """
    faced = F.struct(F.col("batsman"), F.lit(True).alias("batted"), F.col("batsman_runs"), F.col("wide_runs"))
    out = F.struct(F.col("player_dismissed").alias("batsman"), F.lit(False).alias("batted"),
                   F.lit(None).cast("int").alias("batsman_runs"), F.lit(None).cast("int").alias("wide_runs"))
    rows = contents.select("batting_team", F.inline(F.array(faced, out))).filter(F.col("batsman").isNotNull())
    return (rows.groupBy("batting_team", "batsman")
            .agg(F.sum("batsman_runs").cast("bigint").alias("runs"),
                 count_where(F.col("wide_runs") == 0).alias("balls_faced"),
                 count_where(F.col("batsman_runs") == 4).alias("fours"),
                 count_where(F.col("batsman_runs") == 6).alias("sixes"),
                 count_where(~F.col("batted")).alias("outs"), F.max("batted").alias("batted"))
            .filter("batted").drop("batted"))


NOT_BOWLER_WICKETS = ["", "run out", "retired hurt", "obstructing the field"]


def bowling_by_name(contents: DataFrame) -> DataFrame:
    """Per team and bowler as written: legal balls, runs conceded and wickets credited."""
    legal = (F.col("wide_runs") == 0) & (F.col("noball_runs") == 0)
    credited = F.col("dismissal_kind").isNotNull() & ~F.col("dismissal_kind").isin(*NOT_BOWLER_WICKETS)
    return (contents.filter(F.col("bowler").isNotNull()).groupBy("bowling_team", "bowler")
            .agg(count_where(legal).alias("legal_balls"),
                 F.sum(F.col("batsman_runs") + F.col("wide_runs") + F.col("noball_runs")).cast("bigint")
                 .alias("runs_conceded"),
                 count_where(credited).alias("wickets")))


def fielding_by_name(contents: DataFrame) -> DataFrame:
    """Dismissals credited to fielders per team, name without ``(sub)`` and kind."""
    rows = contents.filter(F.col("fielder").isNotNull() & F.col("dismissal_kind").isNotNull())
    return (rows.groupBy("bowling_team", remove_marker("fielder").alias("fielder_name"), "dismissal_kind")
            .agg(F.count(F.lit(1)).alias("dismissals"),
                 count_where(F.instr("fielder", "(sub)") > 0).alias("as_substitute")))


def extras_by_team(contents: DataFrame) -> DataFrame:
    """Extras conceded per bowling team."""
    return (contents.groupBy("bowling_team")
            .agg(*[F.sum(c).cast("bigint").alias(n) for n, c in
                   [("wides", "wide_runs"), ("noballs", "noball_runs"), ("byes", "bye_runs"),
                    ("legbyes", "legbye_runs"), ("penalties", "penalty_runs"), ("extras", "extra_runs")]]))


def match_seasons(match_info: DataFrame) -> DataFrame:
    """Distinct (match id, season) pairs of the match documents."""
    return match_info.filter(F.col("id").isNotNull()).select(F.col("id").alias("match_id"), "season").distinct()


def dismissal_breakdown(contents: DataFrame, match_info: DataFrame) -> DataFrame:
    """Dismissals of each kind per season (a match under two seasons counts in both)."""
    per_match = (contents.filter(F.col("dismissal_kind").isNotNull())
                 .groupBy("match_id", "dismissal_kind").agg(F.count(F.lit(1)).alias("n")))
    return (per_match.join(match_seasons(match_info), "match_id")
            .groupBy("season", "dismissal_kind").agg(F.sum("n").cast("bigint").alias("dismissals")))


def super_over_results(contents: DataFrame) -> DataFrame:
    """Runs, wickets and balls of every super-over innings."""
    out = (F.col("dismissal_kind").isNotNull()) & (F.col("dismissal_kind") != "")
    return (contents.filter(F.col("is_super_over") == 1).groupBy("match_id", "inning", "batting_team")
            .agg(F.sum("total_runs").cast("bigint").alias("runs"), count_where(out).alias("wickets"),
                 F.count(F.lit(1)).alias("deliveries")))


def partnership_runs(contents: DataFrame) -> DataFrame:
    """Runs and balls added while each pair of batters was together, per innings.

    The pair is unordered (the smaller name first); balls without a non-striker are left out.
    """
    together = contents.filter(F.col("batsman").isNotNull() & F.col("non_striker").isNotNull())
    return (together.groupBy("match_id", "inning", "batting_team",
                             F.least("batsman", "non_striker").alias("batter_a"),
                             F.greatest("batsman", "non_striker").alias("batter_b"))
            .agg(F.sum("total_runs").cast("bigint").alias("runs"),
                 count_where((F.col("wide_runs") == 0) & (F.col("noball_runs") == 0)).alias("legal_balls")))


def bowler_spells(contents: DataFrame, gap: int = 2) -> DataFrame:
    """Spells: runs of a bowler's overs in an innings with no more than ``gap`` between them.

    A bowler alternating ends bowls every second over, so a spell breaks when the next over he
    bowls is more than ``gap`` overs after the previous one. Balls are reduced to one row per
    (innings, bowler, over) before the window, which then orders only that bowler's overs.
    """
    credited = F.col("dismissal_kind").isNotNull() & ~F.col("dismissal_kind").isin(*NOT_BOWLER_WICKETS)
    overs = (contents.filter(F.col("bowler").isNotNull())
             .groupBy("match_id", "inning", "bowling_team", "bowler", "over")
             .agg(F.sum(F.col("batsman_runs") + F.col("wide_runs") + F.col("noball_runs")).alias("runs"),
                  count_where(credited).alias("wickets")))
    key = ["match_id", "inning", "bowling_team", "bowler"]
    w = Window.partitionBy(*key).orderBy("over")
    starts = F.when(F.lag("over").over(w).isNull() | (F.col("over") - F.lag("over").over(w) > gap), 1).otherwise(0)
    numbered = overs.withColumn("spell", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(*key, "spell")
            .agg(F.min("over").alias("first_over"), F.max("over").alias("last_over"),
                 F.count(F.lit(1)).alias("overs"), F.sum("runs").cast("bigint").alias("runs"),
                 F.sum("wickets").cast("bigint").alias("wickets"))
            .select(*key, F.col("spell").cast("int").alias("spell"), "first_over", "last_over", "overs", "runs",
                    "wickets"))


# ----- feed health --------------------------------------------------------------------------------
def orphan_deliveries(deliveries: DataFrame, match_info: DataFrame) -> DataFrame:
    """Matches with balls but no match document in any load (reduced per match before the join)."""
    per_match = deliveries.groupBy("match_id").agg(F.count(F.lit(1)).alias("rows"),
                                                   F.min(TS).alias("first_landed"), F.max(TS).alias("last_landed"))
    ids = match_info.filter(F.col("id").isNotNull()).select(F.col("id").alias("match_id")).distinct()
    return per_match.join(ids, "match_id", "left_anti")


def corrected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Ball positions sent with two or more distinct contents."""
    contents = deliveries.groupBy(*DELIVERY_COLUMNS).agg(F.min(TS).alias("f"), F.max(TS).alias("l"))
    return (contents.groupBy(*POSITION)
            .agg(F.count(F.lit(1)).alias("versions"), F.min("f").alias("first_landed"), F.max("l").alias("last_landed"))
            .filter(F.col("versions") >= 2))


def repeated_match_ids(match_info: DataFrame) -> DataFrame:
    """Match ids sent more than once, with their number of distinct versions and landing span."""
    versions = (match_info.filter(F.col("id").isNotNull()).groupBy(*MATCH_COLUMNS)
                .agg(F.count(F.lit(1)).alias("n"), F.min(TS).alias("f"), F.max(TS).alias("l")))
    return (versions.groupBy("id")
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"),
                 F.min("f").alias("first_landed"), F.max("l").alias("last_landed"))
            .filter(F.col("rows") >= 2))


def match_change_classes(match_info: DataFrame, cut: str = "2018-01-01 00:00:00") -> DataFrame:
    """INSERT / DELETE / NO_CHANGE per match id between loads before ``cut`` (UTC) and at or after it."""
    cut_ts = F.lit(utc_instant(cut))
    before = match_info.filter(F.col(TS) < cut_ts)
    after = match_info.filter(F.col(TS) >= cut_ts)
    return cdc_classify(after, before, ["id"])


def team_name_variants(deliveries: DataFrame, match_info: DataFrame, players_info: DataFrame) -> DataFrame:
    """Team keys (trimmed, upper-cased) written in two or more ways across the three tables."""
    texts = (deliveries.select(F.explode(F.array("batting_team", "bowling_team")).alias("text"), F.lit(1).alias("src"))
             .unionByName(match_info.select(F.explode(F.array("team1", "team2", "toss_winner", "winner")).alias("text"),
                                            F.lit(2).alias("src")))
             .unionByName(team_items(players_info.select("major_teams")).select(F.col("team_item").alias("text"),
                                                                                F.lit(3).alias("src")))
             .filter(F.col("text").isNotNull()).distinct())
    per_text = texts.groupBy("text").agg(F.count(F.lit(1)).alias("tables"))
    return (per_text.groupBy(normalize_text("text").alias("team_key"))
            .agg(F.array_sort(F.collect_list("text")).alias("spellings"),
                 count_where(F.col("tables") > 1).alias("sources"))
            .filter(F.size("spellings") >= 2))


def players_upsert_latest(players_info: DataFrame) -> DataFrame:
    """Current profiles: for each id, all rows of the latest load that sent it (edits kept)."""
    latest = latest_by_key(players_info.select(*PROFILE_COLUMNS, TS), ["id"], TS)
    return latest.withColumnRenamed(TS, "src_ts")


def person_row_hash(players_cdc: DataFrame) -> DataFrame:
    """Per captured profile row: a hash of its id and a hash of its whole content."""
    return players_cdc.select("id", surrogate_key(["id"]).alias("row_hash_id"),
                              surrogate_key(PROFILE_COLUMNS).alias("content_hash"))
