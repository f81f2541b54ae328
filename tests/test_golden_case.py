"""The hand-made feed gives the hand-worked tables."""

from __future__ import annotations

from crease.plans.cricket import capture, models, roster
from tests import cricket_fixture as fx


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_standings_and_top_three(spark):
    cdc = capture.match_info_captured(fx.matches(spark))
    points = models.points_table_season(cdc)
    assert _rows(points, ["season", "team_name", "total_points", "rnk"]) == sorted([
        (2018, fx.HK, 4, 1), (2018, fx.DD, 2, 2), (2018, fx.VR, 2, 3), (2018, None, 2, 4), (2019, fx.DC, 2, 1)], key=repr)
    top = models.season_top_three(points)
    assert _rows(top, ["team_name"]) == sorted([(fx.HK,), (fx.DD,), (fx.VR,), (fx.DC,)], key=repr)


def test_team_and_game_map_renamed_teams(spark):
    cdc = capture.match_info_captured(fx.matches(spark))
    assert _rows(models.team(cdc, fx.aliases(spark)), ["team_name"]) == sorted(
        [(fx.HK,), (fx.DD,), (fx.VR,), (fx.HG,)], key=repr)
    game = models.game_rows(cdc, fx.aliases(spark)).filter("match_id = 6")
    assert _rows(game, ["team1", "match_winner"]) == [(fx.DD, fx.DD)]


def test_capture_and_scorecard(spark):
    contents = capture.delivery_contents(fx.deliveries(spark))
    assert capture.deliveries_captured(fx.deliveries(spark)).count() == 6
    card = models.scorecard(contents, capture.match_info_captured(fx.matches(spark)))
    assert _rows(card, ["match_id", "inning", "batting_team", "runs", "wicket_gone", "over", "balls"]) == sorted([
        (1, 1, fx.HK, 5, 1, 2, 1), (1, 2, fx.DD, 2, 0, 1, 0), (6, 1, fx.DC, 6, 0, 1, 1)], key=repr)


def test_roster(spark):
    cdc = capture.match_info_captured(fx.matches(spark))
    players = capture.players_info_captured(fx.players(spark))
    contents = capture.delivery_contents(fx.deliveries(spark))
    mentions = roster.mention_roles(contents)
    cands = roster.player_team_candidates(players, models.team(cdc, fx.aliases(spark)))
    resolved = roster.resolved_mentions(roster.exact_name_matches(mentions, cands),
                                        roster.phonetic_name_matches(mentions, cands))
    umps = roster.umpire_matches(roster.distinct_umpires(cdc), players)
    out = roster.game_player(resolved, umps, players)
    assert _rows(out, ["person_id", "team_name", "player_name", "full_name", "role"]) == sorted([
        (10, fx.HK, "RK Mehta", "Rohan Kumar Mehta", "BATSMAN"),
        (11, fx.DD, "IA Qadir", "Imran Al Qadir", "BOWLER"),
        (12, fx.DD, "AB Kumar", "Anil Bose Kumar", "BATSMAN"),
        (12, fx.DD, "AB Kumaar", "Anil Bose Kumar", "BATSMAN"),
        (13, fx.DD, "AB Kumaar", "Amit Bal Kamran", "BATSMAN"),
        (14, None, "TP Ellis", "Tom Paul Ellis", "UMPIRE")], key=repr)
