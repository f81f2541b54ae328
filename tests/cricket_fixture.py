"""A small hand-made feed (all names and teams invented) with known results."""

from __future__ import annotations

from datetime import datetime, timezone

from crease.plans.cricket.schemas import DELIVERIES, MATCH_INFO, PROFILE_FIELDS, TS
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

HK, VR, HG, DD, DC = "Harbour Kings", "Valley Riders", "Hill Giants", "Delhi Daredevils", "Delhi Capitals"
LOAD1 = datetime(2019, 5, 1, 2, 0, tzinfo=timezone.utc)
LOAD2 = datetime(2019, 6, 1, 2, 0, tzinfo=timezone.utc)

PLAYERS_INFO = StructType([StructField("row_index", LongType())] + PROFILE_FIELDS.fields
                          + [StructField(TS, TimestampType())])


def match_row(mid, season, t1, t2, winner, u1=None, u2=None, ts=LOAD1):
    return (mid, season, "Town", "2018-04-01", t1, t2, t1, "bat", "normal" if winner else "no result", 0, winner,
            0, 0, None, "Ground", u1, u2, None, ts)


def matches(spark, extra=()):
    rows = [
        match_row(1, 2018, HK, DD, HK, "TP Ellis", "Nobody Known"),
        match_row(2, 2018, DD, VR, DD, "TP Ellis"),
        match_row(3, 2018, VR, HK, HK),
        match_row(4, 2018, HG, VR, VR),
        match_row(5, 2018, HG, HK, None),
        match_row(6, 2019, DC, HK, DC),
        *extra,
    ]
    return spark.createDataFrame(rows, MATCH_INFO)


def player_row(pid, name, full, teams, bat, bowl, ts=LOAD1):
    return (0, pid, name, "Land", full, None, None, None, None, None, teams, bat, bowl, None, None, ts)


def players(spark):
    rows = [
        player_row(10, "Rohan Mehta", "Rohan Kumar Mehta", f"['{HK},', 'Old Boys']", "Right-hand bat", None),
        player_row(11, "Imran Qadir", "Imran Al-Qadir", f"['{DD}']", None, "Legbreak"),
        player_row(12, "Anil Kumar", "Anil Bose Kumar", f"['{DD}']", "Left-hand bat", "Offbreak"),
        player_row(13, "Amit Kamran", "Amit Bal Kamran", f"['{DD}']", None, "Offbreak"),
        player_row(14, "Tom Ellis", "Tom Paul Ellis", None, None, None),
    ]
    return spark.createDataFrame(rows, PLAYERS_INFO)


def ball(mid, inning, over, b, bat_team, bowl_team, batsman, bowler, wide=0, noball=0, total=0, kind=None,
         fielder=None, ts=LOAD1):
    extra = wide + noball
    return (mid, inning, bat_team, bowl_team, over, b, batsman, None, bowler, 0, wide, 0, 0, noball, 0,
            total - extra, extra, total, None, kind, fielder, ts)


def deliveries(spark, first_ball_runs=4, extra=()):
    rows = [
        ball(1, 1, 1, 1, HK, DD, "RK Mehta", "IA Qadir", total=first_ball_runs),
        ball(1, 1, 1, 1, HK, DD, "RK Mehta", "IA Qadir", total=first_ball_runs),
        ball(1, 1, 2, 1, HK, DD, "RK Mehta", "IA Qadir", wide=1, total=1),
        ball(1, 1, 2, 2, HK, DD, "RK Mehta", "IA Qadir", kind="caught", fielder="AB Kumar (sub)"),
        ball(1, 2, 1, 1, DD, HK, "AB Kumaar", "RK Mehta", noball=1, total=2),
        ball(6, 1, 1, 1, DC, HK, "IA Qadir", "Z Unknown", total=6),
        ball(99, 1, 1, 1, HK, DD, "RK Mehta", "IA Qadir", total=1),
        *extra,
    ]
    return spark.createDataFrame(rows, DELIVERIES)


def aliases(spark):
    return spark.createDataFrame([(DC, DD)], "alias string, team_name string")
