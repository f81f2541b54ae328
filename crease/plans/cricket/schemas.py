"""Declared schemas and column lists of the cricket feed and the tables built from it."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TS = "elt_update_ts"


def _schema(spec: str) -> StructType:
    types = {"bigint": LongType(), "int": IntegerType(), "string": StringType(), "double": DoubleType(),
             "timestamp": TimestampType(), "array<string>": ArrayType(StringType()),
             "array<bigint>": ArrayType(LongType())}
    fields = []
    for item in spec.split(","):
        name, typ = item.strip().rsplit(" ", 1)
        fields.append(StructField(name.strip(), types[typ]))
    return StructType(fields)


# The 21 feed columns of a ball, in feed order (also the content-hash order).
DELIVERY_FIELDS = _schema(
    "match_id bigint, inning int, batting_team string, bowling_team string, over int, ball int, "
    "batsman string, non_striker string, bowler string, is_super_over int, wide_runs int, bye_runs int, "
    "legbye_runs int, noball_runs int, penalty_runs int, batsman_runs int, extra_runs int, total_runs int, "
    "player_dismissed string, dismissal_kind string, fielder string")
DELIVERY_COLUMNS = DELIVERY_FIELDS.fieldNames()
DELIVERIES = StructType(DELIVERY_FIELDS.fields + [StructField(TS, TimestampType())])

# The 18 match document columns.
MATCH_FIELDS = _schema(
    "id bigint, season int, city string, date string, team1 string, team2 string, toss_winner string, "
    "toss_decision string, result string, dl_applied int, winner string, win_by_runs int, "
    "win_by_wickets int, player_of_match string, venue string, umpire1 string, umpire2 string, umpire3 string")
MATCH_COLUMNS = MATCH_FIELDS.fieldNames()
MATCH_INFO = StructType(MATCH_FIELDS.fields + [StructField(TS, TimestampType())])

# Person id and the 13 profile columns.
PROFILE_FIELDS = _schema(
    "id bigint, name string, country string, full_name string, birthdate string, birthplace string, "
    "died string, date_of_death string, age string, major_teams string, batting_style string, "
    "bowling_style string, other string, awards string")
PROFILE_COLUMNS = PROFILE_FIELDS.fieldNames()
PLAYERS_INFO_CDC = StructType(PROFILE_FIELDS.fields + [StructField(TS, TimestampType())])

DELIVERIES_CDC = StructType([StructField("row_hash_id", StringType())] + DELIVERIES.fields)

# Statistics names a profile export forces to text (names absent from a file are ignored).
PROFILE_TEXT_STATISTICS = [
    "BOWLING_Tests_Balls", "BOWLING_Tests_Econ", "BOWLING_Tests_SR",
    "BOWLING_First-class_Ball", "BOWLING_First-class_Balls", "BOWLING_First-class_Runs",
    "BOWLING_First-class_Ave", "BOWLING_First-class_Econ", "BOWLING_First-class_SR",
    "BOWLING_List A_Balls", "BOWLING_List A_Runs", "BOWLING_List A_Ave", "BOWLING_List A_Econ",
    "BOWLING_List A_SR",
]

GAME = _schema(
    "match_id bigint, season int, match_stadium string, match_city string, match_date string, team1 string, "
    "team2 string, toss_winner string, toss_decision string, match_result string, dl_applied int, "
    "match_winner string, win_by_runs int, win_by_wickets int, player_of_match string, umpire1 string, "
    "umpire2 string, umpire3 string, src_ts timestamp, elt_update_ts timestamp")

PERSON = _schema(
    "person_id bigint, person_name string, country string, full_name string, birthdate string, "
    "birthplace string, died string, date_of_death string, age string, major_teams string, "
    "batting_style string, bowling_style string, other string, awards string, src_ts timestamp, "
    "elt_update_ts timestamp")

TEAM = _schema("team_name string")
STANDINGS = _schema("season int, team_name string, total_points bigint, rnk int")
ROSTER = _schema("person_id bigint, team_name string, player_name string, full_name string, role string")
SUMMARY = _schema("table_name string, row_count bigint")
