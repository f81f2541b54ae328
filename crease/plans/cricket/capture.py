"""Landing tables and their insert-only change-capture tables.

The pure functions give the capture tables' rows from the landed rows (what replaying every load
in time order yields). The ``run_*`` functions are the incremental jobs: each run reads only
loads after the target's high-water mark, captures unseen keys or contents, and appends them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.incremental import (
    after_high_water_mark,
    cdc_new_by_key,
    distinct_contents,
    first_landed_by_key,
    first_landed_contents,
    side_by_side,
)
from crease.plans.cricket.schemas import (
    DELIVERIES,
    DELIVERIES_CDC,
    DELIVERY_COLUMNS,
    MATCH_COLUMNS,
    MATCH_INFO,
    PLAYERS_INFO_CDC,
    PROFILE_COLUMNS,
    TS,
)
from crease.session import read_in_small_splits
from crease.sinks.store import TableStore

#: Captured balls of one match lie in one bucket.
BALL_BUCKETS = ["match_id"]
LANDING_SCHEMAS = {"deliveries": DELIVERIES, "match_info": MATCH_INFO}


def read_landing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landing table stored as ``{folder}/{name}.parquet``, in its declared column order.

    Tables without a declared order, such as profiles, also have the columns that only some of their files hold.
    """
    read_in_small_splits(spark)
    schema = LANDING_SCHEMAS.get(name)
    df = spark.read.option("mergeSchema", schema is None).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


# ----- pure forms ---------------------------------------------------------------------------------
def match_info_captured(match_info: DataFrame) -> DataFrame:
    """Every match row of the first load that brought its id (NULL ids together, repeats kept)."""
    return first_landed_by_key(match_info.select(*MATCH_COLUMNS, TS), ["id"], TS)


def players_info_captured(players_info: DataFrame) -> DataFrame:
    """Every profile row (id and 13 profile columns) of the first load that brought its id."""
    return first_landed_by_key(players_info.select(*PROFILE_COLUMNS, TS), ["id"], TS)


def deliveries_captured(deliveries: DataFrame) -> DataFrame:
    """One row per content hash of the 21 feed columns, with its first landing time."""
    balls = side_by_side(deliveries.select(*DELIVERY_COLUMNS, TS), BALL_BUCKETS)
    return first_landed_contents(balls, DELIVERY_COLUMNS, TS, within=BALL_BUCKETS).select(*DELIVERIES_CDC.fieldNames())


def delivery_contents(deliveries: DataFrame) -> DataFrame:
    """Distinct ball contents over the 21 feed columns: the captured balls without hash or time.

    Reports that only count or sum captured balls use this; it is one shuffle, after which a match lies in one task.
    """
    return distinct_contents(deliveries, DELIVERY_COLUMNS, BALL_BUCKETS)


# ----- incremental runs ---------------------------------------------------------------------------
def _pending(store: TableStore, name: str, source: DataFrame, schema,
             ignore_mark: bool) -> tuple[DataFrame, DataFrame | None]:
    """Loads after the target's high-water mark (all loads with ``ignore_mark``), and the target."""
    target = store.read(name, schema) if store.exists(name) else None
    pending = source if ignore_mark else after_high_water_mark(source, target, TS, TS)
    return pending, target


def run_match_info_cdc(store: TableStore, match_info: DataFrame, name: str = "match_info_cdc",
                       ignore_mark: bool = False) -> str:
    """Append the rows of match ids not yet captured (creates the table on the first run)."""
    pending, target = _pending(store, name, match_info.select(*MATCH_COLUMNS, TS), MATCH_INFO, ignore_mark)
    new = (first_landed_by_key(pending, ["id"], TS) if target is None
           else cdc_new_by_key(pending, target, ["id"], TS))
    return store.append(new.select(*MATCH_INFO.fieldNames()), name)


def run_players_info_cdc(store: TableStore, players_info: DataFrame, name: str = "players_info_cdc",
                         ignore_mark: bool = False) -> str:
    """Append the profiles of person ids not yet captured, without the statistics columns."""
    pending, target = _pending(store, name, players_info.select(*PROFILE_COLUMNS, TS), PLAYERS_INFO_CDC,
                               ignore_mark)
    new = (first_landed_by_key(pending, ["id"], TS) if target is None
           else cdc_new_by_key(pending, target, ["id"], TS))
    return store.append(new.select(*PLAYERS_INFO_CDC.fieldNames()), name)


def run_deliveries_cdc(store: TableStore, deliveries: DataFrame, name: str = "deliveries_cdc",
                       ignore_mark: bool = False) -> None:
    """Append ball contents whose hash is not yet captured; corrected balls are new contents.

    The table is kept in buckets by match, and a run compares its balls only with the buckets of the matches it brings.
    Without new loads it writes nothing.
    """
    pending, _ = _pending(store, name, deliveries.select(*DELIVERY_COLUMNS, TS), DELIVERIES_CDC, ignore_mark)
    store.capture_contents(pending, name, DELIVERY_COLUMNS, BALL_BUCKETS, TS)
