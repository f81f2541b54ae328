"""Live reports over landed loads read as a stream, kept current in sink tables.

- Innings totals: distinct ball contents (state keeps the hashes seen) aggregated per innings,
  emitted in update mode; each micro-batch puts its changed rows in place of the older ones, in
  the few buckets of the sink that its matches belong to.
- Season standings: each match id counted from its first load only. Capture and points are
  applied per micro-batch and tagged with the batch id inside the published version, so a
  replayed micro-batch is recognised and never counted twice.
- Late balls and landing volume: each micro-batch is reduced to rows per match and load time, which
  a table keeps. Late balls are read from it; a day is written out once a load at or after its end
  has landed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.keys import surrogate_key
from crease.operators.incremental import first_landed_by_key, max_or_default, unseen_rows
from crease.session import written
from crease.sinks.store import TableStore

TS = "elt_update_ts"
DELIVERY_COLUMNS = [
    "match_id", "inning", "batting_team", "bowling_team", "over", "ball", "batsman", "non_striker", "bowler",
    "is_super_over", "wide_runs", "bye_runs", "legbye_runs", "noball_runs", "penalty_runs", "batsman_runs",
    "extra_runs", "total_runs", "player_dismissed", "dismissal_kind", "fielder",
]
BATCH_COL = "_batch_id"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def update_rows(store: TableStore, name: str, keys: Sequence[str], by: Sequence[str]):
    """A ``foreachBatch`` function putting the micro-batch's rows in the place of those with the same keys.

    The sink is kept in buckets by some of the keys, and only those that the batch touches are read and rewritten. A
    replayed micro-batch puts the same rows there again.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        store.merge_into_buckets(written(batch, name), name, keys, by)
    return process


def use_disk_state(spark) -> None:
    """Keep streaming state in RocksDB on local disk (with checkpointed changelogs), not in the heap.

    The content de-duplication keeps every hash ever seen, which outgrows executor memory on a
    long feed. Only applied when the session has not chosen a provider; a checkpoint keeps the
    provider it was started with.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    default = spark.sparkContext.getConf().get(STATE_PROVIDER_CONF, None)
    if default is None and (current is None or current.endswith("HDFSBackedStateStoreProvider")):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def start_keyed_sink(view: DataFrame, store: TableStore, name: str, keys: list[str], checkpoint: str,
                     available_now: bool = True):
    """Run a stateful streaming view in update mode; the stored table always holds each key's newest row.

    The first key decides the bucket of a row.
    """
    use_disk_state(view.sparkSession)
    writer = (view.writeStream.outputMode("update").foreachBatch(update_rows(store, name, keys, keys[:1]))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ----- innings totals ------------------------------------------------------------------------------
def live_innings(stream: DataFrame) -> DataFrame:
    """Innings totals over distinct ball contents; repeats of a seen content add nothing."""
    hashed = stream.select(surrogate_key(DELIVERY_COLUMNS).alias("row_hash_id"), *DELIVERY_COLUMNS)
    distinct = hashed.dropDuplicates(["row_hash_id"])
    return (distinct.groupBy("match_id", "inning", "batting_team")
            .agg(F.sum("total_runs").cast("bigint").alias("runs"), F.count("dismissal_kind").alias("wickets"),
                 F.max("over").alias("last_over"), F.count(F.lit(1)).alias("deliveries")))


# ----- season standings ----------------------------------------------------------------------------
def _last_applied(store: TableStore, points: str) -> int:
    if not store.exists(points):
        return -1
    last = store.read(points).agg(F.max(BATCH_COL)).first()[0]
    return -1 if last is None else int(last)


def points_batch(store: TableStore, captured: str, points: str):
    """A ``foreachBatch`` function adding two points per newly captured match row to its winner.

    The capture rows of a micro-batch are tagged with its id; a replay reuses them instead of
    capturing again, and skips the points update if the published points already carry the id.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        if _last_applied(store, points) >= batch_id:
            return
        rows = batch.select("id", "season", "winner", TS)
        seen = store.read(captured) if store.exists(captured) else None
        if seen is None or seen.filter(F.col(BATCH_COL) == batch_id).limit(1).count() == 0:
            fresh = first_landed_by_key(rows, ["id"], TS)
            if seen is not None:
                fresh = unseen_rows(fresh, seen.filter(F.col(BATCH_COL) < batch_id), ["id"])
            store.append(fresh.withColumn(BATCH_COL, F.lit(batch_id)), captured)
        new = store.read(captured).filter(F.col(BATCH_COL) == batch_id)
        added = new.groupBy("season", F.col("winner").alias("team_name")).agg(
            (F.count(F.lit(1)) * 2).cast("bigint").alias("total_points"))
        if store.exists(points):
            added = (store.read(points).drop(BATCH_COL).unionByName(added).groupBy("season", "team_name")
                     .agg(F.sum("total_points").cast("bigint").alias("total_points")))
        store.overwrite(added.withColumn(BATCH_COL, F.lit(batch_id)), points)
    return process


# ----- landings ------------------------------------------------------------------------------------
DAY_MICROS = 24 * 3600 * 1_000_000


def count_landings(store: TableStore, name: str):
    """A ``foreachBatch`` function appending the micro-batch's rows per match and load time."""
    def process(batch: DataFrame, batch_id: int) -> None:
        store.append(batch.groupBy("match_id", TS).agg(F.count(F.lit(1)).alias("rows")), name, f"batch{batch_id}")
    return process


def late_deliveries(landings: DataFrame) -> DataFrame:
    """Matches with rows landed more than 24 hours (as instants, in any time zone) after their first."""
    first = F.min(TS).over(Window.partitionBy("match_id"))
    late = F.unix_micros(TS) - F.unix_micros("first_landed") > DAY_MICROS
    return (landings.withColumn("first_landed", first).groupBy("match_id", "first_landed")
            .agg(F.sum(F.when(late, F.col("rows")).otherwise(0)).alias("late_rows"), F.max(TS).alias("last_landed"))
            .filter("late_rows > 0").select("match_id", "late_rows", "first_landed", "last_landed"))


def landing_volume(landings: DataFrame) -> DataFrame:
    """Rows and distinct matches landed per UTC day."""
    per_match = landings.groupBy(F.window(TS, "1 day").alias("day"), "match_id").agg(F.sum("rows").alias("rows"))
    return (per_match.groupBy("day").agg(F.sum("rows").alias("rows"), F.count("match_id").alias("matches"))
            .select(F.col("day.start").alias("window_start"), F.col("day.end").alias("window_end"), "rows", "matches"))


def _open_landings(store: TableStore, landings: str, closed: str) -> DataFrame:
    """Landings since the end of the last closed day."""
    rows = store.read(landings)
    if not store.exists(closed):
        return rows
    return rows.filter(F.col(TS) >= max_or_default(store.read(closed), "window_end", "1900-01-01 00:00:00"))


def close_days(store: TableStore, landings: str, closed: str):
    """A ``foreachBatch`` function writing each UTC day to ``closed`` once a load at or after its end has landed.

    A closed day never changes. Rows that land for it afterwards stay in ``landings``, where
    ``landing_volume`` counts them.
    """
    count = count_landings(store, landings)

    def process(batch: DataFrame, batch_id: int) -> None:
        count(batch, batch_id)
        newest = max_or_default(store.read(landings), TS, "1900-01-01 00:00:00")
        days = landing_volume(_open_landings(store, landings, closed))
        store.append(days.filter(F.col("window_end") <= newest), closed)
    return process


def volume_windows(store: TableStore, landings: str, closed: str) -> DataFrame:
    """The closed days and the one still open."""
    return store.read(closed).unionByName(landing_volume(_open_landings(store, landings, closed)))
