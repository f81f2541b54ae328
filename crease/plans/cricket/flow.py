"""The whole refresh as one restartable job: loads, change capture, then models.

Steps run in dependency order (loads before capture, capture before models, ``team`` before the
roster, standings before the top three); independent steps of one level run concurrently. Every step reads its inputs from the stored tables of
earlier steps, never from a lazy plan of a table that has since changed. A progress log in the
store records when each step of a run starts and finishes, so a restarted run skips finished
steps and redoes an interrupted one safely: loads and rebuilds replace whole table versions, the
upserts publish a new version only when complete, and the capture steps append only keys or
contents the target lacks (after an interrupted capture the step rescans all loads instead of
trusting the high-water mark).
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from crease.operators.incremental import after_high_water_mark, latest_by_key
from crease.operators.quality import compare_rows
from crease.plans.cricket import capture, models, roster
from crease.plans.cricket.loads import load_all_sources, summary
from crease.plans.cricket.schemas import (
    DELIVERIES_CDC,
    MATCH_INFO,
    PLAYERS_INFO_CDC,
    PROFILE_COLUMNS,
    PROFILE_FIELDS,
    ROSTER,
    STANDINGS,
    TS,
)
from crease.sinks.catalog import described, publish_names
from crease.sinks.store import TableStore

PLAYERS_CURRENT = StructType(PROFILE_FIELDS.fields + [StructField("src_ts", TimestampType())])
PROGRESS = StructType([StructField("run_id", StringType()), StructField("step", StringType()),
                       StructField("event", StringType()), StructField("at", TimestampType())])
PROGRESS_TABLE = "_flow_progress"

CAPTURE_TABLES = ["match_info_cdc", "players_info_cdc", "deliveries_cdc"]
MODEL_TABLES = ["team", "game", "person", "points_table_season", "season_top_three", "scorecard", "game_player"]
LOAD_TABLES = ["deliveries", "match_info", "players_info"]
#: The names by which SQL finds the tables, and the stored tables they lead to.
PUBLISHED = ({f"raw.{name}": name for name in LOAD_TABLES + CAPTURE_TABLES}
             | {f"modelled.{'season' if name == 'season_top_three' else name}": name for name in MODEL_TABLES})


def run_players_upsert(store: TableStore, players_info: DataFrame, name: str = "players_current") -> str:
    """Upsert profile loads newer than the table's mark: an id's rows become its latest load's rows.

    Several pending loads are merged at once by keeping, per id, only the latest pending load,
    which equals merging them one by one in time order. The merged table is staged as a new
    version and published when complete.
    """
    target = store.read(name, PLAYERS_CURRENT) if store.exists(name) else None
    pending = after_high_water_mark(players_info.select(*PROFILE_COLUMNS, TS), target, TS, "src_ts")
    batch = latest_by_key(pending, ["id"], TS).withColumnRenamed(TS, "src_ts")
    return store.merge_upsert(batch.select(*PLAYERS_CURRENT.fieldNames()), name, ["id"])


class ProgressLog:
    """Start and finish events per step of a run, kept as a small table in the store.

    Steps of one level may finish concurrently; their events are written one at a time.
    """

    def __init__(self, store: TableStore, run_id: str):
        self.store, self.run_id = store, run_id
        self.lock = threading.Lock()
        self.events: list[tuple[str, str]] = []
        if store.exists(PROGRESS_TABLE):
            rows = store.read(PROGRESS_TABLE, PROGRESS).filter(F.col("run_id") == run_id).select("step", "event").collect()
            self.events = [(r.step, r.event) for r in rows]

    def finished(self, step: str) -> bool:
        return (step, "finished") in self.events

    def interrupted(self, step: str) -> bool:
        return (step, "started") in self.events and not self.finished(step)

    def record(self, step: str, event: str) -> None:
        with self.lock:
            now = datetime.now(timezone.utc)
            self.store.append(self.store.spark.createDataFrame([(self.run_id, step, event, now)], PROGRESS),
                              PROGRESS_TABLE)
            self.events.append((step, event))


def model_steps(store: TableStore, raw: Callable[[str], DataFrame], aliases: DataFrame, run_ts,
                log: ProgressLog | None = None) -> list[tuple[str, Callable[[], object]]]:
    """The capture and model steps, in dependency order, each reading stored inputs."""
    def full_rescan(step: str) -> bool:
        return log is not None and log.interrupted(step)

    def cdc(step: str, job) -> Callable[[], object]:
        def run():
            source = raw(step.replace("_cdc", ""))
            if full_rescan(step) and store.exists(step):
                # Re-capture against the whole target: appends only what the interrupted run missed.
                return job(store, source, step, ignore_mark=True)
            return job(store, source, step)
        return run

    def match_cdc() -> DataFrame:
        return store.read("match_info_cdc", MATCH_INFO)

    def players_cdc() -> DataFrame:
        return store.read("players_info_cdc", PLAYERS_INFO_CDC)

    def contents() -> DataFrame:
        # Captured balls are distinct contents already: no de-duplication shuffle is needed.
        return store.read("deliveries_cdc", DELIVERIES_CDC).select(*capture.DELIVERY_COLUMNS)

    def build_roster():
        teams = store.read("team")
        mentions = roster.mention_roles(contents())
        cands = roster.player_team_candidates(players_cdc(), teams)
        resolved = roster.resolved_mentions(roster.exact_name_matches(mentions, cands),
                                            roster.phonetic_name_matches(mentions, cands))
        umps = roster.umpire_matches(roster.distinct_umpires(match_cdc()), players_cdc())
        return store.rebuild(roster.game_player(resolved, umps, players_cdc()).select(*ROSTER.fieldNames()),
                             "game_player")

    return [
        ("match_info_cdc", cdc("match_info_cdc", capture.run_match_info_cdc)),
        ("players_info_cdc", cdc("players_info_cdc", capture.run_players_info_cdc)),
        ("deliveries_cdc", cdc("deliveries_cdc", capture.run_deliveries_cdc)),
        ("team", lambda: models.run_team(store, match_cdc(), aliases)),
        ("game", lambda: models.run_game(store, match_cdc(), aliases, run_ts)),
        ("person", lambda: models.run_person(store, players_cdc(), run_ts)),
        ("points_table_season", lambda: store.rebuild(
            models.points_table_season(match_cdc()).select(*STANDINGS.fieldNames()), "points_table_season")),
        ("season_top_three", lambda: store.rebuild(
            models.season_top_three(store.read("points_table_season")), "season_top_three")),
        ("scorecard", lambda: store.rebuild(models.scorecard(contents(), match_cdc()), "scorecard")),
        ("game_player", build_roster),
    ]


# Steps that depend on nothing after the previous level; each level's steps run concurrently.
LEVELS = [
    ["load_all_sources"],
    ["match_info_cdc", "players_info_cdc", "deliveries_cdc"],
    ["team", "game", "person", "points_table_season", "scorecard"],
    ["season_top_three", "game_player"],
]


def run_steps(steps: Sequence[tuple[str, Callable[[], object]]], log: ProgressLog | None,
              until: str | None = None, parallel: int = 4) -> None:
    """Run steps level by level, the steps of a level concurrently (Spark runs their jobs side by
    side); skip steps the log shows finished; stop after the level holding ``until`` (running only
    ``until`` and the steps before it in that level's order).
    """
    jobs = dict(steps)
    order = [name for name, _ in steps]

    def run_one(name: str) -> None:
        if log is not None and log.finished(name):
            return
        if log is not None:
            log.record(name, "started")
        jobs[name]()
        if log is not None:
            log.record(name, "finished")

    for level in LEVELS:
        names = [n for n in level if n in jobs]
        if until in names:
            names = names[:names.index(until) + 1]
        if names:
            with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(names)))) as pool:
                for fut in [pool.submit(run_one, n) for n in names]:
                    fut.result()
        if until in names:
            return
    leftover = [n for n in order if not any(n in lv for lv in LEVELS)]
    for name in leftover:
        run_one(name)


def build_all_models(spark: SparkSession, store: TableStore, raw_tables: dict[str, DataFrame], aliases: DataFrame,
                     run_ts=None, run_id: str | None = None, until: str | None = None,
                     parallel: int = 4) -> DataFrame:
    """Capture tables, then the seven models, from published raw tables; returns the row counts."""
    log = ProgressLog(store, run_id) if run_id else None
    run_steps(model_steps(store, lambda n: raw_tables[n], aliases, run_ts, log), log, until, parallel)
    return summary(spark, store, CAPTURE_TABLES + MODEL_TABLES)


def refresh_all(spark: SparkSession, store: TableStore, sources: dict[str, Sequence[str]],
                load_times: dict[str, object], aliases: DataFrame, run_ts=None, run_id: str | None = None,
                until: str | None = None, parallel: int = 4) -> DataFrame:
    """Three loads, three capture tables and seven models, restartable by ``run_id``.

    Without a ``run_id`` one is derived from the load times, so restarting with the same inputs
    and run times resumes the same run, and a run started again after finishing changes nothing.
    """
    run_id = run_id or "refresh-" + "-".join(str(load_times[n]) for n in LOAD_TABLES)
    log = ProgressLog(store, run_id)

    def loads():
        _, failures = load_all_sources(spark, store, sources, load_times)
        if failures:
            raise RuntimeError(f"loads failed, models not started: {sorted(failures)}") from next(iter(failures.values()))

    steps = [("load_all_sources", loads)] + model_steps(store, lambda n: store.read(n), aliases, run_ts, log)
    run_steps(steps, log, until, parallel)
    return summary(spark, store, LOAD_TABLES + CAPTURE_TABLES + MODEL_TABLES)


def refresh_and_publish(spark: SparkSession, store: TableStore, sources: dict[str, Sequence[str]], load_times: dict[str, object],
                        aliases: DataFrame, run_ts=None, run_id: str | None = None) -> DataFrame:
    """Run the whole flow, then let the names of ``PUBLISHED`` lead to the tables it wrote; describes what they show.

    The names change only after every step has finished, so a failed run leaves them on the tables of the run before.
    """
    refresh_all(spark, store, sources, load_times, aliases, run_ts, run_id)
    publish_names(store, PUBLISHED)
    return described(store, PUBLISHED)


def compare_builds(before: TableStore, after: TableStore, report: TableStore) -> DataFrame:
    """Row counts of all tables in two builds, and how many rows are equal, removed and added.

    Times of loads and runs play no part. The removed and added rows of each table are kept as ``changed_<table>`` in the
    store ``report``.
    """
    def compare(name: str) -> tuple:
        old, new = before.read(name), after.read(name)
        of_match = [c for c in capture.BALL_BUCKETS if c in old.columns and c in new.columns]
        total = lambda change: F.sum(F.when(F.col("change") == change, F.col("n"))).alias(change)
        seen = Observation()
        rows = compare_rows(old, new, [TS, "src_ts"], of_match).observe(seen, *map(total, ("equal", "removed", "added")))
        report.rebuild(rows.filter("change != 'equal'"), f"changed_{name}")
        n = seen.get
        equal, removed, added = (n.get(change) or 0 for change in ("equal", "removed", "added"))
        return name, equal + removed, equal + added, equal, removed, added

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(compare, LOAD_TABLES + CAPTURE_TABLES + MODEL_TABLES))
    return before.spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, rows_equal long, rows_removed long, rows_added long")
