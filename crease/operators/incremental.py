"""Change capture and incremental selection.

Every capture operator is a pure function of a batch of landed rows and the target's current
rows, and processes any number of pending loads at once: keeping, per key, only the rows of the
earliest pending load gives exactly the result of running one load after another in time order.
Keys compare NULL-safely, so a NULL key is one key value and is captured once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.keys import surrogate_key


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str],
                        right_names: Sequence[str] | None = None) -> Column:
    """``left.k <=> right.k`` for every key (an equi-join that matches NULL to NULL)."""
    right_names = right_names or keys
    cond = None
    for k, rk in zip(keys, right_names):
        c = left[k].eqNullSafe(right[rk])
        cond = c if cond is None else cond & c
    return cond


def null_safe_anti_join(df: DataFrame, seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULL-safe) is not among ``seen``'s keys."""
    renamed = seen.select(*[F.col(k).alias(f"__seen_{i}") for i, k in enumerate(keys)])
    return df.join(renamed, null_safe_condition(df, renamed, keys, [f"__seen_{i}" for i in range(len(keys))]),
                   "left_anti")


def unseen_rows(batch: DataFrame, seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of a (small) batch whose key (NULL-safe) is absent from a (large) ``seen`` table.

    Same result as an anti-join, written as an outer join plus a NULL test on a marker column:
    for an outer join Spark can build a runtime Bloom filter from the batch's keys and apply it
    to the ``seen`` scan, so only target rows that may match are shuffled, and a capture run
    costs in proportion to the new data rather than to the whole captured history.
    """
    marked = (seen.select(*[F.col(k).alias(f"__seen_{i}") for i, k in enumerate(keys)]).distinct()
              .withColumn("__seen", F.lit(True)))
    cond = null_safe_condition(batch, marked, keys, [f"__seen_{i}" for i in range(len(keys))])
    return batch.join(marked, cond, "left").filter(F.col("__seen").isNull()).select(*batch.columns)


def not_landed_before(batch: DataFrame, seen: DataFrame, keys: Sequence[str], ts: str = "elt_update_ts") -> DataFrame:
    """Rows of ``batch`` whose key (NULL-safe) ``seen`` lacks, or holds from the same load time."""
    loads = (seen.groupBy(*keys).agg(F.min(ts).alias("__seen_ts"))
             .select(*[F.col(k).alias(f"__seen_{i}") for i, k in enumerate(keys)], "__seen_ts"))
    cond = null_safe_condition(batch, loads, keys, [f"__seen_{i}" for i in range(len(keys))])
    return batch.join(loads, cond & ~batch[ts].eqNullSafe(loads["__seen_ts"]), "left_anti")


def null_safe_semi_join(df: DataFrame, allowed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULL-safe) is among ``allowed``'s keys."""
    renamed = allowed.select(*[F.col(k).alias(f"__ok_{i}") for i, k in enumerate(keys)])
    return df.join(renamed, null_safe_condition(df, renamed, keys, [f"__ok_{i}" for i in range(len(keys))]),
                   "left_semi")


def first_landed_by_key(df: DataFrame, keys: Sequence[str], ts: str = "elt_update_ts") -> DataFrame:
    """All rows of each key's earliest load (repeats in that load kept; NULL keys together).

    Planned as a partial aggregate of ``min(ts)`` per key and a semi-join on (key, ts): the join
    key includes the load time, so a key sent in many loads spreads over many partitions, and
    adaptive execution splits what is still skewed. No window sorts a whole key group.
    """
    firsts = (df.groupBy(*keys).agg(F.min(ts).alias("__first_ts"))
              .select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], "__first_ts"))
    cond = null_safe_condition(df, firsts, keys, [f"__k{i}" for i in range(len(keys))])
    return df.join(firsts, cond & (df[ts] == firsts["__first_ts"]), "left_semi")


def after_high_water_mark(source: DataFrame, target: DataFrame | None, source_ts: str,
                          target_ts: str, floor: str | datetime = "1900-01-01 00:00:00") -> DataFrame:
    """Rows strictly newer than the target's largest ``target_ts`` (``floor`` when it is empty).

    The mark is a scalar subquery, evaluated once and pushed into the source scan as a filter.
    Without a target (first run) nothing is filtered.
    """
    if target is None:
        return source
    mark = max_or_default(target, target_ts, floor)
    return source.filter(F.col(source_ts) > mark)


def max_or_default(df: DataFrame, column: str, default) -> Column:
    """The global maximum of ``column`` as a scalar column, ``default`` on empty input.

    A text default for a timestamp column is read as UTC.
    """
    typ = df.schema[column].dataType
    if isinstance(default, str) and typ.typeName() == "timestamp":
        default = datetime.fromisoformat(default).replace(tzinfo=timezone.utc)
    return df.select(F.coalesce(F.max(column), F.lit(default).cast(typ))).scalar()


def cdc_new_by_key(source: DataFrame, target: DataFrame, keys: Sequence[str],
                   ts: str = "elt_update_ts") -> DataFrame:
    """Source rows whose key is unseen in the target, from each key's earliest pending load."""
    return unseen_rows(first_landed_by_key(source, keys, ts), target.select(*keys), keys)


def cdc_classify(source: DataFrame, target: DataFrame, keys: Sequence[str],
                 change_col: str = "change") -> DataFrame:
    """Label each distinct key: ``INSERT`` (source only), ``DELETE`` (target only), ``NO_CHANGE``.

    There is no update class: a key in both is unchanged whatever its contents. Keys are
    de-duplicated on both sides first (partial aggregation), then full-outer joined NULL-safely.
    """
    s = source.select(*keys).distinct().withColumn("__in_source", F.lit(True))
    t = (target.select(*[F.col(k).alias(f"__t{i}") for i, k in enumerate(keys)]).distinct()
         .withColumn("__in_target", F.lit(True)))
    joined = s.join(t, null_safe_condition(s, t, keys, [f"__t{i}" for i in range(len(keys))]), "full")
    label = (F.when(F.col("__in_source") & F.col("__in_target"), F.lit("NO_CHANGE"))
             .when(F.col("__in_source"), F.lit("INSERT")).otherwise(F.lit("DELETE")))
    return joined.select(*[F.when(F.col("__in_source"), F.col(k)).otherwise(F.col(f"__t{i}")).alias(k)
                           for i, k in enumerate(keys)], label.alias(change_col))


def side_by_side(df: DataFrame, keys: Sequence[str], rows_per_task: int = 250_000) -> DataFrame:
    """``df`` dealt to tasks of about that many rows, with all rows of a key in one task and in the order they came.

    Neighbouring rows share most values, so they shuffle packed much tighter than rows dealt by all their columns. Later
    groupings and windows by ``keys`` and more columns need no other shuffle, and a task's rows fit its memory.
    """
    return df.repartition(df.count() // rows_per_task + 1, *keys)


def distinct_contents(df: DataFrame, columns: Sequence[str], within: Sequence[str]) -> DataFrame:
    """Distinct rows over ``columns`` (NULL equal to NULL), found among the rows equal in ``within``, some of the columns."""
    return side_by_side(df.select(*columns), within).distinct()


def first_landed_contents(df: DataFrame, columns: Sequence[str], ts: str = "elt_update_ts",
                          hash_col: str = "row_hash_id", within: Sequence[str] = ()) -> DataFrame:
    """One row per content hash: the content and the smallest ``ts`` among its rows.

    Should two different contents share a hash, the one landed first stays (a second, independent 64-bit hash of the
    content breaks a tie in load time). Contents are compared among the rows equal in ``within``: columns that decide
    the start of the hashed text, as a leading number does. For rows that already lie :func:`side_by_side` by these, the
    hash is made after the only shuffle, which so stays narrow. Rows come out in the order of ``within``, so that what they
    share lies together in the files written from them.
    """
    hashed = df.select(surrogate_key(columns).alias(hash_col), "*")
    rn = F.row_number().over(Window.partitionBy(*within, hash_col).orderBy(ts, F.xxhash64(*columns)))
    return hashed.withColumn("__rn", rn).filter("__rn = 1").drop("__rn")


def cdc_new_by_content(source: DataFrame, target: DataFrame, columns: Sequence[str], ts: str = "elt_update_ts", hash_col: str = "row_hash_id",
                       within: Sequence[str] = (), deal: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """For keyless facts: distinct contents of the batch whose hash is unseen in the target.

    A corrected row is a new content, so both versions are kept. ``within`` is as in :func:`first_landed_contents`. The
    target's hashes join the batch before ``deal`` lays rows side by side, so both move in one shuffle and new rows stay
    where it put them.
    """
    known = target.select(*[c for c in within if c in target.columns], hash_col)
    rows = deal(source.unionByName(known, allowMissingColumns=True)).withColumn("__known", F.col(hash_col).isNotNull())
    hashed = rows.withColumn(hash_col, F.coalesce(hash_col, surrogate_key(columns)))
    rn = F.row_number().over(Window.partitionBy(*within, hash_col).orderBy(F.desc("__known"), ts, F.xxhash64(*columns)))
    return hashed.withColumn("__rn", rn).filter("__rn = 1 AND NOT __known").drop("__rn", "__known")


def latest_by_key(df: DataFrame, keys: Sequence[str], ts: str = "elt_update_ts") -> DataFrame:
    """All rows of each key's latest load (NULL keys together): the upsert-per-load result."""
    lasts = (df.groupBy(*keys).agg(F.max(ts).alias("__last_ts"))
             .select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], "__last_ts"))
    cond = null_safe_condition(df, lasts, keys, [f"__k{i}" for i in range(len(keys))])
    return df.join(lasts, cond & (df[ts] == lasts["__last_ts"]), "left_semi")


def upsert_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                batch_keys: Sequence[str] | None = None) -> DataFrame:
    """Merge: target rows whose key is in the batch are replaced by the batch rows; nothing deleted."""
    batch_keys = batch_keys or keys
    kept = null_safe_anti_join(target, batch.select(*[F.col(b).alias(k) for b, k in zip(batch_keys, keys)]),
                               keys)
    return kept.unionByName(batch)
