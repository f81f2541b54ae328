"""Rendezvous hashing of record keys over weighted shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import with_running_total


def rendezvous_shard(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) whose weighted draw for the keys' values is highest.

    Every shard draws on its own, from the values and its number, so adding a shard moves only the records that it
    wins, and a shard's weight sets its share. A weight of zero takes nothing. NULL is a value like any other.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must be at least zero, and one of them above")
    marked = [c for k in keys for c in (F.col(k), F.col(k).isNull())]
    # The upper 53 bits, as a fraction strictly between 0 and 1.
    draw = lambda shard: (F.shiftrightunsigned(F.xxhash64(*marked, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    draws = [F.struct((F.lit(float(w)) / -F.log(draw(s))).alias("score"), F.lit(-s).alias("turned")) for s, w in enumerate(weights) if w > 0]
    return (-(F.greatest(*draws) if len(draws) > 1 else draws[0])["turned"]).cast("int")


def assign_shards(df: DataFrame, keys: Sequence[str], weights: Sequence[float], shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a gapless number from 0 within the shard.

    The keys alone decide the shard, so rows that repeat a key share it. Slots follow a hash of the keys; rows equal in
    all keys take neighbouring slots in any order. An empty table stays empty.
    """
    return with_running_total(df.withColumn(shard, rendezvous_shard(keys, weights)), shard, keys, F.lit(1), slot, df.select(*keys).count())
