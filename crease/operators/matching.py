"""Entity resolution of free-text names: list explosion, blocked key matching and preference.

Every match is an equi-join. An "any of these keys equals" condition is rewritten as one row per
distinct candidate key (``explode``) and a join on (block, key), so it never plans as a nested loop
or as a join on the block alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.text import normalize_text


def explode_list_text(df: DataFrame, column: str, delimiter: str, out: str) -> DataFrame:
    """One row per piece of a list held as text, split on the literal ``delimiter``.

    A NULL list gives no rows (``explode``, not ``explode_outer``).
    """
    return df.withColumn(out, F.explode(F.split(F.col(column), re.escape(delimiter))))


def filter_by_normalized_key(df: DataFrame, allowed: DataFrame, left: str, right: str) -> DataFrame:
    """Rows whose normalised ``left`` value equals some normalised ``right`` value of ``allowed``."""
    keys = allowed.select(normalize_text(right).alias("__allowed")).distinct()
    return df.join(keys, normalize_text(left) == F.col("__allowed"), "left_semi")


def candidate_keys(candidates: DataFrame, aliases: Sequence[str | Column], block: str | None,
                   key_fn: Callable[[Column], Column], keep: Sequence[str]) -> DataFrame:
    """One row per (block, distinct non-NULL key) of each candidate, with the columns in ``keep``."""
    keys = F.array_distinct(F.array(*[key_fn(F.col(a) if isinstance(a, str) else a) for a in aliases]))
    cols = [F.explode(keys).alias("__key"), *[F.col(k) for k in keep]]
    if block is not None:
        cols.append(normalize_text(block).alias("__block"))
    out = candidates.select(*cols).filter(F.col("__key").isNotNull())
    if block is not None:
        out = out.filter(F.col("__block").isNotNull())
    return out


def match_any_key(mentions: DataFrame, candidates: DataFrame, mention_block: str | None, mention_name: str,
                  candidate_block: str | None, aliases: Sequence[str | Column], keep: Sequence[str],
                  key_fn: Callable[[Column], Column] = normalize_text) -> DataFrame:
    """Left-join mentions to candidates whose key equals the mention's key, within the same block.

    ``key_fn`` maps text to the compared key (normalised text by default). Mentions without a match
    keep one row with NULL candidate columns; NULL never matches. Output rows are distinct.
    """
    cands = candidate_keys(candidates, aliases, candidate_block, key_fn, keep)
    m = mentions.withColumn("__mkey", key_fn(F.col(mention_name)))
    cond = F.col("__mkey") == F.col("__key")
    if mention_block is not None:
        m = m.withColumn("__mblock", normalize_text(mention_block))
        cond = cond & (F.col("__mblock") == F.col("__block"))
    joined = m.join(cands, cond, "left")
    return joined.select(*mentions.columns, *keep).distinct()


def match_phonetic(mentions: DataFrame, candidates: DataFrame, mention_block: str | None, mention_name: str,
                   candidate_block: str | None, aliases: Sequence[str | Column], keep: Sequence[str]) -> DataFrame:
    """``match_any_key`` on Soundex codes of the normalised texts; every candidate is kept."""
    return match_any_key(mentions, candidates, mention_block, mention_name, candidate_block, aliases, keep,
                         key_fn=lambda c: F.soundex(normalize_text(c)))


def match_any_key_unblocked(mentions: DataFrame, candidates: DataFrame, mention_name: str,
                            aliases: Sequence[str | Column], keep: Sequence[str],
                            key_fn: Callable[[Column], Column] = normalize_text) -> DataFrame:
    """``match_any_key`` with no block: the key alone joins (still an equi-join, never a nested loop)."""
    return match_any_key(mentions, candidates, None, mention_name, None, aliases, keep, key_fn)


def prefer_match(exact: DataFrame, fallback: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Per key, the exact rows that found an entity if there are any, else all fallback rows.

    Whole rows are chosen, never mixed column by column. Rows with a NULL key drop out.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    hits = exact.filter(not_null & F.col(id_col).isNotNull())
    rest = fallback.filter(not_null).join(hits.select(*keys).distinct(), list(keys), "left_anti")
    return hits.unionByName(rest)


def fill_from_lookup(df: DataFrame, lookup: DataFrame, df_key: str, lookup_key: str, column: str,
                     lookup_column: str, when_value: str = "") -> DataFrame:
    """Where ``column`` equals ``when_value``, take ``lookup_column`` from the matching lookup row(s).

    A key with several lookup rows gives several rows; other rows are untouched.
    """
    lk = lookup.select(F.col(lookup_key).alias("__lk"), F.col(lookup_column).alias("__lv"))
    joined = df.join(lk, (F.col(df_key) == F.col("__lk")) & (F.col(column) == F.lit(when_value)), "left")
    fill = (F.col(column) == F.lit(when_value)) & F.col("__lk").isNotNull()
    return (joined.withColumn(column, F.when(fill, F.col("__lv")).otherwise(F.col(column)))
            .drop("__lk", "__lv"))
