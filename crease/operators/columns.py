"""Projections, renames, audit stamps, value mapping, labels and filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_columns(df: DataFrame, index_name: str = "ROW_ID") -> DataFrame:
    """Name the first (headerless index) column ``index_name``; turn spaces and hyphens into ``_``.

    Case is kept. Raises ``ValueError`` when two names collide after renaming.
    """
    names = [index_name] + [n.replace(" ", "_").replace("-", "_") for n in df.columns[1:]]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        folded = new.lower()
        if folded in seen:
            raise ValueError(f"columns {seen[folded]!r} and {original!r} both become {new!r}")
        seen[folded] = original
    return df.toDF(*names)


def project_rename(df: DataFrame, mapping: Sequence[tuple[str | Column, str]]) -> DataFrame:
    """Select, order and rename: each item is (source column or expression, output name)."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(dst) for src, dst in mapping])


def utc_instant(value: datetime | str) -> datetime:
    """A time-zone-aware instant; naive datetimes and ISO strings are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return value if value.tzinfo is not None else value.replace(tzinfo=timezone.utc)


def stamp_audit(df: DataFrame, run_ts: datetime | str | None = None, column: str = "elt_update_ts",
                keep_as: str | None = None) -> DataFrame:
    """Set ``column`` to the run time (``current_timestamp()`` when none is given).

    A given run time without a zone is UTC, whatever the session time zone. With ``keep_as``
    the incoming value is kept under that name first.
    """
    if keep_as:
        df = df.withColumn(keep_as, F.col(column))
    value = F.current_timestamp() if run_ts is None else F.lit(utc_instant(run_ts))
    return df.withColumn(column, value)


def canonicalize_values(df: DataFrame, columns: Sequence[str], aliases: DataFrame,
                        alias_col: str = "alias", name_col: str = "team_name") -> DataFrame:
    """Replace values exactly equal to an alias by its canonical name, in each of ``columns``.

    ``aliases`` is a small fixed lookup (one row per alias, unique alias), joined once per column;
    adaptive execution broadcasts it at run time when it is small.
    """
    lookup = aliases.select(F.col(alias_col).alias("__alias"), F.col(name_col).alias("__canon"))
    out = df
    for i, c in enumerate(columns):
        a, n = f"__alias{i}", f"__canon{i}"
        out = (out.join(lookup.withColumnsRenamed({"__alias": a, "__canon": n}), F.col(c) == F.col(a), "left")
               .withColumn(c, F.coalesce(F.col(n), F.col(c)))
               .drop(a, n))
    return out


def label_by_presence(rules: Sequence[tuple[str | Column, str]], default: str = "") -> Column:
    """Label by the first rule whose column is not NULL: ``[("batting_style", "BATSMAN"), ...]``."""
    expr = None
    for c, label in rules:
        cond = (F.col(c) if isinstance(c, str) else c).isNotNull()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Three-valued filter: rows where the predicate is TRUE (not NULL, not FALSE)."""
    return df.filter(predicate)


def map_values(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Exact, case-sensitive value mapping for a fixed, literal mapping."""
    col = F.col(c) if isinstance(c, str) else c
    if not mapping:
        return col
    expr = None
    for old, new in mapping.items():
        expr = F.when(col == F.lit(old), F.lit(new)) if expr is None else expr.when(col == F.lit(old), F.lit(new))
    return expr.otherwise(col)
