"""Joins, aggregations, rankings and set operations over DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join facts to a dimension; with ``inner`` facts without a dimension row drop out."""
    return fact.join(dim, on, how)


def count_by(df: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """Rows per key; NULL is a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_where(predicate: Column) -> Column:
    """Rows where the predicate is TRUE (NULL counts as not true). Use inside ``agg``."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def summarize(df: DataFrame, keys: Sequence[str], sums: dict[str, str] | None = None,
              counts: dict[str, str] | None = None, maxes: dict[str, str] | None = None) -> DataFrame:
    """``sum``, non-NULL ``count`` and ``max`` per key: each dict maps output name to input column."""
    aggs = [F.sum(c).alias(n) for n, c in (sums or {}).items()]
    aggs += [F.count(c).alias(n) for n, c in (counts or {}).items()]
    aggs += [F.max(c).alias(n) for n, c in (maxes or {}).items()]
    return df.groupBy(*keys).agg(*aggs)


def award_points(df: DataFrame, group: str, winner: str, points: int = 2,
                 out_team: str = "team_name", out_points: str = "total_points") -> DataFrame:
    """``points`` per row to its winner, summed per group; a NULL winner is a team of its own."""
    return (df.groupBy(F.col(group), F.col(winner).alias(out_team))
            .agg((F.count(F.lit(1)) * F.lit(points)).cast("bigint").alias(out_points)))


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "rnk") -> DataFrame:
    """Number rows 1..n per group by ``order`` (give a total order so that ranks are deterministic)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rnk") -> DataFrame:
    """The first ``k`` rows of each group by ``order``; never more than ``k`` on ties.

    ``row_number() <= k`` plans a ``WindowGroupLimit``, which keeps only the top ``k`` per group in
    each map task before the shuffle, so a huge group never moves whole.
    """
    return rank_within(df, group, order, name).filter(F.col(name) <= k)


def dominant_label(df: DataFrame, keys: Sequence[str], weight: str, label: str,
                   label_order: Sequence[str]) -> DataFrame:
    """Per key, the row with the largest ``weight``; ties by ``label`` in ``label_order``."""
    rank_expr = F.array_position(F.array(*[F.lit(v) for v in label_order]), F.col(label))
    w = Window.partitionBy(*keys).orderBy(F.col(weight).desc(), rank_expr.asc())
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove duplicate rows (NULLs compare equal)."""
    return (df.select(*columns) if columns else df).distinct()


def distinct_across(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Distinct values found in any of ``columns``, from a single scan (a NULL counts once)."""
    return df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias(name)).distinct()


def role_counts(df: DataFrame, roles: Sequence[tuple[str, str, str]], team: str = "team_name",
                name: str = "original_name", role: str = "role", count: str = "cnt") -> DataFrame:
    """Count appearances per (team, name, role) for several (team column, name column, role) triples.

    One scan: ``inline`` turns each row into one row per triple, then one partial aggregate.
    """
    structs = [F.struct(F.col(t).alias(team), F.col(n).alias(name), F.lit(r).alias(role)) for t, n, r in roles]
    exploded = df.select(F.inline(F.array(*structs)))
    return exploded.groupBy(team, name, role).agg(F.count(F.lit(1)).alias(count))


def union_padded(left: DataFrame, right: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name, padding columns missing on either side with NULL."""
    return left.unionByName(right, allowMissingColumns=True)
