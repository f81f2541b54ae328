"""Groups of nearly parallel vectors, found through a pivot-permutation index.

Some vectors serve as pivots. Each vector is described by its nearest pivots in order, and entered in the list of each
of them. Two vectors of a list that share enough pivots are compared in double precision. A pair that shares several
lists is counted in the list of its first common pivot only. Crowded lists are split by a further pivot, so that the
copies of a vector don't grow with the table. Lists are compared in tiles of bounded size, and a tile returns counts
and a spanning forest of its links, not the links themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.vectors import matrix, packed_vectors
from crease.operators.graph import connected_components
from crease.session import written

#: Vectors of one list compared at once.
BLOCK = 1024
#: Vectors drawn for each pivot wanted, as those close to another pivot are skipped. All vectors of a rare length are drawn.
SPARE = 2


def _apart(units: np.ndarray, count: int, limit: float) -> np.ndarray:
    """The first ``count`` unit vectors whose cosine with each one taken before is below ``limit``."""
    taken = units[:0]
    for a in range(0, len(units), 256):
        some = units[a:a + 256]
        some = some[(some @ taken.T < limit).all(axis=1)]
        close, keep = some @ some.T >= limit, np.zeros(len(some), bool)
        for i in range(len(some)):
            keep[i] = not (close[i] & keep).any()
        taken = np.vstack([taken, some[keep]])[:count]
        if len(taken) == count:
            break
    return taken


def _describe(pivots: dict[int, np.ndarray], depth: int):
    def describe(batches):
        for pdf in batches:
            for length, part in pdf.groupby("length"):
                x = matrix(part["vector"])
                near = (x / np.linalg.norm(x, axis=1)[:, None]) @ pivots[length].T
                order = np.argsort(-near, axis=1, kind="stable")[:, :depth].astype(np.int32)
                yield part.assign(pivots=list(order))
    return describe


def _roots(linked: np.ndarray) -> np.ndarray:
    """The smallest row number that each row reaches in a symmetric matrix of links."""
    root = np.arange(len(linked))
    while True:
        least = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _compare(least: float, shared: int):
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id", ignore_index=True)
        pivot, further = tile["pivot"].iloc[0], tile["further"].iloc[0]
        described = np.stack(tile["pivots"])
        names, column = np.unique(described, return_inverse=True)
        held = np.zeros((len(tile), len(names)), np.float32)
        held[np.arange(len(tile))[:, None], column.reshape(described.shape)] = 1
        earlier = held[:, (names < max(pivot, further)) & (names != pivot)]
        linked = (held @ held.T >= min(shared, described.shape[1])) & (earlier @ earlier.T == 0)
        np.fill_diagonal(linked, False)
        if (tile["first"] != tile["second"]).iloc[0]:
            block = tile["block"].to_numpy()
            linked &= block[:, None] != block
        met = linked.any(axis=1)
        if not met.any():
            return pd.DataFrame({"id": [], "links": [], "root": []})
        tile, linked = tile[met], linked[np.ix_(met, met)]
        x = matrix(tile["vector"])
        x = x / np.linalg.norm(x, axis=1)[:, None]
        linked &= x @ x.T >= least
        some = linked.any(axis=1)
        ids = tile["id"].to_numpy()
        return pd.DataFrame({"id": ids, "links": linked @ tile["copies"].to_numpy(), "root": ids[_roots(linked)]})[some]
    return compare


def _places(described: DataFrame, shared: int) -> DataFrame:
    """The lists in which each vector is compared, as (pivot, further, blocks), found from the pivots alone.

    A crowded list is split by a further pivot where that leaves fewer vectors to copy: pairs must share two pivots
    anyway, and meet under the first two that they share. ``further`` is -1 for whole lists. Lists of one are left out.
    """
    one = ["label", "length", "pivot"]
    entries = described.select("id", "label", "length", "pivots", F.explode("pivots").alias("pivot"))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    later = F.explode(F.filter("pivots", lambda p: p > F.col("pivot"))).alias("further")
    lists = written(entries.groupBy(*one).agg(F.count("*").alias("size")).filter("size > 1").withColumn("blocks", blocks("size")), "near-vectors")
    crowded = lists.filter((F.col("blocks") > 2) & F.lit(shared >= 2))
    parts = written(entries.filter(F.size("pivots") > 1).join(crowded.select(*one), one).select(*one, later).groupBy(*one, "further")
                    .agg(F.count("*").alias("size")).withColumn("parts", blocks("size")), "near-vectors")
    split = (parts.groupBy(*one).agg(F.sum(F.expr("size * parts")).alias("cost")).join(crowded, one)
             .filter(F.expr("cost < size * blocks")).select(*one, F.lit(True).alias("split")))
    placed = entries.join(lists.join(split, one, "left"), one)
    whole = placed.filter("split IS NULL").select("id", *one, "pivots", F.lit(-1).alias("further"), "blocks")
    finer = (placed.filter("split").select("id", *one, "pivots", later)
             .join(parts.filter("size > 1").select(*one, "further", F.col("parts").alias("blocks")), [*one, "further"]).select(*whole.columns))
    return whole.unionByName(finer).groupBy("id", "label", "length", "pivots").agg(F.collect_set(F.struct("pivot", "further", "blocks")).alias("places"))


def near_vector_groups(vectors: DataFrame, least: float, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                       depth: int = 12, shared: int = 2, most_pivots: int = 4096) -> DataFrame:
    """One row for each vector: its key, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal label link when their cosine is at least ``least``; ``component_id`` is the smallest key reachable
    by links, and ``kept`` tells whether that is the vector itself. Vectors that are NULL, empty, zero or hold NULL or
    non-finite components, and rows without a label or key, link with nothing. Equal vectors are compared as one, and
    keys should be unique.

    Vectors of each length have pivots of their own: about sqrt(rows), at most ``most_pivots``, from a fixed sample. Every
    vector is indexed by its ``depth`` nearest pivots. Pairs that share fewer than ``shared`` of them are not found. Pivots
    lie apart, so that the members of a dense group have the same ones nearest, however large the group is.
    """
    usable = packed_vectors(vectors, key, vector, label=F.col(label)).filter("label IS NOT NULL")
    copies = written(usable.groupBy("label", "length", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "near-vectors")
    sizes = copies.groupBy("length").agg(F.count("*").alias("size")).withColumn(
        "wanted", F.least(F.lit(most_pivots), F.greatest(F.lit(32), F.floor(F.sqrt("size")))))
    draw = F.pmod(F.xxhash64("label", "vector"), F.lit(1 << 30)) / (1 << 30)
    sample = (copies.join(F.broadcast(sizes), "length").withColumn("draw", draw).filter(F.col("draw") < SPARE * F.col("wanted") / F.col("size"))
              .select("length", "vector", "draw", "wanted").toPandas().sort_values(["draw", "vector"]))
    limit, pivots = max(0.5, 1 - 5 * (1 - least)), {}
    for length, part in sample.groupby("length"):
        drawn = matrix(part["vector"])
        pivots[length] = _apart(drawn / np.linalg.norm(drawn, axis=1)[:, None], part["wanted"].iloc[0], limit)

    described = written(copies.mapInPandas(
        _describe(pivots, depth), copies.schema.simpleString()[7:-1].replace(":", " ") + ", pivots array<int>"), "near-vectors")
    placed = described.join(_places(described, shared), ["id", "label", "length", "pivots"]).select(*described.columns, F.inline("places"))
    tiles = (placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "label", "length", "vector", "copies", "pivots", "pivot", "further", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))
    links = written(tiles.groupBy("label", "length", "pivot", "further", "first", "second").applyInPandas(_compare(least, shared), "id long, links long, root long"), "near-vectors")
    groups = connected_components(links.select("id", "root"), "id", "root")

    firsts = (copies.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("label", "length", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    found = usable.join(firsts, ["label", "length", "vector"]).select("id", "n_links", "component_id")
    name = F.col(key).cast("long")
    return (vectors.select(name.alias(key)).join(found, F.col(key) == F.col("id"), "left")
            .select(key, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", key).alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col(key)))
