"""Nearest neighbours by inner product: a block matrix join with an 8-bit first pass.

Queries and candidates are cut into blocks that meet in tiles. In a tile, products of 8-bit vectors give every inner
product within a known error. Only pairs that may still be among a query's k best are computed again in double
precision and pushed on the query's heap. The heaps of all tiles of a query are merged to its k best, so the result is
exact.
"""

from __future__ import annotations

from heapq import heappush, heappushpop
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.vectors import matrix, packed_vectors
from crease.session import written

#: Queries and candidates of a tile, and candidates whose products are held at once.
QUERY_BLOCK, CANDIDATE_BLOCK, STEP = 2048, 8192, 2048


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(8-bit values, scale, norm of what they stand for, norm of the error) of each row."""
    scale = np.abs(x).max(axis=1) / 127
    small = np.rint(x / scale[:, None]).astype(np.int8)
    stands = small * scale[:, None]
    return small, scale, np.linalg.norm(stands, axis=1), np.linalg.norm(x - stands, axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of 8-bit rows: single precision holds the sum of 1,024 of them without rounding."""
    return sum((a[:, i:i + 1024].astype(np.float32) @ b[:, i:i + 1024].astype(np.float32).T).astype(np.float64) for i in range(0, a.shape[1], 1024))


def _search(k: int):
    def search(tile: pd.DataFrame) -> pd.DataFrame:
        asks = tile["asks"].to_numpy()
        queries, others = tile[asks], tile[~asks]
        if queries.empty or others.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q, q_ids, heaps = matrix(queries["vector"]), queries["id"].to_numpy(), [[] for _ in range(len(queries))]
        q_small, q_scale, q_norm, q_error = quantised(q)
        for at in range(0, len(others), STEP):
            part = others.iloc[at:at + STEP]
            c, ids = matrix(part["vector"]), part["id"].to_numpy()
            small, scale, norm, error = quantised(c)
            near = products(q_small, small) * q_scale[:, None] * scale
            # |<x, y> - <x', y'>| <= |x - x'| |y| + |x'| |y - y'|, with |y| <= |y'| + |y - y'|, and a little for rounding.
            off = (q_error[:, None] * (norm + error) + q_norm[:, None] * error) * (1 + 1e-9) + 1e-12 * q_norm[:, None] * norm
            near[q_ids[:, None] == ids] = -np.inf
            low = near - off
            least = np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else np.full(len(q), -np.inf)
            least = np.maximum(least, [h[0][0] if len(h) == k else -np.inf for h in heaps])
            rows, columns = np.nonzero((near + off >= least[:, None]) & (near > -np.inf))
            for a in range(0, len(rows), 1 << 16):
                r, s = rows[a:a + (1 << 16)], columns[a:a + (1 << 16)]
                for i, score, j in zip(r.tolist(), (q[r] * c[s]).sum(axis=1).tolist(), ids[s].tolist()):
                    (heappush if len(heaps[i]) < k else heappushpop)(heaps[i], (score, -j))
        found = [(i, -j, score) for i, heap in zip(q_ids.tolist(), heaps) for score, j in heap]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    return search


def nearest(vectors: DataFrame, queries: str, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product for each row that meets the condition ``queries``.

    Returns query_id, rank (from 1), vec_id and score, with ties to the smaller id. Every other row is a candidate, if
    its vector has the query's length. Vectors that are NULL, empty, zero or hold NULL or non-finite components, and rows
    without a key, take no part. Of rows that repeat a key, any one stands for all.
    """
    table = written(packed_vectors(vectors, key, vector, asks=F.coalesce(F.expr(queries), F.lit(False))).dropDuplicates(["id"]), "nearest")
    counts = table.agg(F.count("*"), F.count_if("asks")).first()
    query_blocks, blocks = max(1, ceil(counts[1] / QUERY_BLOCK)), max(1, ceil(counts[0] / CANDIDATE_BLOCK))
    number = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = table.filter("asks").select("id", "length", "vector", "asks", number(query_blocks).alias("q"), every(blocks).alias("c"))
    others = table.select("id", "length", "vector", F.lit(False).alias("asks"), number(blocks).alias("c"), every(query_blocks).alias("q"))
    best = asking.unionByName(others).groupBy("length", "q", "c").applyInPandas(_search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
