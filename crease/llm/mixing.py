"""Mixing sources to target weights, in blocks of words drawn by index.

Each source is read as one stream of words, cut into blocks of fixed length. The mix is a sequence of slots, dealt out
to output shards. Every shard draws how many of its slots each source fills (a multinomial draw), and a source's slots
take its blocks through a pseudorandom permutation of their numbers, one permutation for each pass over the source.
Slots and blocks meet by (source, block number), so even a source that holds most words is spread over all tasks.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import with_running_total
from crease.session import written

#: Groups of shards, and so tasks that draw slots, at most.
GROUPS = 4096

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str):
    """Number of words of a text column; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Targets that sum to ``total`` and follow the weights, none above ``most`` times its source's size.

    What a full source can't take is shared out among the others by weight, until none is above.
    """
    targets, open_ = np.zeros(len(sizes)), (sizes > 0) & (weights > 0)
    while open_.any():
        targets[open_] = max(0.0, total - targets[~open_].sum()) * weights[open_] / weights[open_].sum()
        above = open_ & (targets > most * sizes)
        if not above.any():
            break
        targets[above], open_ = most * sizes[above], open_ & ~above
    return targets


def draw_counts(quotas: np.ndarray, slots: int, seed: int | tuple[int, ...]) -> np.ndarray:
    """Slots of each source in each shard of ``slots`` slots: multinomial draws, evened out to sum to the quotas.

    Single draws stray from the quotas; each shard hands a small part of that difference back.
    """
    total = int(quotas.sum())
    shards = np.full(-(-total // slots), slots)
    if len(shards):
        shards[-1] = total - slots * (len(shards) - 1)
    counts = np.random.default_rng(seed).multinomial(shards, quotas / max(total, 1)) if len(shards) else np.zeros((0, len(quotas)), int)
    over = counts.sum(axis=0) - quotas
    for left, row in zip(range(len(shards), 0, -1), counts):
        give = np.minimum(row, -(-np.maximum(over, 0) // left))
        room = np.maximum(-over, 0)
        ends = np.minimum(np.cumsum(room), give.sum())
        take = np.diff(ends, prepend=0)
        give = np.diff(np.minimum(np.cumsum(give), take.sum()), prepend=0)
        row += take - give
        over += take - give
    return counts


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0 .. size - 1 for each key, at ``index``.

    A Feistel network permutes the next even power of two; numbers outside the range walk on until they are inside.
    """
    from crease.llm.word_hashes import mix

    half = (np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask, out, walking = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64), np.arange(len(index))
    while len(walking):
        h, m, k = half[walking], mask[walking], key[walking].astype(np.uint64)
        left, right = out[walking] >> h, out[walking] & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + (k << np.uint64(3)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) & m)
        out[walking] = left << h | right
        walking = walking[out[walking] >= size[walking].astype(np.uint64)]
    return out.astype(np.int64)


def _slots(blocks: np.ndarray, shard_slots: int, seed: int):
    def slots(batches):
        for pdf in batches:
            for group, shard, quotas, taken in zip(pdf["group"], pdf["shard"], pdf["quotas"], pdf["taken"]):
                counts = draw_counts(np.asarray(quotas), shard_slots, (seed, group))
                firsts, places = np.asarray(taken) + np.cumsum(counts, axis=0) - counts, np.cumsum(counts, axis=1) - counts
                for row, source in zip(*np.nonzero(counts)):
                    first, count, place = firsts[row, source], counts[row, source], places[row, source]
                    for a in range(0, count, 1 << 16):
                        turn = np.arange(first + a, first + min(count, a + (1 << 16)))
                        size = np.full(len(turn), blocks[source])
                        yield pd.DataFrame({"shard": shard + row, "slot": place + turn - first, "source_no": source, "pass": turn // size,
                                            "block": permuted(turn % size, size, seed * 1_000_003 + source * 65_537 + turn // size)})
    return slots


def source_sizes(sized: DataFrame) -> pd.DataFrame:
    """Words of each source, in code point order with NULL last: one row a source, of which there are few."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("size")).toPandas()
    return sizes.sort_values("source", na_position="last", key=lambda s: s.map(lambda x: x if x is None else x.encode()), ignore_index=True)


def plan_mix(sized: DataFrame, weights, share: float, most: float) -> pd.DataFrame:
    """Per source: size, weight and target. ``weights`` maps names to weights, or is a cycle for the sources in order."""
    plan = source_sizes(sized)
    named = isinstance(weights, Mapping)
    plan["weight"] = [float(weights.get(s, 0) if named else weights[i % len(weights)]) for i, s in enumerate(plan["source"])]
    plan["target"] = share_out(plan["size"].to_numpy(float), plan["weight"].to_numpy(float), share * float(plan["size"].sum()), most)
    return plan


def mix_sources(sized: DataFrame, weights, share: float = 1.5, most: float = 2.0, block_words: int = 64,
                shard_slots: int = 1 << 14, seed: int = 0) -> tuple[DataFrame, pd.DataFrame]:
    """(the mix, the plan). The mix has a row for each stretch of a document in a slot.

    ``sized`` holds (row, id, source, size in words), with a number of its own for each row, and should be a written
    table. The mix names shard, slot, source_no, pass, block, row, id, start (word of the document) and words; the same
    table and seed give the same mix. A block is taken once in each full pass, so no document is taken more than
    ceil(``most``) times. Documents without words are in no block, sources without words get no target, and a NULL
    source is a source. Rows that repeat an id stay apart by their numbers.
    """
    spark = sized.sparkSession
    plan = plan_mix(sized, weights, share, most)
    sizes = plan["size"].to_numpy(np.int64)
    blocks = -(-sizes // block_words)
    quotas = np.minimum(np.round(plan["target"].to_numpy() / np.maximum(sizes, 1) * blocks), np.floor(most * blocks)).astype(np.int64)
    # The driver draws for groups of shards, of which there are at most GROUPS; each task draws for the shards of its group.
    together = max(1, -(-int(quotas.sum()) // (shard_slots * GROUPS)))
    counts = draw_counts(quotas, shard_slots * together, seed)
    draws = spark.createDataFrame([(i, i * together, row, taken) for i, (row, taken) in enumerate(zip(counts.tolist(), (np.cumsum(counts, axis=0) - counts).tolist()))],
                                  "group long, shard long, quotas array<long>, taken array<long>")
    slots = (draws.repartition(max(1, len(counts)))
             .mapInPandas(_slots(blocks, shard_slots, seed), "shard long, slot long, source_no int, pass long, block long"))

    names = spark.createDataFrame([(s if isinstance(s, str) else None, i) for i, s in enumerate(plan["source"])], "name string, source_no int")
    placed = with_running_total(sized.filter("size > 0").join(F.broadcast(names), F.col("source").eqNullSafe(F.col("name"))),
                                "source_no", ["id", "size"], "size", "before", ties=["row"])
    last = F.col("before") + F.col("size") - 1
    start, end = F.greatest(F.col("before"), F.col("block") * block_words), F.least(last + 1, (F.col("block") + 1) * block_words)
    stretches = (placed.withColumn("block", F.explode(F.sequence(F.expr(f"before div {block_words}"), F.floor(last / block_words))))
                 .select("source_no", "block", "row", "id", (start - F.col("before")).alias("start"), (end - start).alias("words")))
    # Spark takes the slots for as few rows as the draws they come from, and would broadcast them.
    return slots.hint("merge").join(stretches, ["source_no", "block"]), plan


def sized_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", row: str | None = None) -> DataFrame:
    """(row, id, source, size in words) of each document, as a written table. Rows are numbered unless ``row`` names their numbers."""
    number = F.col(row) if row else F.monotonically_increasing_id()
    return written(docs.select(number.alias("row"), F.col(key).cast("long").alias("id"), F.col(source).cast("string").alias("source"), word_count(text).alias("size")), "mix")


def _cut_texts(batches):
    """Cut each text into the stretches that the mix takes of it, joining those that follow one another in one pass."""
    word = re.compile(WORD)
    for pdf in batches:
        rows, texts = [], []
        for row, (text, size, stretches) in enumerate(zip(pdf["_text"], pdf["_size"], pdf["_stretches"])):
            runs = []
            for turn, start, words in sorted((s["pass"], s["start"], s["words"]) for s in stretches):
                if runs and runs[-1][0] == turn and runs[-1][2] == start:
                    runs[-1][2] = start + words
                else:
                    runs.append([turn, start, start + words])
            spans = [m.span() for m in word.finditer(text)] if any(b - a < size for _, a, b in runs) else None
            rows += [row] * len(runs)
            texts += [text if b - a == size else text[spans[a][0]:spans[b - 1][1]] for _, a, b in runs]
        yield pdf.iloc[rows].drop(columns=["_text", "_size", "_stretches"]).assign(_taken=texts)


def mixed_documents(docs: DataFrame, weights, block_words: int = 1024, key: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """The documents as the mix takes them, in the columns of ``docs``: repeated, cut at block bounds, or left out.

    A character count in ``n_chars`` follows the cut text. Rows that repeat a key are taken each on its own; rows without
    a key are left out. The documents are written with a number for each row, by which they meet what the mix takes.
    """
    numbered = written(docs.filter(F.col(key).isNotNull()).withColumn("_row", F.monotonically_increasing_id()), "mix")
    mix, _ = mix_sources(sized_documents(numbered, key, text, source, "_row"), weights, block_words=block_words, **settings)
    stretches = mix.groupBy("row").agg(F.collect_list(F.struct("pass", "start", "words")).alias("_stretches"))
    others = [c for c in docs.columns if c != text]
    rows = numbered.join(stretches.withColumnRenamed("row", "_row"), "_row").select(*others, F.col(text).alias("_text"), word_count(text).alias("_size"), "_stretches")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema)
    taken = rows.mapInPandas(_cut_texts, f"{schema}, _taken string")
    length = F.char_length("_taken").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return taken.select(*[F.col("_taken").alias(c) if c == text else length.alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])
