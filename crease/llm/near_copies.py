"""Groups of texts that are near copies: an exact Jaccard join on word n-gram sets.

The universe of n-grams is cut into segments by hash, more of them than the n-grams in which two similar sets of a size
band can differ. A set that differs from all similar ones in at most D n-grams shares all but D of its segments with each
of them. Each text therefore indexes its D + 1 fullest segments and leaves out the thinner ones, which are the ones that
unrelated texts share: the fullest common segment is always among those indexed on both sides. D follows from the size of
the text itself, so that a small text of a band doesn't index segments in which it has next to nothing. N-grams that very many texts hold don't make a segment full. Where a band's segments would be so thin that false
candidates cost more than further entries, some of them are widened and indexed together with all subsets that lack
one n-gram; such a segment absorbs two differences instead of one.

Texts that share an entry are only linked to the smallest of them, so a very common entry costs one row per text. The
candidate groups that arise are then verified exactly, in tiles of bounded size, by counting common n-grams.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import possibly_among, slices, utf8
from crease.llm.word_hashes import BY_SPACE, distinct, mix, ngrams, words
from crease.operators.graph import connected_components
from crease.session import written

#: Bytes of text hashed at once in a task, and n-grams (plus a charge for each text) verified at once.
SLICE_BYTES, TILE_ENTRIES, TEXT_CHARGE = 1 << 20, 2_000_000, 500
_SALT = np.uint64(0xA24BAED4963EE407)


def size_bands(limit: int) -> list[int]:
    """The smallest set size of each band; bands grow by half, so similar sets lie in the same or the next one."""
    bands = [1]
    while bands[-1] <= limit:
        bands.append(max(bands[-1] + 1, bands[-1] * 3 // 2))
    return bands


def allocation(largest: int, percent: int, false_cost: float) -> tuple[int, int, int]:
    """(segments, widened segments, thinnest segments left out) that cost least for a band up to ``largest`` n-grams.

    The cost of a text is its index entries plus ``false_cost`` for each unrelated text that shares an entry; a related
    but different text is taken to hold each n-gram of a segment with probability 0.3.
    """
    differ = 2 * largest * (100 - percent) // (100 + percent)
    if not differ:
        return 1, 0, 0
    spare, best = ceil(0.15 * (differ + 1)), None
    for wide in (0, (differ + 1) // 4, (differ + 1) // 2):
        segments = differ + 1 - wide
        held = 0.8 * largest / (segments + spare)
        shared = 0.3 ** held
        cost = segments + wide * held + false_cost * ((segments - wide) * shared + wide * min(1.0, shared * (1 + 5 * held)))
        if best is None or cost < best[0]:
            best = cost, segments + spare, wide, spare
    return best[1:]


def index_entries(grams: np.ndarray, before: np.ndarray, percent: int, false_cost: float, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(index entries, entries before each text) of sets given as distinct n-gram hashes.

    A text is indexed in the band of its size and in those above that hold similar sets. The lowest two bits of an entry
    tell how many bands above, the others are what similar texts share. ``common`` marks, by the lowest bits of their
    hashes, n-grams that many texts hold; segments with few others count as thin.
    """
    rare = np.ones(len(grams)) if common is None else 1.0 - common[(grams & np.uint64(len(common) - 1)).astype(np.int64)]
    sizes = np.diff(before)
    bands = np.array(size_bands(int(sizes.max(initial=1)) * 100 // percent + 1))
    plans = np.array([allocation(int(top) - 1, percent, false_cost) for top in bands[1:]] + [(1, 0, 0)])
    own = np.searchsorted(bands, sizes, "right") - 1
    last = np.searchsorted(bands, sizes * 100 // percent, "right") - 1
    owners, entries = [], []
    place, part = mix(grams ^ _SALT) >> np.uint64(32), mix(grams + _SALT)
    for step in range(int((last - own).max(initial=0)) + 1):
        texts = np.flatnonzero((sizes > 0) & (own + step <= last))
        if not len(texts):
            continue
        band = own[texts] + step
        segments, wide, _ = plans[band].T
        first = np.concatenate([[0], np.cumsum(segments)])
        count = sizes[texts]
        # A similar set is at most this far away: it lies in the band, and isn't too large for the text.
        differ = np.minimum(count * (100 - percent) // percent, (count + bands[band + 1] - 1) * (100 - percent) // (100 + percent))
        spare = np.minimum(segments - wide, segments + wide - differ - 1)
        text = np.repeat(np.arange(len(texts)), count)
        at = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(before[:-1][texts], count)
        slot = (place[at] * segments[text].astype(np.uint64) >> np.uint64(32)).astype(np.int64) + first[text]
        total, held = np.zeros(first[-1], np.uint64), np.bincount(slot, rare[at] + 1e-6, minlength=first[-1])
        np.add.at(total, slot, part[at])
        owner = np.repeat(np.arange(len(texts)), segments)
        number = np.arange(first[-1]) - first[owner]
        name = mix((band[owner] << 32 | number).astype(np.uint64) + _SALT)
        # Widened segments come last, so they are never left out. What ranks the others is the same for equal segments.
        order = np.lexsort((number, np.where(number < wide[owner], np.inf, np.round(held, 6)), owner))
        kept = order[number >= spare[owner]]
        owners.append(texts[owner[kept]])
        entries.append(mix(total[kept] + name[kept]) << np.uint64(2) | np.uint64(step))
        lacking = np.flatnonzero(slot - first[text] < wide[text])
        owners.append(texts[text[lacking]])
        entries.append(mix(total[slot[lacking]] - part[at[lacking]] + name[slot[lacking]]) << np.uint64(2) | np.uint64(step))
    if not owners:
        return np.zeros(0, np.uint64), np.zeros(len(before), np.int64)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(entries)[order], np.searchsorted(owner[order], np.arange(len(before)))


def _sets(column: pa.Array, n: int):
    """(first row, last row, distinct n-gram hashes, hashes before each row) for slices of a text column."""
    data, offsets = utf8(column)
    for first, last in slices(offsets, SLICE_BYTES):
        hashes, firsts = words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], BY_SPACE)
        yield first, last, *distinct(*ngrams(hashes, firsts, n))


def _grams(n: int):
    def grams(batches):
        for batch in batches:
            for _, _, found, _ in _sets(batch.column(0), n):
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["gram"])
    return grams


def common_grams(source: DataFrame, n: int, texts: int = 8000, most: int = 1 << 17) -> np.ndarray:
    """Hashes of n-grams that three or more of a fixed sample of about ``texts`` texts hold, at most ``most`` of them.

    They only guide which segments are indexed; whatever they are, no link is lost.
    """
    step = max(1, source.count() // texts)
    sample = source.filter(F.pmod(F.xxhash64("id"), F.lit(step)) == 0).select("text")
    counts = sample.mapInArrow(_grams(n), "gram long").groupBy("gram").count().filter("count > 2")
    return counts.orderBy(F.desc("count"), "gram").limit(most).toPandas()["gram"].to_numpy(np.int64).view(np.uint64)


def _describe(n: int, percent: int, false_cost: float, frequent: np.ndarray):
    def describe(batches):
        common = np.zeros(1 << 22, np.uint8)
        common[(frequent & np.uint64(len(common) - 1)).astype(np.int64)] = 1
        for batch in batches:
            for first, last, grams, before in _sets(batch.column(1), n):
                entries, starts = index_entries(grams, before, percent, false_cost, common)
                marks = [np.concatenate([[np.uint64(0)], np.cumsum(mix(grams ^ np.uint64(salt)))]) for salt in (1, 2)]
                one, two = ((m[before[1:]] - m[before[:-1]]).view(np.int64) for m in marks)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(before)), pa.array(one), pa.array(two),
                     pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(entries.view(np.int64)))],
                    ["id", "n_shingles", "mark", "mark2", "entries"])
    return describe


def _hashed(n: int):
    def hashed(batches):
        for batch in batches:
            for first, last, grams, before in _sets(batch.column(1), n):
                part = batch.slice(first, last - first)
                sets = [grams[a:b].tobytes() for a, b in zip(before[:-1], before[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), part.column(3), pa.array(sets, pa.binary())],
                                                 ["id", "candidates", "blocks", "grams"])
    return hashed


def _verify(percent: int):
    def verify(tile: pd.DataFrame) -> pd.DataFrame:
        """Link the texts of a tile: one row (id, smallest id of its group within the tile) for each linked text."""
        tile = tile.sort_values("id", ignore_index=True)
        sets = [mix(np.frombuffer(g, np.uint64) ^ mix(np.full(1, c, np.int64).view(np.uint64)))
                for g, c in zip(tile["grams"], tile["candidates"])]
        sizes = np.array([len(s) for s in sets])
        grams, text = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.lexsort((text, grams))
        ranked, holders = grams[order], text[order]
        start = np.searchsorted(ranked, grams, "left")
        group, before = np.arange(len(sets)), np.concatenate([[0], np.cumsum(sizes)])
        at = np.empty(len(order), np.int64)
        at[order] = np.arange(len(order))
        for x in range(len(sets)):
            own = slice(before[x], before[x + 1])
            lists = [holders[a:b] for a, b in zip(start[own], at[own]) if a < b]  # the texts before x that hold the n-gram
            if not lists:
                continue
            common = np.bincount(np.concatenate(lists), minlength=x)
            linked = np.flatnonzero(100 * common >= percent * (sizes[:x] + sizes[x] - common))
            if len(linked):
                groups = np.unique(group[linked])
                group[np.isin(group, groups)] = groups[0]
                group[x] = groups[0]
        ids = tile["id"].to_numpy()
        return pd.DataFrame({"src": ids, "dst": ids[group]})[group != np.arange(len(group))]
    return verify


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80,
                     false_cost: float = 20.0) -> DataFrame:
    """One row for each document: its key, ``n_shingles`` and ``component_id``, the smallest key of its group.

    Words are runs of characters other than ASCII white space, with A-Z read as a-z. A document's set holds its
    distinct runs of ``n`` words, or its whole sequence when that is shorter. Two documents link when their sets share
    at least ``percent`` per cent of their union; groups are the connected documents. No link is lost.

    Keys are 64-bit integers. A text that is NULL or has no words has an empty set and links with nothing. A row
    without a key links with nothing and has no group (NULL). Rows that repeat a key are one document for the links,
    and each is returned. Other columns are ignored.
    """
    if not 30 <= percent <= 100:
        raise ValueError("percent must be 30 to 100")
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    described = written(source.mapInArrow(_describe(n, percent, false_cost, common_grams(source, n)),
                                          "id long, n_shingles long, mark long, mark2 long, entries array<long>"), "near-copies")
    known = described.filter("n_shingles > 0 AND id IS NOT NULL")
    firsts = known.groupBy("mark", "mark2", "n_shingles").agg(F.min("id").alias("first"))

    # A text stands in each of its bands on its own, so that chains of shared entries don't run through all sizes.
    entries = known.select("mark", F.explode("entries").alias("entry")).select(
        F.shiftright("entry", 2).alias("entry"), F.xxhash64("mark", F.col("entry").bitwiseAND(3)).alias("node"))
    shared = written(entries.groupBy("entry").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least != most"), "near-copies")
    stars = possibly_among(entries, "entry", shared.select("entry"), bits=1 << 26).join(shared, "entry").filter("node != least").select("node", "least").distinct()
    nodes = firsts.select("*", F.explode(F.array(*[F.xxhash64("mark", F.lit(step).cast("long")) for step in range(4)])).alias("node"))
    candidates = written(connected_components(stars, "node", "least").join(nodes, "node")
                         .select("first", F.col("component").alias("candidates"), (F.col("n_shingles") + TEXT_CHARGE).alias("load")), "near-copies")

    loads = candidates.groupBy("candidates").agg(F.ceil(F.sum("load") / TILE_ENTRIES).cast("int").alias("blocks"))
    sets = (possibly_among(source, "id", candidates.select("first")).join(candidates.join(loads, "candidates").select(F.col("first").alias("id"), "candidates", "blocks"), "id")
            .select("id", "text", "candidates", "blocks")
            .mapInArrow(_hashed(n), "id long, candidates long, blocks int, grams binary"))
    together = max(1, ceil((candidates.agg(F.sum("load")).first()[0] or 0) / TILE_ENTRIES))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(-1)))
                      .otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != block)))
    tiles = sets.select("id", "candidates", "grams", block.alias("block"), other.alias("other")).select(
        "id", "candidates", "grams",
        F.when(F.col("other") < 0, F.pmod(F.xxhash64("candidates"), F.lit(together)))
        .otherwise(F.xxhash64("candidates", F.least("block", "other"), F.greatest("block", "other"))).alias("tile"))
    links = tiles.groupBy("tile").applyInPandas(_verify(percent), "src long, dst long")
    groups = connected_components(links)

    members = firsts.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "mark", "mark2", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return (described.drop("entries").join(members, ["mark", "mark2", "n_shingles"], "left")
            .select(F.col("id").alias(key), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))
