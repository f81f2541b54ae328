"""Phrases whose words occur together more often than by chance.

At every word of a piece of text stands a window of the next words, padded where the piece ends. Only these longest
windows are counted; the counts of all shorter phrases are sums over the windows that begin with them, which one ROLLUP
over the window's columns gives.

A phrase can't be more frequent than a shorter one inside it. So words, then pairs and triples of frequent ones, are
counted before by their hashes, and windows are also padded from the first run of them on that is too rare. That changes
no count that matters, but leaves few different windows to shuffle. The bitmap of frequent runs has a fixed size: with
very many of them it lets more windows pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.tables import slices, utf8
from crease.llm.word_hashes import LOWER, mix, words
from crease.session import written

#: Byte classes: 0 parts words, 1 belongs to words, 2 parts pieces.
CLASSES = np.ones(256, np.uint8)
CLASSES[[9, 32]] = 0
CLASSES[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 2
SLICE_BYTES = 1 << 20
#: Size of the runs of words that are counted beforehand, at most.
MARKED = 3


def word_slices(texts: pa.Array):
    """(words as dictionary codes, their dictionary, text of each word, whether the next word follows in the same piece)."""
    data, offsets = utf8(texts)
    for first, last in slices(offsets, SLICE_BYTES):
        part, bounds = LOWER[data[offsets[first]:offsets[last]]], offsets[first:last + 1] - offsets[first]
        kind = CLASSES[part]
        inside = kind == 1
        cut = np.ones(len(part) + 1, bool)
        np.not_equal(inside[1:], inside[:-1], out=cut[1:-1])
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        if len(edges) < 2:
            continue
        lengths, edges = np.diff(edges), edges[:-1]
        starts, lengths = edges[inside[edges]], lengths[inside[edges]]
        if not len(starts):
            continue
        text = np.searchsorted(bounds, starts, "right") - 1
        piece = np.searchsorted(np.flatnonzero(kind == 2), starts) + text
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        coded = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(part[inside])).dictionary_encode()
        yield coded.indices.to_numpy(), coded.dictionary, first + text, np.append(piece[1:] == piece[:-1], False)


def _ahead(column: np.ndarray, k: int) -> np.ndarray:
    """The column ``k`` places further on, with zeros at the end."""
    return np.append(column[k:], np.zeros(min(k, len(column)), column.dtype))


def runs(codes: np.ndarray, dictionary: pa.Array, groups: np.ndarray, joined: np.ndarray, frequent: np.ndarray | None, longest: int):
    """(hash, whether it can be frequent) of the run of 1, 2 .. ``longest`` words at each word, as one pair of arrays for each size.

    A run can be frequent if ``frequent``, a bitmap, marks it and all runs inside. The last size is only tested by what is inside.
    """
    data, offsets = utf8(dictionary)
    hashes = words(data, offsets, np.ones(256, np.uint8), fold=False)[0][codes]
    run, able = mix(hashes ^ groups), np.ones(len(codes), bool)
    for size in range(1, longest + 1):
        if size > 1:
            run, able = mix(run + _ahead(hashes, size - 1)), able & _ahead(able, 1) & joined
        if size < longest:
            place = run >> np.uint64(64 - (len(frequent) * 64).bit_length() + 1)
            able = able & (frequent[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        yield run, able


def frequent_runs(docs: DataFrame, least: int, bits: int) -> np.ndarray:
    """A bitmap of 2^``bits`` places that marks the hashes of runs of up to ``MARKED`` words found ``least`` times in a group."""
    bitmap = np.zeros(1 << (bits - 6), np.uint64)
    for size in range(1, MARKED + 1):
        shared = docs.sparkSession.sparkContext.broadcast(bitmap)

        def hashes(batches):
            for batch in batches:
                groups = batch.column(1).to_numpy().view(np.uint64)
                for codes, dictionary, text, joined in word_slices(batch.column(0)):
                    *_, (run, able) = runs(codes, dictionary, groups[text], joined, shared.value, size)
                    found, n = np.unique(run[able], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["run", "n"])

        counts = docs.select("text", F.xxhash64("lang")).mapInArrow(hashes, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
        bit = F.expr("shiftleft(1L, cast(_place % 64 as int))")
        marks = (counts.filter(F.col("n") >= least).select(F.shiftrightunsigned("run", 64 - bits).alias("_place"))
                 .groupBy(F.shiftright("_place", 6).alias("part")).agg(F.bit_or(bit).alias("marks")).toPandas())
        bitmap = bitmap.copy()
        bitmap[marks["part"].to_numpy(np.int64)] |= marks["marks"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def longest_windows(docs: DataFrame, longest: int, bitmap: np.ndarray) -> DataFrame:
    """(lang, w1 .. w``longest``, n): how often each window occurs; NULL columns pad it."""
    names = [f"w{k + 1}" for k in range(longest)]
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def windows(batches):
        for batch in batches:
            groups, langs = batch.column(1).to_numpy().view(np.uint64), batch.column(2).dictionary_encode()
            for codes, dictionary, text, joined in word_slices(batch.column(0)):
                able = [a for _, a in runs(codes, dictionary, groups[text], joined, shared.value, MARKED + 1)][:MARKED]
                # The lead columns: each holds the codes one word further on, as far as the window goes.
                columns, open_ = [], np.ones(len(codes), bool)
                for k in range(longest):
                    open_ = open_ & _ahead(able[min(k, MARKED - 1)], max(0, k - MARKED + 1))
                    columns.append(np.where(open_, _ahead(codes, k), -1))
                table = pa.table([langs.indices.to_numpy()[text], *columns], ["lang", *names]).group_by(["lang", *names]).aggregate([([], "count_all")])
                table = table.combine_chunks()
                texts = [dictionary.take(pa.array(c, mask=c < 0)) for c in (table[name].to_numpy() for name in names)]
                yield from pa.table([langs.dictionary.take(table["lang"].combine_chunks()), *texts, table["count_all"]], ["lang", *names, "n"]).to_batches(1 << 16)

    return docs.select("text", F.xxhash64("lang"), "lang").mapInArrow(windows, "lang string, " + ", ".join(f"{w} string" for w in names) + ", n long")


def phrase_counts(docs: DataFrame, longest: int = 5, least: int = 100, text: str = "text", lang: str = "lang", bits: int = 27) -> DataFrame:
    """(lang, size, phrase, n) of all phrases of up to ``longest`` words found ``least`` times; size 0 counts all words of a language."""
    docs = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    windows = longest_windows(docs, longest, frequent_runs(docs, least, bits))
    columns = [f"w{k + 1}" for k in range(longest)]
    # grouping_id() has a set bit for each column that is summed over, the last column's being the lowest.
    size = "CASE grouping_id() " + " ".join(f"WHEN {2 ** (longest - k) - 1} THEN {k}" for k in range(longest + 1)) + " END"
    summed = docs.sparkSession.sql(
        f"SELECT lang, {size} AS size, {', '.join(columns)}, sum(n) AS n FROM {{windows}} GROUP BY lang, ROLLUP ({', '.join(columns)})", windows=windows)
    # A window that is padded at its last column repeats a shorter phrase.
    whole = sum(F.col(c).isNotNull().cast("int") for c in columns) == F.col("size")
    return summed.filter(whole & ((F.col("n") >= least) | (F.col("size") == 0))).select("lang", "size", F.concat_ws(" ", *columns).alias("phrase"), "n")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang",
                 bits: int = 27) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than by chance.

    Words are parted by spaces and tabs, and never joined over punctuation or line ends; A-Z count as a-z. A phrase of 2 to
    ``longest`` words that occurs a >= ``least`` times is cut in two, after each of its words: parts found l and r times
    among n words score floor(1000 a n / (l r)), and the cut with the lowest score counts, the first of equal ones. Phrases
    that occur only inside a longer one are left out.

    The bitmap of frequent runs takes 2^``bits`` bits; results don't depend on it.

    NULL texts are empty, NULL languages are ``und``. Repeated rows count each time. An empty table gives no rows. Other
    columns, whatever their names, play no part.
    """
    counts = written(phrase_counts(docs, longest, least, text, lang, bits), "phrases")
    phrases = counts.filter("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    # What is contained in a longer phrase as often as it occurs is also contained in one with a single word more.
    inner = F.explode(F.array(F.expr("substring(phrase, 1, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1)"),
                              F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)"))).alias("phrase")
    covered = phrases.filter("size > 2").select("lang", inner, "a").distinct()
    cuts = (phrases.join(covered, ["lang", "phrase", "a"], "left_anti")
            .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumn("_first", F.expr("substring_index(phrase, ' ', k)")).withColumn("_rest", F.expr("substring_index(phrase, ' ', k - size)")))
    parts = counts.filter("size BETWEEN 1 AND " + str(longest - 1))
    firsts, rests = (parts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count)) for name, count in (("_first", "l"), ("_rest", "r")))
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    scored = (cuts.join(firsts, ["lang", "_first"]).join(rests, ["lang", "_rest"])
              .join(counts.filter("size = 0").select("lang", "n"), "lang")
              .withColumn("_up", (exact("a") * exact("n")).cast("decimal(35,0)") * F.lit(1000).cast("decimal(4,0)")).withColumn("_down", exact("l") * exact("r"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("_up div _down").alias("score"), "k", "l", "r")).alias("_cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score").withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
