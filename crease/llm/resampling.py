"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are fitted, one on documents labelled as good and one on the whole corpus.
A document's importance is the ratio of its likelihoods under the two, per n-gram, so that long texts don't dominate.
Gumbel noise on the importance and a cut after the k highest values draw k documents without replacement, with chances
that follow their importance.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import slices, utf8
from crease.llm.word_hashes import BY_SPACE_AND_PUNCTUATION, ngrams, words
from crease.session import written

SLICE_BYTES = 1 << 19


def _grams(column: pa.Array, buckets: int, n: int):
    """(first row, last row, bucket of each n-gram, n-grams before each row) for n-grams of 1 to ``n`` words."""
    data, offsets = utf8(column)
    for first, last in slices(offsets, SLICE_BYTES):
        hashes, firsts = words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], BY_SPACE_AND_PUNCTUATION, fold=False)
        for size in range(1, n + 1):
            runs, before = ngrams(hashes, firsts, size, short=False)
            yield first, last, (runs % np.uint64(buckets)).astype(np.int64), before


def _count(buckets: int, n: int):
    def count(batches):
        corpus, good = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            wanted = batch.column(1).to_numpy(False).astype(bool)
            for first, last, grams, before in _grams(batch.column(0), buckets, n):
                corpus += np.bincount(grams, minlength=buckets)
                if wanted[first:last].any():
                    good += np.bincount(grams[np.repeat(wanted[first:last], np.diff(before))], minlength=buckets)
        some = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(corpus[some]), pa.array(good[some])], ["bucket", "corpus", "good"])
    return count


def importance(ratios: np.ndarray, n: int):
    """A column function: the mean log ratio of a text's n-grams; NULL for a text without words."""
    def weigh(text: pa.Array) -> pa.Array:
        total, count = np.zeros(len(text)), np.zeros(len(text), np.int64)
        for first, last, grams, before in _grams(text, len(ratios), n):
            some = np.flatnonzero(np.diff(before))
            if len(some):
                total[first + some] += np.add.reduceat(ratios[grams], before[some])
            count[first:last] += np.diff(before)
        return pa.array(total / np.maximum(count, 1), mask=count == 0)
    return F.arrow_udf(weigh, "double")


def dividing_weight(weights: np.ndarray, good: np.ndarray, care: float) -> float:
    """The weight from which to accept documents; losing a share of the good costs ``care`` times keeping one of the bad."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights)
    lost = np.cumsum(good[order]) / good.sum()
    caught = np.cumsum(~good[order]) / (~good).sum()
    gain = caught - care * lost
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return -np.inf
    after = weights[order[min(best + 1, len(order) - 1)]]
    return float((weights[order[best]] + after) / 2)


def highest(scores: DataFrame, k: int, bins: int = 4096, few: int = 10_000) -> tuple[float, int]:
    """(value, id) of the k-th highest row of (score, id), ties to the smaller id, found by narrowing histograms."""
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    while True:
        within = scores.filter(F.col("score").between(low, high))
        width = (high - low) / bins
        if width <= 0 or within.count() <= few or low + width == low:
            row = within.orderBy(F.desc("score"), "id").limit(k).orderBy("score", F.desc("id")).first()
            return row["score"], row["id"]
        place = F.least(F.floor((F.col("score") - low) / width), F.lit(bins - 1)).alias("bin")
        counts = within.groupBy(place).agg(F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high")).orderBy(F.desc("bin")).collect()
        for row in counts:
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, key: str = "doc_id", text: str = "text", quality: str = "quality",
             buckets: int = 1 << 14, n: int = 2, most_labelled: int = 40_000, temperature: float = 0.001, care: float = 10.0, seed: int = 0,
             names: tuple[str, str] = ("importance", "kept")) -> DataFrame:
    """The documents with two more columns: ``importance``, and whether the draw has ``kept`` them, or other ``names`` for these.

    ``labels`` holds the key and a quality of 1 (good) or 0. At most about ``most_labelled`` of its rows, a fixed sample,
    are used: half as the good model's texts and half to find the importance from which documents count as good. All
    documents enter the corpus model and are weighed. ``k`` defaults to the number of documents that count as good.

    Documents without words are never kept, and their importance is NULL. Without labelled documents, or with a single
    class of them, all others are kept. Rows that repeat a key are weighed each for itself. A row without a key can be
    kept. Columns of ``docs`` that have the names of the new ones are replaced.
    """
    spark = docs.sparkSession
    step = max(1, ceil(labels.count() / most_labelled))
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(2 * step))
    sample = F.broadcast(labels.filter(F.col(quality).isNotNull() & (place < 2)).groupBy(F.col(key).alias("_key")).agg(
        F.max(quality).alias("quality"), F.max(place).alias("part")))
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(sample, F.col("id") == F.col("_key"), "left")
    wanted = F.coalesce((F.col("quality") == 1) & (F.col("part") == 0), F.lit(False))
    counts = rows.select("text", wanted.alias("good")).mapInArrow(_count(buckets, n), "bucket long, corpus long, good long").groupBy("bucket").sum("corpus", "good").toPandas()
    corpus, good = np.zeros(buckets), np.zeros(buckets)
    corpus[counts["bucket"]], good[counts["bucket"]] = counts["sum(corpus)"], counts["sum(good)"]
    # Buckets that the good texts lack are smoothed towards the corpus.
    share = (corpus + 1) / (corpus.sum() + buckets)
    ratios = np.log((good + 0.05 * good.sum() * share + 1e-9) / (1.05 * good.sum() + 1e-9) / share) if good.sum() else np.zeros(buckets)

    weigh, number = importance(ratios, n), F.col(key).cast("long")
    held_out = F.when(F.col("part") == 1, F.col("quality"))
    weighed = written(rows.select("id", weigh("text").alias("weight"), held_out.cast("int").alias("quality")), "resampling").filter("weight IS NOT NULL")
    known = weighed.filter("quality IS NOT NULL").select("weight", "quality").toPandas()
    least = dividing_weight(known["weight"].to_numpy(), known["quality"].to_numpy() == 1, care) if good.sum() else -np.inf

    def score(weight, name):
        chance = (F.shiftrightunsigned(F.xxhash64(name, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return weight / temperature - F.log(-F.log(chance))

    able, accepted = weighed.agg(F.count("*"), F.count_if(F.col("weight") >= F.lit(float(least)))).first()
    k = min(able, accepted if k is None else k)
    weight = F.col(names[0])
    if k < 1:
        kept = F.lit(False)
    else:
        lowest, last = highest(weighed.select(score(F.col("weight"), F.col("id")).alias("score"), "id"), k)
        own = score(weight, number)
        kept = F.coalesce((own > lowest) | (own == lowest) & (number <= last if last is not None else F.lit(True)), F.lit(False))
    return docs.withColumn(names[0], weigh(F.col(text))).withColumn(names[1], kept)
