"""Shared steps of the corpus jobs: prefilters, running totals, Arrow text buffers."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def possibly_among(df: DataFrame, column: str, keys: DataFrame, bits: int = 1 << 24) -> DataFrame:
    """The rows whose ``column`` may be among the single column of ``keys``: none that is there gets lost.

    A bitmap of fixed size (at most ``bits`` / 64 rows) is broadcast, so wide rows are left out before a join moves
    them. With many more keys than bits, all rows pass and the join alone decides.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(bits))
    word, bit = F.shiftright("_place", 6).alias("_word"), F.expr("shiftleft(1L, cast(_place % 64 as int))")
    bitmap = keys.select(place(keys.columns[0]).alias("_place")).groupBy(word).agg(F.bit_or(bit).alias("_bits"))
    return (df.withColumn("_place", place(column)).select("*", word).join(F.broadcast(bitmap), "_word")
            .filter(F.col("_bits").bitwiseAND(bit) != 0).select(*df.columns))


def with_running_total(df: DataFrame, group: str, order: Sequence[str], amount: Column | str, total: str,
                       rows: int | None = None, ties: Sequence[str] = ()) -> DataFrame:
    """Add ``total``: the sum of ``amount`` over the rows before this one in its group.

    Rows are ordered by a hash of ``order``, then by ``order`` itself. The sum is taken in two levels, over about
    sqrt(rows) hash ranges and then inside each range, so a group holding most rows is still shared by many tasks.
    Rows that are equal in ``order`` follow one another by ``ties``, if given, or in any order.
    """
    parts = isqrt(rows if rows is not None else df.count()) + 1
    df = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts))).withColumn("_amount", F.expr(amount) if isinstance(amount, str) else amount)
    sums = df.groupBy(group, "_part").agg(F.sum("_amount").alias("_sum"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col(group).alias("_group"), F.col("_part").alias("_of"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_part").orderBy(*order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn(total, (F.coalesce(F.sum("_amount").over(inside), F.lit(0)) + F.col("_before")).cast("long"))
            .drop("_part", "_amount", "_group", "_of", "_before"))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of an Arrow string column, without making Python strings; NULL reads as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]] if len(offsets) else data[:0], (offsets - offsets[0]).astype(np.int64) if len(offsets) else np.zeros(1, np.int64)


def slices(offsets: np.ndarray, most: int):
    """Ranges (first, last) of rows that hold about ``most`` bytes each; a longer row is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last
