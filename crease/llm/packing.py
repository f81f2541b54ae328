"""Packing tokenized documents into few sequences of bounded length, by best fit and local search.

Documents longer than a sequence are cut; everything shorter is packed whole. Pieces are dealt to groups of similar,
bounded size, and each group is packed on its own, so a group wastes less than one sequence. The search starts from a
best-fit packing and tries to empty the emptiest sequences: their pieces move into others, or change places with one or
two smaller pieces there. Every step makes the sum of squared fills larger, so the search ends.
"""

from __future__ import annotations

import zlib
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.bpe import encoder

#: Pieces packed together, and tasks that the groups are dealt to at most.
GROUP, MOST_TASKS = 4096, 20_000


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full ones, but for the first, which takes what is over."""
    first = (total - 1) % capacity + 1
    return [(0, first), *((start, capacity) for start in range(first, total, capacity))]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int, key: str = "doc_id", text: str = "text", with_tokens: bool = True) -> DataFrame:
    """(key, piece, start, length, ids_crc32, tokens) of every document, ended by the id ``end``.

    ``tokens`` are little-endian unsigned 32-bit ids, and ``ids_crc32`` their checksum; ``with_tokens=False`` leaves them
    out. ``start`` counts the document's ids before the piece. A NULL text is empty, so only the end is left of it. Rows are
    cut each for itself, also where they repeat a key; other columns play no part. ``tokenizer`` is the path of a byte-level
    BPE ``.json`` file.
    """
    def pieces(batches):
        encoding = encoder(tokenizer)
        for batch in batches:
            rows, held = [], 0
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(value.as_py() or "", allowed_special="all"), end).astype("<u4").tobytes()
                for i, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + length)]
                    rows.append((name, i, start, length, zlib.crc32(part), part)[:len(fields)])
                held += len(ids) if with_tokens else 0
                if held > 1 << 23:
                    yield table(rows)
                    rows, held = [], 0
            if rows:
                yield table(rows)

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), fields.values())], list(fields))

    fields = {key: pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()} | ({"tokens": pa.binary()} if with_tokens else {})
    schema = f"`{key}` long, piece int, start long, length long, ids_crc32 long" + ", tokens binary" * with_tokens
    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(pieces, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest bin that still has room."""
    bins, room, free = [], [[] for _ in range(capacity + 1)], 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        if fitting := free >> need:
            left = need + (fitting & -fitting).bit_length() - 1
            number = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            left, number = capacity, len(bins)
            bins.append([])
        bins[number].append(item)
        left -= need
        room[left].append(number)
        free |= 1 << left
    return bins


def exchangeable(pieces: list[int], lengths: list[int]) -> int:
    """The total lengths of one or two of the pieces, as the set bits of a number."""
    one = two = 0
    for i in pieces:
        two |= one << lengths[i]
        one |= 1 << lengths[i]
    return one | two


def of_total(pieces: list[int], lengths: list[int], total: int) -> tuple[int, ...]:
    """One or two of the pieces that are ``total`` long together; none for 0."""
    met: dict[int, int] = {}
    for i in pieces if total else ():
        if lengths[i] == total:
            return (i,)
        if total - lengths[i] in met:
            return met[total - lengths[i]], i
        met[lengths[i]] = i
    return ()


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty bins by moves and exchanges that make the sum of squared fills larger, as far as they go."""
    lengths = [int(x) for x in lengths]
    fill = [sum(lengths[i] for i in b) for b in bins]
    fewest, count = ceil(sum(fill) / capacity), len(bins)
    stuck: set[int] = set()
    under = {b: exchangeable(bins[b], lengths) for b in range(len(bins)) if fill[b] < capacity}
    while count > fewest:
        # The emptiest bin whose pieces haven't been tried since the last change.
        source = min((b for b in under if b not in stuck), key=lambda b: (fill[b], b), default=None)
        if source is None:
            break
        for item in sorted(bins[source], key=lambda i: -lengths[i]):
            size, gain, target = lengths[item], 0, -1
            for b, totals in under.items():
                room = capacity - fill[b]
                if room < gain or b == source or fill[b] < fill[source]:
                    continue
                if size <= room:  # a move
                    more = size
                else:  # for the shortest one or two pieces that make enough room
                    found = totals >> (size - room) & ((1 << room) - 1)
                    more = room + 1 - (found & -found).bit_length() if found else 0
                if more and (more, b) > (gain, target):
                    gain, target = more, b
            if gain:
                back = of_total(bins[target], lengths, size - gain)
                bins[source] = [i for i in bins[source] if i != item] + list(back)
                bins[target] = [i for i in bins[target] if i not in back] + [item]
                for b, change in ((source, -gain), (target, gain)):
                    fill[b] += change
                    if 0 < fill[b] < capacity:
                        under[b] = exchangeable(bins[b], lengths)
                    else:
                        del under[b]
                count -= not fill[source]
                stuck.clear()
                break
        else:
            stuck.add(source)
    return [b for b in bins if b]


def pack(pieces: DataFrame, capacity: int, keys: list[str], length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place in the sequence: gapless from 0, with at most ``capacity`` in all.

    ``pieces`` should be a written table whose lengths are 1 to ``capacity``. All columns are kept, but for earlier ones
    named ``sequence_id`` and ``offset``; equal rows are packed each for itself. Sequence numbers have gaps. An empty table
    gives no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, ceil(pieces.count() / GROUP))

    def assign(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(keys, ignore_index=True)
        lengths = group[length].to_numpy()
        if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
            raise ValueError(f"pieces must hold 1 to {capacity} tokens")
        bins = improve(best_fit(lengths, capacity), lengths, capacity)
        number, offset = np.empty(len(group), np.int64), np.empty(len(group), np.int64)
        for b, items in enumerate(bins):
            number[items] = b
            offset[items] = np.cumsum(lengths[items]) - lengths[items]
        return group.assign(sequence_id=group["_group"].to_numpy() * 2**32 + number, offset=offset).drop(columns="_group")

    # The number is given, as small rows would otherwise be joined to few tasks, and packing takes long for their size.
    # The row's number spreads rows that are equal in all keys; on a written table it stays the same when a task is repeated.
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys, F.monotonically_increasing_id()), F.lit(groups))).repartition(min(groups, MOST_TASKS), "_group")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInPandas(assign, schema + ", sequence_id long, offset long")
