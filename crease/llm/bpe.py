"""Byte-level BPE over many texts at once, by merging ranks in step on ragged arrays.

Texts are cut before each space that a word follows; no token crosses such a cut. Distinct pieces are split into
pre-tokens, whose bytes lie one after the other in a flat array. In each round every pre-token applies its lowest-ranked
pair, all of them at once, until no pair is left. The surviving symbols are the tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_CUT, _UNCLEAR = regex.compile(r" (?=\S)"), re.compile(r" (?:\s|\Z)")
_NONE = np.int64(1 << 40)
#: Characters handled at once, and distinct pieces remembered between texts.
TEXTS_AT_ONCE, REMEMBERED = 1 << 19, 400_000


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: printable ones for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def specification(path: str) -> dict:
    """The content of a ``.json`` file that describes a plain byte-level BPE tokenizer."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    before = spec["pre_tokenizer"] or {}
    if spec["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec["normalizer"]:
        raise ValueError(f"{path} isn't a plain byte-level BPE vocabulary")
    return spec


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    """A compiled encoder with the ids of a byte-level BPE ``.json`` file; it is fast and remembers nothing between texts."""
    spec, characters = specification(path), _byte_characters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(characters.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    merged = [spec["model"]["vocab"][a + b] for a, b in pairs]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError(f"the ids of {path} don't follow the order of its merges")
    return tiktoken.Encoding(path, pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens=special)


class BytePairs:
    """The tokenizer of a byte-level BPE ``.json`` file, without begin, end or other added tokens.

    Strings of special tokens inside a text become those tokens, as is the file format's default.
    """

    def __init__(self, path: str):
        spec = specification(path)
        vocabulary, characters = spec["model"]["vocab"], _byte_characters()
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in characters.items():
            self.byte_ids[byte] = vocabulary[character]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self._index([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs])
        self.known: dict[str, bytes] = {}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def _index(self, keys: list[int]) -> None:
        """A hash table from pairs to ranks, with neighbouring places for colliding pairs."""
        self.keys, self.ranks = np.full(1 << 19, -1, np.int64), np.full(1 << 19, _NONE)
        for rank, place in enumerate(self._place(np.array(keys, np.int64)).tolist()):
            while self.keys[place] >= 0:
                place = (place + 1) % len(self.keys)
            self.keys[place], self.ranks[place] = keys[rank], rank

    @staticmethod
    def _place(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(45)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids; a very large number for pairs that don't merge."""
        keys = left << 32 | right
        place = self._place(keys)
        found, ranks = self.keys[place], self.ranks[place]
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        ranks[found != keys] = _NONE
        while len(open_):
            place[open_] = (place[open_] + 1) % len(self.keys)
            found = self.keys[place[open_]]
            hit = found == keys[open_]
            ranks[open_[hit]] = self.ranks[place[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return ranks

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pre-tokens one after the other, number of ids of each), for pre-tokens of ``sizes`` bytes in ``data``."""
        owner, ids, done = np.repeat(np.arange(len(sizes)), sizes), self.byte_ids[data], []
        while len(ids):
            inside = owner[1:] == owner[:-1]
            ranks = np.append(np.where(inside, self.rank(ids[:-1], ids[1:]), _NONE), _NONE)
            starts = np.flatnonzero(np.concatenate([[True], ~inside]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(ids))))
            over = lowest == _NONE
            done.append((owner[over], ids[over]))
            at = np.flatnonzero((ranks == lowest) & ~over)
            # In a run of equal symbols the pairs overlap: every other one applies, from the left.
            first = np.concatenate([[True], np.diff(at) != 1]) if len(at) else np.zeros(0, bool)
            since = np.arange(len(at)) - np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
            at = at[since % 2 == 0]
            ids[at] = self.merged[ranks[at]]
            over[at + 1] = True
            ids, owner = ids[~over], owner[~over]
        owner, ids = (np.concatenate(x) for x in zip(*done)) if done else (owner, ids)
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))

    def pieces(self, pieces: list[str], joined: bool) -> list[bytes]:
        """The ids of each piece, as little-endian unsigned 32-bit numbers. If ``joined``, all start with a space and a word."""
        text = "".join(pieces)
        data = np.frombuffer(text.encode(), np.uint8)
        characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        found = PRE_TOKEN.findall(text) if joined else [t for p in pieces for t in PRE_TOKEN.findall(p)]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        ids, counts = self.merge(data, np.diff(characters[ends], prepend=0))
        # Each piece ends where a pre-token ends.
        last = np.searchsorted(ends, np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))), "right")
        upto = (np.concatenate([[0], np.cumsum(counts)])[last] * 4).tolist()
        packed = ids.astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *upto], upto)]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= TEXTS_AT_ONCE:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        cut, firsts = [], set()
        for text in texts:
            pieces = []
            for part in self.specials.split(text) if self.specials and any(s in text for s in self.special) else [text]:
                if part in self.special:
                    pieces.append(part)
                elif part:
                    # A piece is known by its text without the space before it, so a first piece, which has none, gets one.
                    first, *others = _CUT.split(part) if _UNCLEAR.search(part) else part.split(" ")
                    firsts.add(first)
                    pieces.append(" " + first)
                    pieces += others
            cut.append(pieces)
        known, first = self.known, [" " + p for p in firsts if " " + p not in self.known]
        new = [p for p in set().union(*cut) - known.keys() if p[:1] != " "]
        known.update(zip(new, self.pieces([" " + p for p in new], True)))
        known.update(zip(first, self.pieces([p[1:] for p in first], False)))
        known.update({s: int(i).to_bytes(4, "little") for s, i in self.special.items()})
        find = known.__getitem__
        yield from [b"".join(map(find, pieces)) for pieces in cut]
        if len(known) > REMEMBERED:
            for piece in new + first:
                known.pop(piece, None)


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The tokenizer of a file; a Python worker keeps it, and the pieces it has met, from task to task."""
    return BytePairs(path)


def token_counts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens) of each row: UTF-8 bytes and tokens of the whole text, both 0 for NULL.

    ``tokenizer`` is the path of a byte-level BPE ``.json`` file that every executor can read.
    """
    def count(batches):
        bpe = byte_pairs(tokenizer)
        for batch in batches:
            texts = ["" if t is None else t for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([len(ids) // 4 for ids in bpe.encode(texts)], pa.int64())], [key, "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key), F.col(text), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long")
