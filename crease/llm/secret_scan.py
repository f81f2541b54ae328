"""Secrets in texts: known patterns, and random strings that a tokenizer can't compress.

A byte-pair vocabulary writes words and ordinary identifiers with few tokens, but needs one for every one or two
characters of a random string. Runs of key characters with a low ratio of characters to tokens are therefore taken for
keys. Left out before are digests (known values, and hexadecimal runs as long as the common hash functions make them),
UUIDs, plain words and plain numbers.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Collection
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{16,}"), re.compile(r"[0-9a-f]{24,}")
KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: Digests by length (MD5, SHA-1, SHA-2), UUIDs, and runs of words or of digits joined by marks.
NO_KEY = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|(?:[+/_=-]*(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?![A-Za-z0-9]))*[+/_=-]*)")
AT_ONCE = 512


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a file of base64-coded tokens and ranks."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def characters_per_token(text: str, vocabulary: tiktoken.Encoding) -> float:
    """Characters for each token; long strings are tokenized in parts, as the time grows faster than the length."""
    return len(text) / sum(len(vocabulary.encode_ordinary(text[k:k + AT_ONCE])) for k in range(0, len(text), AT_ONCE))


def secret_spans(text: str, vocabulary: tiktoken.Encoding, least_ratio: float = 2.0, known: Collection[str] = ()) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret by start, then kind; positions count code points, the end is exclusive.

    ``assign`` is a value of six or more characters given to a name such as password, ``access`` an access key id and
    ``hex`` a lower-case hexadecimal run of 24 or more. ``random`` spans have fewer than ``least_ratio`` characters for
    each token and overlap none of the others. ``known`` holds digests that are no secrets.
    """
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end in spans)
    at = reach = 0
    for m in KEY.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= m.start() and m[0] not in known and not NO_KEY.fullmatch(m[0]) and characters_per_token(m[0], vocabulary) < least_ratio:
            spans.append(("random", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", least_ratio: float = 2.0, known: Collection[str] = ()) -> DataFrame:
    """(key, n_assign, n_access, n_hex, base_sha256, spans) of each row; see ``secret_spans``.

    ``spans`` lists ``kind:start:end``, joined by commas; ``base_sha256`` is the digest of that list without the random
    strings. A NULL text is empty and holds none. Rows are scanned each for itself, so repeated keys give repeated rows,
    and other columns, whatever their names, play no part. ``vocabulary`` is the path of a ``.tiktoken`` file that every
    executor can read.
    """
    known = frozenset(known)

    def scan(batches):
        ranks = encoding(vocabulary)
        for batch in batches:
            found = [secret_spans(t.as_py() or "", ranks, least_ratio, known) for t in batch.column(1)]
            base = [[s for s in spans if s[0] != "random"] for spans in found]
            counts = [pa.array([sum(s[0] == kind for s in spans) for spans in base], pa.int64()) for kind in KINDS[:3]]
            digests = [hashlib.sha256(listed(spans).encode()).hexdigest() for spans in base]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(digests, pa.string()), pa.array(map(listed, found), pa.string())],
                                             [key, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col(key), F.col(text)).mapInArrow(
        scan, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
