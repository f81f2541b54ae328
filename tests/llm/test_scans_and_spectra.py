"""Secret scans, phrases and whitening against plain versions of the same rules, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from crease.llm import phrases
from crease.llm.phrases import collocations
from crease.llm.secret_scan import encoding, scan_secrets, secret_spans
from crease.llm.whitening import leading_eigenvectors, whiten

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


# All credentials in these tests are made up.
def test_secrets_of_every_kind(spark):
    texts = ["API-key: none. Apikey= 'abc.def' and password:short token=secret:abcdefg", "é AKIA" + "Q7" * 8 + " AKIA123 " + "0af" * 8, None, "",
             "x" * 100_000, "mix Zk8qXw2LrT9vBn4PyH7c and plain_name_of_things_2024"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)] + [(None, texts[0], "s")], "doc_id long, text string, spans string")
    rows = scan_secrets(docs, RANKS).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == 7 and got[None].spans == got[0].spans
    # The value "short" has five characters; after "token=secret" the scan goes on at the colon.
    assert got[0].spans == "assign:15:31,assign:52:64"
    assert got[1].spans == "access:2:22,hex:31:55" and (got[1].n_assign, got[1].n_access, got[1].n_hex) == (0, 1, 1)
    assert got[5].spans == "random:4:24" and got[5].base_sha256 == hashlib.sha256(b"").hexdigest() == got[2].base_sha256
    assert got[1].base_sha256 == hashlib.sha256(got[1].spans.encode()).hexdigest()
    assert {got[i].spans for i in (2, 3, 4)} == {""} and scan_secrets(docs.limit(0), RANKS).count() == 0


def test_random_strings_stand_out_from_names():
    rng, ranks = random.Random(4), encoding(RANKS)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=rng.randint(24, 60))) for _ in range(400)]
    found = [secret_spans(f"the {k} here", ranks) == [("random", 4, 4 + len(k))] for k in keys]
    assert np.mean(found) > 0.97
    parts = ["get", "User", "name", "By", "Index", "table", "2024", "Count", "value", "list", "Error", "Handler", "config", "path"]
    names = ["".join(rng.choices(parts, k=5)) + rng.choice(["", "_v2", "/main", "-1"]) for _ in range(400)]
    digests = [hashlib.new(kind, k.encode()).hexdigest().upper() for k in keys[:50] for kind in ("md5", "sha1", "sha256")]
    assert np.mean([not secret_spans(f"the {n} here", ranks) for n in names]) > 0.99
    assert not any(secret_spans(d, ranks) for d in digests) and not secret_spans(keys[0], ranks, known={keys[0]})


def plain_collocations(rows, longest, least, top):
    """The same rules, phrase by phrase."""
    counts, out = {}, []
    for text, lang in rows:
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            of.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, of in counts.items():
        n = sum(c for p, c in of.items() if len(p) == 1)
        known = {p: c for p, c in of.items() if len(p) > 1 and c >= least}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        scored = []
        for p, a in known.items():
            if not any(len(q) > len(p) and c >= a and inside(p, q) for q, c in known.items()):
                score, k = min((1000 * a * n // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("bits", [27, 6])
def test_collocations_equal_a_plain_count(spark, monkeypatch, bits):
    rng = random.Random(9)
    words = ["a", "B", "b", "é", "cc", "New  York", "new\tyork", "of the", "x.", "y,", "\n", "日本", "É", "\x1c", "\xa0"] + [f"r{i}" for i in range(60)]
    rows = [(" ".join(rng.choices(words, weights=[9] * 15 + [1] * 60, k=rng.randint(0, 80))), rng.choice(["en", "en", None, "fr", "und"])) for _ in range(500)]
    rows += [(None, "en"), ("", None), (" .,; ", "de"), ("New York " * 3000, "en")] + [("one two three four five six", "en")] * 40
    monkeypatch.setattr(phrases, "SLICE_BYTES", 5000)
    docs = spark.createDataFrame([(*r, 5, "w") for r in rows], "text string, lang string, n int, w1 string")
    got = sorted(map(tuple, collocations(docs, longest=5, least=12, top=70, bits=bits).collect()))
    assert got == plain_collocations(rows, 5, 12, 70) and len(got) > 150
    assert collocations(docs.limit(0), least=12).count() == 0


def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 48)) * np.linspace(2, 0.5, 48) @ np.linalg.qr(rng.normal(size=(48, 48)))[0]
    odd = [None, [], [None] + [0.0] * 47, [float("nan")] * 48, [float("inf")] * 48, [1.0, 2.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(9000 + i, v, 1) for i, v in enumerate(odd)] + [(0, x[0].tolist(), 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")
    got = whiten(df, components=4).toPandas()
    x = np.floor(1024 * np.vstack([x, x[0]])).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - sums / n) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    table = got[got["vec_id"] > 0].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    sign = np.sign((table * want[1:-1]).sum(axis=0))
    assert len(got) == 4 * n and (got["n"] == n).all() and abs(table * sign - want[1:-1]).max() < 1e-8
    assert got["identity_error"].iloc[0] < 1e-9 and np.allclose(got.groupby("component")["explained"].first(), values[:-5:-1] / values.sum())
    assert got.set_index("vec_id")["deviation"].loc[7].iloc[0] == sum(int(v)**2 for v in n * x[7] - sums)


def test_whitening_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 5):
        assert whiten(spark.createDataFrame(rows, schema)).count() == 0
    flat = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], schema)).collect()
    assert len(flat) == 9 and {r.component for r in flat} == {1} and abs(flat[0].explained - 1) < 1e-9


def test_eigenvectors_of_close_eigenvalues():
    rng = np.random.default_rng(6)
    values = np.concatenate([[50.0, 20.0, 20.0], np.linspace(10.5, 9, 117)])
    turn = np.linalg.qr(rng.normal(size=(120, 120)))[0]
    matrix, calls = turn * values @ turn.T, []
    found, vectors, _ = leading_eigenvectors(lambda q: calls.append(1) or matrix @ q, 120, 6)
    assert np.allclose(found, values[:6]) and abs(matrix @ vectors - vectors * found).max() < 1e-9 and len(calls) < 120
