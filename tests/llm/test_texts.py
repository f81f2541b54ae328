"""Near copies, quality selection, token counts and packing against plain versions of the same rules."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from crease.llm import bpe, packing
from crease.llm.near_copies import near_copy_groups
from crease.llm.queries import vocabulary
from crease.llm.resampling import highest, resample
from crease.llm.tables import possibly_among
from crease.session import written

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, entry string, id long"


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test: base texts with edited copies, and odd ones."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [None, "", " \t\n", "one", "ONE", "one two", "two one", "é\xa0b c d", "x " * 3000]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([4, 12, 30, 150]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 30))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    return list(enumerate(rows)) + [(900, rows[-1]), (901, rows[-1])]


def plain_groups(texts, n, percent):
    sets, root, holders = {}, {}, defaultdict(list)
    for i, text in texts:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
        root[i] = i

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(sets):
        common = Counter(j for gram in sets[i] for j in holders[gram])
        for gram in sets[i]:
            holders[gram].append(i)
        for j, count in common.items():
            if 100 * count >= percent * (len(sets[i]) + len(sets[j]) - count):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("n, percent, false_cost", [(3, 90, 20.0), (5, 80, 20.0), (3, 70, 1e5)])
def test_near_copies_lose_no_link(spark, texts, n, percent, false_cost):
    docs = spark.createDataFrame([(i, t, "a", 7) for i, t in texts], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(docs, n=n, percent=percent, false_cost=false_cost).collect()}
    assert got == plain_groups(texts, n, percent)


def test_near_copies_in_several_tiles(spark, texts, monkeypatch):
    from crease.llm import near_copies

    monkeypatch.setattr(near_copies, "TILE_ENTRIES", 1500)
    docs = spark.createDataFrame([(i, t, "a", 7) for i, t in texts], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(docs, n=3, percent=90).collect()}
    assert got == plain_groups(texts, 3, 90)


def test_unrelated_sets_share_no_index_entry():
    from crease.llm.near_copies import index_entries

    sets, size = 300, 385  # of a size that is also indexed with clearly larger sets
    grams = np.random.default_rng(3).integers(0, 1 << 63, sets * size).astype(np.uint64)
    entries, before = index_entries(grams, np.arange(sets + 1) * size, 80, 20.0)
    assert before[-1] == len(entries) == len(np.unique(entries)) > 100 * sets


def test_near_copies_of_odd_rows(spark):
    assert near_copy_groups(spark.createDataFrame([], DOCS)).collect() == []
    rows = [(None, "a b", "", 1), (None, "a b", "", 1), (3, "a b", "", 1), (3, "a b", "", 1), (5, "a b", "", 1)]
    got = near_copy_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (-1, -1), (3, 3), (3, 3), (5, 3)]


def test_possibly_among_keeps_every_key(spark):
    rows = spark.range(2000)
    assert possibly_among(rows, "id", spark.range(0, 2000, 7), bits=1 << 10).filter("id % 7 = 0").count() == 286


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "aaaa", "the", " the", "'s", "é", "<|endoftext|>", "123", "\xa0", "\x1c", "日本", "!!", "\r\n", "I'll", "\x85", "\0", "<|endo", "🙂"]
    return [None, "", "x" * 5000] + ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(600)]


def library_ids(texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(vocabulary()).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_counts_equal_the_library(spark, odd_texts):
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in bpe.token_counts(docs, vocabulary()).collect()}
    assert got == {i: (len((t or "").encode()), len(ids)) for i, (t, ids) in enumerate(zip(odd_texts, library_ids(odd_texts)))}


def test_packed_pieces_give_back_every_document(spark, odd_texts):
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    pieces = written(packing.token_pieces(docs, vocabulary(), capacity=64, end=2), "test")
    rows = packing.pack(pieces, 64, ["doc_id", "piece"]).toPandas()
    wanted = library_ids(odd_texts)
    for i, of in rows.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(of["tokens"]), "<u4").tolist()
        assert ids == wanted[i] + [2] and (of["length"].iloc[1:] == 64).all()
        assert [zlib.crc32(t) for t in of["tokens"]] == of["ids_crc32"].tolist()
    ordered = rows.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert (ends - ordered["length"] == ordered["offset"]).all() and ends.max() <= 64
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 64) + 2


def test_equal_rows_are_packed_each_for_itself(spark):
    docs = spark.createDataFrame([(None, "", 1)] * 3000 + [(7, "a b c", 1)] * 50, "doc_id long, text string, offset int")
    rows = packing.pack(written(packing.token_pieces(docs, vocabulary(), 64, 2, with_tokens=False), "test"), 64, ["doc_id", "piece"]).toPandas()
    assert len(rows) == 3050 and not rows[["sequence_id", "offset"]].duplicated().any() and rows["sequence_id"].nunique() == 50
    nothing = written(packing.token_pieces(docs.limit(0), vocabulary(), 64, 2), "test")
    assert packing.pack(nothing, 64, ["doc_id"]).count() == 0


def test_local_search_empties_bins_that_best_fit_leaves():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])
    bins = packing.improve([[0, 5], [1, 3], [2, 4], [6]], lengths, 10)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(7))
    assert all(lengths[b].sum() <= 10 for b in bins)


def test_quality_selection_on_held_out_labels(spark):
    """Texts made up for the test: plain words are good, words with trailing symbols are not."""
    rng = random.Random(3)
    good = {i: i % 4 != 0 for i in range(1200)}
    rows = [(i, " ".join(f"w{rng.randrange(200)}" + ("" if ok else "%%%") for _ in range(60)), "x", True) for i, ok in good.items()]
    docs = spark.createDataFrame(rows + [(5000, None, "x", True), (5001, " ", "x", True)], "doc_id long, text string, importance string, kept boolean")
    labels = spark.createDataFrame([(i, int(ok), None) for i, ok in good.items() if i % 3 == 0] + [(None, 1, 1), (9999, None, 1)], "doc_id long, quality int, text int")
    kept = {r.doc_id: r.kept for r in resample(docs, labels).collect()}
    assert not kept.pop(5000) and not kept.pop(5001)
    assert np.mean([kept[i] == ok for i, ok in good.items() if i % 3]) > 0.99
    assert resample(docs, labels, k=100).filter("kept").count() == 100
    assert resample(docs, labels.limit(0)).filter("kept").count() == 1200
    assert resample(docs.limit(0), labels).count() == 0


def test_highest_finds_the_exact_row(spark):
    scores = spark.range(5000).selectExpr("cast(id % 50 as double) as score", "id")
    assert highest(scores, 150, bins=8, few=20) == (48.0, 2498)
