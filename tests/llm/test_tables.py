"""Mixing, sharding, vectors, article text and archives: brute force, exact round trips and odd rows."""

from __future__ import annotations

import gzip
import hashlib
import time
from base64 import b32encode
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crease.llm import mixing, queries, warc
from crease.llm.html_text import article_text, main_text
from crease.llm.near_vectors import near_vector_groups
from crease.llm.nearest import nearest
from crease.llm.sharding import assign_shards

DOCS = "doc_id long, text string, source string, block long, n_chars int"


def test_targets_follow_weights_up_to_the_limit():
    targets = mixing.share_out(np.array([100.0, 1000.0, 0.0, 10.0]), np.array([5.0, 2.0, 1.0, 1.0]), 900, 2)
    assert targets.tolist() == [200, 680, 0, 20]


def test_permutation_visits_every_block():
    for size in (1, 2, 3, 100, 1025):
        turned = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 7))
        assert sorted(turned.tolist()) == list(range(size))


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 97), [None, "", "a", "b"][min(i % 9, 3)], 1, 0) for i in range(1500)] + [(9000, None, "a", 1, 0), (9001, "z", "only", 1, 0)]
    sized = mixing.sized_documents(spark.createDataFrame(rows, DOCS))
    mix, plan = mixing.mix_sources(sized, (5, 2, 1), shard_slots=100)
    rows = mix.toPandas()
    assert list(plan["source"][:4]) == ["", "a", "b", "only"]
    taken = rows.groupby("source_no")["words"].sum().reindex(range(len(plan)), fill_value=0)
    assert (abs(taken - plan["target"]) <= np.maximum(0.02 * plan["target"], 64)).all()
    assert not rows[["shard", "slot", "block", "source_no", "id", "start"]].duplicated().any()
    sizes = {r.id: r.size for r in sized.collect()}
    assert all(words <= 2 * sizes[i] for i, words in rows.groupby("id")["words"].sum().items())
    order = ["shard", "slot", "id", "start"]
    again = mixing.mix_sources(sized, (5, 2, 1), shard_slots=100)[0].toPandas()
    assert rows.sort_values(order, ignore_index=True).equals(again.sort_values(order, ignore_index=True))


def test_mix_drawn_for_groups_of_shards(spark, monkeypatch):
    rows = [(i, "word " * (20 + i % 50), "ab"[i % 3 == 0]) for i in range(300)]
    sized = mixing.sized_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    slots = lambda: mixing.mix_sources(sized, (5, 2), block_words=16, shard_slots=50)[0].select("shard", "slot", "source_no", "pass", "block").distinct().toPandas()
    alone = slots()
    monkeypatch.setattr(mixing, "GROUPS", 3)
    grouped = slots()
    assert alone["shard"].nunique() == grouped["shard"].nunique() > 6
    for mix in (alone, grouped):
        assert not mix.duplicated(["shard", "slot"]).any() and not mix.duplicated(["source_no", "pass", "block"]).any()
        assert (mix.groupby("shard").size().iloc[:-1] == 50).all() and mix["slot"].max() == 49
    taken = lambda mix: sorted(zip(mix["source_no"], mix["pass"], mix["block"]))
    assert taken(alone) == taken(grouped)


def test_mixed_documents_keep_columns_and_words(spark):
    docs = spark.createDataFrame([(i, "  ".join(f"{i}.{k}" for k in range(i)), "s", i, 0) for i in range(60)] + [(None, "x", "s", 1, 0)], DOCS)
    mixed = mixing.mixed_documents(docs, {"s": 1.0}, share=1.5, block_words=16)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert abs(sum(len(r.text.split()) for r in rows) - 1.5 * 1770) <= 16
    for r in rows:
        numbers = [int(w.split(".")[1]) for w in r.text.split()]
        assert numbers == list(range(numbers[0], numbers[-1] + 1)) and r.block == r.doc_id and r.n_chars == len(r.text)
    assert mixing.mixed_documents(docs.limit(0), (1,)).count() == 0


def test_repeated_rows_are_mixed_each_on_its_own(spark):
    docs = spark.createDataFrame([(i // 2, " ".join(f"{i // 2}.{k}" for k in range(50)), "s", 1, 0) for i in range(80)], DOCS)
    words = Counter(w for r in mixing.mixed_documents(docs, (1,), share=2.0, block_words=16).collect() for w in r.text.split())
    assert len(words) == 2000 and set(words.values()) == {4}


def test_report_of_a_mix_with_repeated_rows(spark, tmp_path):
    docs = spark.createDataFrame([(i // 2, "w " * 50, "ab"[i % 4 // 2], 1, 0) for i in range(80)], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.mix_sources(spark, str(tmp_path)).collect()
    assert len(rows) == 80 and all(r.taken <= 2 * r["size"] for r in rows) and abs(sum(r.taken for r in rows) - 6000) <= 128


def test_repeated_rows_are_near_copies(spark):
    text = [" ".join(f"{i}.{k}" for k in range(20)) for i in range(4)]
    rows = [(1, text[0]), (1, text[0]), (2, text[1]), (3, text[0]), (3, text[0]), (4, text[2]), (4, text[3]), (None, text[1]), (None, text[1])]
    docs = spark.createDataFrame([(i, t, "s", 1, 0) for i, t in rows], DOCS)
    kept = Counter((r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect())
    assert kept == {(1, text[0]): 1, (2, text[1]): 1, (4, text[2]): 1, (4, text[3]): 1, (None, text[1]): 2}


def test_shards_are_gapless_and_move_few_rows(spark):
    df = spark.range(20000).withColumn("slot", F.lit("old")).unionByName(spark.createDataFrame([(None, "x"), (None, "x"), (5, "x")], "id long, slot string"))
    rows = assign_shards(df, ["id"], [1, 1, 2, 0]).toPandas()
    more = assign_shards(df, ["id"], [1, 1, 2, 0, 1]).toPandas().drop_duplicates("id").set_index("id")["shard"]
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert np.allclose(rows["shard"].value_counts(normalize=True).reindex(range(4), fill_value=0), [0.25, 0.25, 0.5, 0], atol=0.02)
    before = rows.drop_duplicates("id").set_index("id")["shard"]
    moved = before != more.reindex(before.index)
    assert set(more.reindex(before.index)[moved]) == {4} and abs(moved.mean() - 0.2) < 0.02
    assert assign_shards(df.limit(0), ["id"], [1]).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 16))
    x[300:400] = x[:100] + 0.03 * rng.normal(size=(100, 16))
    x[400:480] = x[5] * np.linspace(1, 2, 80)[:, None]
    x[480:500] = x[6]
    odd = [None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist(), i % 3 if i < 300 else (i - 300) % 3 if i < 400 else 1, "q") for i, v in enumerate(x)] + [(1000 + 20 * i, v, 1, "q") for i, v in enumerate(odd)]
    return x, spark.createDataFrame(rows + [(1500, x[0].tolist(), None, "q")], "vec_id long, embedding array<double>, label int, vector string")


def test_nearest_equals_brute_force(vectors):
    x, df = vectors
    x = np.vstack([x, x[0]])
    ids = np.array([*range(600), 1500])
    got = {(r.query_id, r.rank): r.vec_id for r in nearest(df, "vec_id % 20 = 0 AND vec_id < 1000", k=7).collect()}
    for q in range(0, 600, 20):
        scores = (x[q] * x).sum(axis=1)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:7]
        assert [got[q, r + 1] for r in range(7)] == ids[best].tolist()
    assert nearest(df.limit(0), "vec_id % 20 = 0", k=7).count() == 0


def test_near_vectors_against_brute_force(vectors):
    x, df = vectors
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r.label for r in df.filter("vec_id < 600").orderBy("vec_id").collect()])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    got = {r.vec_id: r for r in near_vector_groups(df, least=0.98).collect()}
    assert len(got) == 608 and all(got[i].n_links == 0 and got[i].kept for i in got if i >= 1000)
    links = np.array([got[i].n_links for i in range(600)])
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.99 * linked.sum()
    assert all(linked[i].any() == (got[i].n_links > 0) for i in range(600))
    assert near_vector_groups(df.limit(0), least=0.98).count() == 0


def test_near_vectors_of_a_large_dense_group(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(5000, 64))
    x[:4000] = x[0] + 0.12 * rng.normal(size=(4000, 64))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    links = np.array([r.n_links for r in near_vector_groups(df, least=0.98).orderBy("vec_id").collect()])
    assert linked.sum() > 4_000_000 and (links <= linked).all() and links.sum() >= 0.99 * linked.sum()


def test_near_vectors_of_split_lists(spark, monkeypatch):
    from crease.llm import near_vectors

    rng = np.random.default_rng(9)
    centres = rng.normal(size=(400, 24))
    points = np.repeat(centres, 5, axis=0) + rng.normal(size=(2000, 24)) * 0.12
    df = spark.createDataFrame([(i, p.tolist(), f"l{i % 5 // 4}") for i, p in enumerate(points)], "vec_id long, embedding array<double>, label string")
    found = lambda: {r.vec_id: (r.n_links, r.component_id) for r in near_vector_groups(df, least=0.98).collect()}
    whole = found()
    furthers, places = [], near_vectors._places

    def watched(*a):
        out = places(*a)
        furthers.append(out.selectExpr("inline(places)").filter("further >= 0").count())
        return out

    monkeypatch.setattr(near_vectors, "BLOCK", 20)
    monkeypatch.setattr(near_vectors, "_places", watched)
    assert found() == whole and furthers[0] > 0 and sum(n for n, _ in whole.values()) > 2000


def test_near_vectors_of_rare_lengths(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).tolist(), 1) for i in range(1500)]
    for length in range(9, 39):
        x = rng.normal(size=length)
        rows += [(len(rows) + k, (x * (1 + 0.01 * k * (np.arange(length) == 0))).tolist(), 1) for k in range(2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert [r.n_links for r in near_vector_groups(df, least=0.98).filter("vec_id >= 1500").collect()] == [1] * 60


# A page made up for the test, with what surrounds articles on real ones.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><div class="top-menu"><a href=/>Home</a></div>
<div id="cookie-notice"><p>We use cookies, as everyone does, and here is a long notice about them.</p></div>
<div class="content"><h1>Tea &amp; coffee</h1><p>The first paragraph is long enough, has commas, and ends here.<p>Second  paragraph,
with <b>bold</b>, a <a href="x>y">link</a> and caf&eacute;&#33;</p><form>Search</form><ul><li>one<li>two</ul></div>
<div class="sidebar"><p>Read also this, and that, and other things that nobody wants to read.</p></div>
<div class="comments"><p>First! A reader comment, of some length, with commas, and more commas, and words.</p></div><footer>(c)</footer>"""


def test_article_text(spark):
    want = "Tea & coffee\nThe first paragraph is long enough, has commas, and ends here.\nSecond paragraph, with bold, a link and café!\none\ntwo"
    assert main_text(PAGE) == want
    assert main_text("plain words only") == "plain words only" and main_text("<p>a<script>x</p>") == "a"
    rows = spark.createDataFrame([(PAGE,), (None,), ("",), ("<div>" * 3000 + "deep",)], "html string").select(article_text("html").alias("t")).collect()
    assert [r.t for r in rows] == [want, "", "", "deep"]


def paragraphs(first, last):
    return "".join(f"<p>Paragraph {i} is long enough, has commas, and goes on for a while, as text does.</p>" for i in range(first, last))


def numbers(page):
    return [int(line.split()[1]) for line in main_text(page).splitlines()]


# The pages of the next two tests are made up.
def test_article_inside_telling_wrappers():
    text, aside = paragraphs(0, 5), f'<div class="comments">{paragraphs(5, 7)}</div>'
    for page in (f'<div class="container has-sidebar"><article>{text}</article>{aside}</div>', f'<form id="aspnetForm"><div>{text}</div>{aside}</form>',
                 f'<form><div class="with-header"><div>{text}</div></div></form>', f'<div class="cookie-consent"><main>{text}</main></div>'):
        assert numbers(page) == [0, 1, 2, 3, 4]
    replies = "".join(f'<article class="comment">{text}</article>' for _ in range(4))
    assert numbers(f'<main><article>{paragraphs(8, 9)}</article><div id="comments">{replies}</div></main>') == [8]
    assert numbers(f'<div>{paragraphs(8, 10)}</div><div class="sidebar">{text}</div>') == [8, 9]


def test_parts_beside_the_best_container():
    text = paragraphs(0, 10)
    assert main_text(f"<main><h1>Title</h1><article>{text}</article></main>").startswith("Title\nParagraph 0")
    assert numbers(f"<main><article>{text}</article><article>{paragraphs(10, 11)}</article></main>") == list(range(11))
    assert numbers(f"<div><div>{text}</div><div>{paragraphs(10, 11)}</div></div>") == list(range(11))
    assert numbers(f"<div><div><div>{text}</div></div><section>{paragraphs(10, 11)}</section></div>") == list(range(11))
    assert numbers(f'<main><article>{text}</article><div><a href="/">Paragraph 11 is a link to another page, with words</a></div></main>') == list(range(10))


def test_only_surroundings_are_left_out():
    text = paragraphs(0, 6)
    for name in ("post-comments", "entry-comments", "article-ads", "main-sidebar"):
        assert numbers(f'<div class="page"><div class="post">{text}</div><div class="{name}">{paragraphs(6, 8)}</div></div>') == list(range(6))
        assert numbers(f'<article>{text}<div class="{name}">{paragraphs(6, 8)}</div></article>') == list(range(6))
    parts = ['<div class="entry-header">By A. Writer</div>', f"<div>{text}</div>", '<p>See <a href="/r">the full report</a>.</p>', "<div>The end.</div>",
             '<div><a href="/">Home</a> | <a href="/b">Back</a></div>']
    lines = main_text("<div>" + "".join(parts) + "</div>").splitlines()
    assert lines[0] == "By A. Writer" and lines[-2:] == ["See the full report.", "The end."] and len(lines) == 9


def test_quotes_open_only_after_an_equals_sign():
    assert main_text("<p title=it's>One, two.</p><p title=it's>Three.</p><p title='a>b' class=\"c>d\">Four.</p>") == "One, two.\nThree.\nFour."


def test_deep_pages_take_linear_time():
    begun = time.process_time()
    assert main_text("<div><p>" * 8000 + "deep").endswith("deep") and main_text("<ul><li><div>" * 8000 + "deep</b></p>" * 8000).startswith("deep")
    assert time.process_time() - begun < 2


def test_archive_round_trip(spark):
    pages = [(i, f"http://h/{i}", ["same", f"own {i}\r\n\r\n", None, "é" * i][i % 4], "x") for i in range(200)] + [(None, None, "same", "x"), (300, "a b\nc", "same", "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, digest string")
    seen = []
    for parts in (1, 5):
        folder = warc.new_archive_folder(spark)
        manifest = warc.write_archive(df.repartition(parts), folder, file_bytes=2000)
        rows = {r.page_id: r for r in warc.read_archive(manifest, folder).collect()}
        files = {}
        for r in manifest.collect():
            path = folder.removeprefix("file:") + "/" + r.file
            with open(path, "rb") as file:
                files[r.file] = file.read()
            assert len(files[r.file]) == r.bytes and gzip.decompress(files[r.file]).count(b"WARC/1.1\r\n") == r.records
        seen.append(files)
    assert len(seen[0]) > 1 and seen[0] == seen[1]
    first = {}
    for page, _, html, _ in sorted(pages, key=lambda p: (p[0] is None, p[0] or 0)):
        payload = (html or "").encode()
        response = page is None or first.setdefault(payload, page) == page
        row = rows[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to, row.payload) == (("response", None, payload) if response else ("revisit", first[payload], None))
    folder = warc.new_archive_folder(spark)
    assert warc.read_archive(warc.write_archive(df.limit(0), folder), folder).count() == 0
