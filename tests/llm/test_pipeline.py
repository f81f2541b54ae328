"""The corpus pipeline as a whole, on a small table of made-up texts."""

from __future__ import annotations

import random

import corpus_pipeline


def test_all_stages_in_a_row(spark, tmp_path):
    rng = random.Random(8)
    good = {i: i % 5 != 0 for i in range(400)}
    rows = [(i, " ".join(f"w{rng.randrange(300)}" + ("" if ok else "%%%") for _ in range(rng.randint(5, 60))), rng.choice("abc"), 7, "mine") for i, ok in good.items()]
    rows += [(1000 + i, rows[i][1], "a", 7, "mine") for i in range(100)] + [(2000, None, None, 7, "mine"), (2001, "", "b", 7, "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept int, importance string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(ok)) for i, ok in good.items() if i % 2], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    chosen = corpus_pipeline.select_quality(spark, docs, str(tmp_path)).collect()
    assert {(r.kept, r.importance) for r in chosen} == {(7, "mine")} and sum(good.get(r.doc_id % 1000, True) for r in chosen) > 0.97 * len(chosen)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    # Copies are gone, and most good documents are there.
    assert not any(i >= 1000 for i in kept if i - 1000 in kept) and len(kept & {i for i, ok in good.items() if ok}) > 290
    assert all(r.offset + r.length <= 1024 for r in packed)
