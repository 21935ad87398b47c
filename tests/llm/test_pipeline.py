"""What each stage of the corpus pipeline keeps, on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from linework.llm import minhash


def invented(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(n))


def test_stages_keep_clean_documents_and_odd_rows(spark, tmp_path):
    """Toxic texts hold an invented word; the card number is a published test number."""
    rng = random.Random(21)
    item = invented(rng, 20)
    rows = [(i, invented(rng, 60) + (" zorkul" if i % 5 == 0 else ""), "en", "web") for i in range(400)]
    clean = [r for r in rows if r[0] % 5]
    rows += [(1000, clean[0][1], "en", "web"), (1001, clean[1][1] + " more", None, None), (1002, f"{invented(rng, 30)} {item} {invented(rng, 30)}", "en", "web")]
    rows += [(1003, "pay 4111 1111 1111 1111 now", "en", "web"), (1004, None, "en", None), (1005, "", "en", "web"), (7, invented(rng, 50), "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    spark.createDataFrame([(i, int(i % 5 == 0), 1) for i in range(400)], "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    stages, kept = dict(corpus_pipeline.STAGES), {r[0] for r in clean}
    odd = {1003, 1004, 1005}

    def run(name, table):
        result = stages[name](spark, table, str(tmp_path))
        assert result.columns == docs.columns
        return spark.createDataFrame(result.collect(), docs.schema)

    left = run("toxicity", docs)
    assert {r.doc_id for r in left.collect()} == kept | {1000, 1001, 1002} | odd
    left = run("near duplicates", left)
    assert sorted(r.doc_id for r in left.collect()) == sorted([*kept, 7, 1002, *odd])
    left = run("benchmark decontamination", left)
    assert {r.doc_id for r in left.collect()} == kept | odd
    changed = {r.doc_id: r.text for r in run("personal data", left).collect()}
    assert changed[1003] != rows[-4][1] and len(changed[1003]) == len(rows[-4][1])
    assert all(changed[r[0]] == r[1] for r in clean if r[0] != 7) and changed[1004] is None
    pieces = stages["packing"](spark, left, str(tmp_path))
    assert pieces.select("doc_id").distinct().count() == len(kept | odd)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == pieces.count()


def test_different_texts_under_one_id_are_different_documents(spark):
    rng = random.Random(5)
    a, b = invented(rng, 40), invented(rng, 40)
    docs = spark.createDataFrame([(1, a), (1, b), (1, a), (2, b), (3, a + " x"), (None, a)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.text) for r in minhash.drop_near_duplicates(docs).collect()) == sorted([("1", a), ("1", b), ("None", a)])
