"""The corpus pipeline, stage by stage, on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

# Made-up insults, a site's notice and a benchmark item.
INSULTS = ("grumblefrog", "snotwaffle")
NOTICE = "Accept all biscuits"


def words(seed: int, count: int) -> str:
    rng, known = random.Random(seed), random.Random(0)
    vocabulary = ["".join(known.choices("abcdefghijklmnop", k=known.randint(2, 9))) for _ in range(3000)]
    return " ".join(rng.choices(vocabulary, k=count))


def test_each_stage_takes_effect(spark, tmp_path):
    item, texts = words(5000, 30), []
    for i in range(300):
        text = f"{words(i, 80)}\n{NOTICE}\n{words(i + 1000, 20)}"
        texts.append(text + (f" {INSULTS[i % 2]}" if i % 10 == 0 else "") + (f" {item}" if i in (33, 44) else ""))
    texts += [texts[7].replace("\n", "\nnew "), texts[8], None, ""]
    rows = [(i, t, "aa", f"site{i % 12}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i % 10 == 0)) for i in range(0, 300, 2)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept, stages = {}, dict(corpus_pipeline.STAGES)
    for name in list(stages)[:-1]:
        docs = corpus_pipeline.stored(stages[name](spark, docs, str(tmp_path)), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r["doc_id"] for r in docs.collect()}
    clean = {i for i in range(304) if i >= 300 or i % 10}
    assert kept["toxicity"] == clean and kept["line_dedup"] == clean
    assert kept["near_duplicates"] == clean - {300, 301}
    assert kept["decontamination"] == clean - {300, 301, 33, 44}
    assert docs.where(F.col("text").contains(NOTICE)).count() == 0
    assert docs.where(F.col("n_chars") != F.length("text")).count() == 0
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == kept["decontamination"]
