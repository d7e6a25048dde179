"""The pipeline's stages hold on a folder of small tables with nulls, repeated rows and extra columns."""

from __future__ import annotations

import random

import corpus_pipeline
from arenalake.sources.storage import new_folder


def test_stages_take_effect(spark):
    rng = random.Random(9)

    def text(n: int) -> str:
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))

    item = text(40)
    texts = [text(120) for _ in range(60)]
    texts += [texts[0], texts[1] + " end", item + " " + text(60), "short", None, " ".join(w + "###" for w in texts[3].split())]
    rows = [(i, t, "en", rng.choice(["a", "b", None]), i) for i, t in enumerate(texts)]
    folder = new_folder(spark, "pipeline-test")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "text", "lang", "source", "copies", "shard"]
    found = {r.doc_id for r in result.collect()}
    assert found <= set(range(60)) and len(found) > 20
    assert all(r.copies == r.doc_id and r.text == texts[r.doc_id] for r in result.collect())
