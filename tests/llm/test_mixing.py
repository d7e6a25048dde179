"""Targets are shared by weight, and what is taken comes as near to them as whole documents allow."""

from __future__ import annotations

import random

import pytest

from arenalake.llm import mixing


def _targets(sizes: dict, weights=(1, 2, 3), most: int = 3) -> dict:
    """Share by weight, stop full sources, and share again what they leave over."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: dict = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        total = sum(weight[s] for s in order if s not in full) or 1
        shares = {s: full.get(s, left * weight[s] / total) for s in order}
        over = {s: most * sizes[s] for s in order if s not in full and shares[s] > most * sizes[s]}
        if not over:
            return shares
        full |= over


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice(["a"] * 20 + ["b", "B", None, "é", "tiny", "zz", "zz"])) for i in range(3000)]
    rows += [(3000, None, "b"), (3001, "", "only empty"), (3002, "a b c\td", "z"), (3003, "x" * 9, "z")]
    documents = spark.createDataFrame(rows, "doc_id int, text string, source string").repartition(5)
    mixed = mixing.mix_sources(documents)
    found = {r.doc_id: r for r in mixed.collect()}
    assert found == {r.doc_id: r for r in mixing.mix_sources(documents.repartition(2)).collect()}
    sizes: dict = {}
    for i, text, source in rows:
        assert found[i].size == len((text or "").encode().split())
        sizes[source] = sizes.get(source, 0) + found[i].size
    targets = _targets(sizes)
    for source, size in sizes.items():
        own = [found[i] for i, _, s in rows if s == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(targets[source])
        assert abs(sum(r.taken for r in own) - targets[source]) <= max(r.size for r in own) / 2 + 1e-6
        assert all(r.taken == r.copies * r.size and 0 <= r.copies <= 3 for r in own)
    copies = {r.doc_id: r["count"] for r in mixing.mixed_documents(documents).groupBy("doc_id").count().collect()}
    assert copies == {i: r.copies for i, r in found.items() if r.copies}


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(i, "five words in this text", "s" if i % 2 else "t") for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, source string")
    mixed = mixing.mix_sources(documents, weights=(1, 3), preference=documents.doc_id % 5 / 2 + 0.2)
    taken = {r[0]: r[1] for r in mixed.where("source = 's'").groupBy(mixed.doc_id % 5).avg("copies").collect()}
    assert taken[4] > taken[2] > taken[0]


def test_copies_average_what_documents_can_expect(spark):
    rows = [(i, " ".join(["w"] * (4, 10, 40)[i % 3]), "st"[i % 7 > 4]) for i in range(9000)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, source string")
    expected, seen, seeds = {}, {}, (1, 2, 3)
    for seed in seeds:
        for r in mixing.mix_sources(documents, seed=seed).groupBy("source", "size").agg({"copies": "avg", "expected": "avg"}).collect():
            expected[r.source, r["size"]] = r["avg(expected)"]
            seen[r.source, r["size"]] = seen.get((r.source, r["size"]), 0) + r["avg(copies)"] / len(seeds)
    assert expected["s", 40] > expected["s", 10] > expected["s", 4]
    assert seen == pytest.approx(expected, abs=0.03)


def test_repeated_ids_and_rows_meet_the_target(spark):
    rows = [(7, "one two three", "s")] * 900 + [(7, f"other text {i}", "s") for i in range(600)] + [(i, "a b c", "t") for i in range(1500)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, source string").repartition(4)
    mixed = mixing.mix_sources(documents, weights=(1, 2)).groupBy("source", "target").sum("taken").collect()
    assert all(abs(r["sum(taken)"] - r.target) < 0.05 * r.target for r in mixed)
    written = mixing.mixed_documents(documents, weights=(1, 2)).groupBy("source").count().collect()
    assert {r.source: 3 * r["count"] for r in written} == pytest.approx({r.source: r["sum(taken)"] for r in mixed}, rel=0.05)


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id int, text string, source string")).count() == 0
