"""Contamination equals a search for every window in every document."""

from __future__ import annotations

import random
import re

from arenalake.llm.decontamination import drop_contaminated, find_contamination


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(text: str | None, items: list[tuple]) -> tuple:
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        item_words = _words(item)
        size = min(13, len(item_words))
        for i in range(len(item_words) - size + 1 if size else 0):
            window = item_words[i : i + size]
            for j in range(len(words) - size + 1):
                if words[j : j + size] == window:
                    hit.update(range(j, j + size))
                    found.add(str(name))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_contamination_matches_brute_force(spark):
    rng = random.Random(7)

    def text(n: int) -> str:
        return " ".join(rng.choices(["The", "of", "é", "a1", "x", "Zed", "word", "tail"], k=n))

    items = [(i, text(rng.choice([13, 14, 20, 40]))) for i in range(12)]
    items += [(20, "short item"), (21, "SHORT, item"), (22, "lonely"), (23, None), (24, "..."), (0, items[0][1])]
    texts = [None, "", "!?", "lonely", "a short item.", "short-item lonely", text(300)]
    for _ in range(30):
        part = _words(rng.choice(items[:12])[1])
        part = part[rng.randint(0, 3) : len(part) - rng.randint(0, 3)]
        texts.append(f"{text(rng.randint(0, 500))} {' '.join(part).upper()} {text(rng.randint(0, 30))}")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = {r.doc_id: tuple(r)[1:] for r in find_contamination(documents, benchmark).collect()}
    expected = [_brute_force(t, items) for t in texts]
    assert [rows[i] for i in range(len(texts))] == expected
    kept = sorted(r.doc_id for r in drop_contaminated(documents.withColumnRenamed("doc_id", "doc_id"), benchmark).collect())
    assert kept == [i for i, e in enumerate(expected) if not e[3]]


def test_empty_benchmark_and_empty_documents(spark):
    documents = spark.createDataFrame([(1, "some words"), (1, "some words")], "doc_id int, text string")
    nothing = spark.createDataFrame([], "item_id int, text string")
    assert [tuple(r) for r in find_contamination(documents, nothing).collect()] == [(1, 2, 0, [], False)] * 2
    assert find_contamination(documents.limit(0), nothing).count() == 0
