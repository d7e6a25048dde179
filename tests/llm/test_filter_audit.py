"""The audit equals applying the filters one by one in every order."""

from __future__ import annotations

import itertools
import random
import re

from arenalake.llm.filter_audit import audit_filters


def _brute_force(rows, labels):
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, t in labels if t == 1}
    parts: dict[str, list] = {}
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(other < doc_id and (t or "") == text for other, t, _ in rows),
        }
        parts.setdefault(lang or "", []).append((doc_id, {f for f, fails in failed.items() if fails}))
    results = set()
    for part, docs in parts.items():
        removed = {}
        for order in map("".join, itertools.permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                removed[order, step] = (len(left), gone)
        for (order, step), (kept, gone) in removed.items():
            f = order[step - 1]
            failing = sum(f in d[1] for d in docs)
            total = sum(len(g) for (o, s), (_, g) in removed.items() if o[s - 1] == f)
            lost = sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)
            unique = sum(d[1] == {f} for d in docs)
            results.add((part, order, step, kept, len(gone), failing - len(gone), unique, *lost, total))
    return results


def test_audit_matches_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "A" * 5, "é" * 9 + "A"]
    for _ in range(60):
        words = [rng.choice(["up", "DOWN", "left%", "a|b"]) if rng.random() < 0.1 else f"w{rng.randint(0, 900)}" for _ in range(rng.choice([20, 99, 100, 300]))]
        texts.append(rng.choice([" ", "\v", "\n "]).join(words))
    texts += rng.choices(texts, k=60)
    rng.shuffle(texts)
    rows = [(i, t, rng.choice(["en", "de", "", None])) for i, t in enumerate(texts)]
    rows += [rows[7], (7, rows[7][1], "de")]  # a repeated row, and its id and text in another language
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)] + [(2, 1, 0), (999, 1, 1)]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, good int").repartition(4)
    found = audit_filters(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert found.count() == 600 * 3
    assert {tuple(r) for r in found.collect()} == _brute_force(rows, labels)


def test_no_documents_give_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
