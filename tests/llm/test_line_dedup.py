"""Shared lines go from all documents but one, and the perfect hash numbers every key."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from arenalake.llm import perfect_hash
from arenalake.llm.line_dedup import drop_shared_lines

_BLANK = " \t\n\v\f\r"


def _key(line: str) -> str:
    return "".join(c.lower() if c < "\x80" else c for c in line.strip(_BLANK))


def test_shared_lines_match_brute_force(spark):
    rng = random.Random(3)
    notice = ["é" * 39, "é" * 40, "All Rights Reserved by the owners of this very page", "x" * 50, " " + "y" * 45]
    texts = [None, "", "\n\n", "one\ntwo"]
    for _ in range(60):
        lines = [rng.choice([rng.choice(notice), f" \t{rng.choice(notice).upper()}\v ", f"own line {rng.random()}", ""]) for _ in range(6)]
        texts.append("\n".join(lines))
    holders: dict[str, set[int]] = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(_key(line), set()).add(i)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    rows = {r.doc_id: r for r in drop_shared_lines(documents).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < 40 or len(holders[_key(x)]) < 5 or max(holders[_key(x)]) == i]
        joined = "\n".join(kept)
        expected = (joined, len(lines), len(lines) - len(kept), hashlib.sha256(joined.encode()).hexdigest())
        assert tuple(rows[i])[1:] == expected
    assert drop_shared_lines(documents.limit(0)).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64))
    for some in (keys, keys[:1], keys[:0]):
        table = perfect_hash.build(some)
        assert sorted(perfect_hash.number(table, some)) == list(range(len(some)))
