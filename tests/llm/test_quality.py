"""Counts equal plain counting, and the rules tell made-up junk from text without any labels."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np

from arenalake.llm.quality import RuleWeights, judge_quality, keep_fine_documents


def _counts(text: str | None) -> tuple:
    words = [w.decode() for w in (text or "").encode().split()]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def _prose(rng: random.Random, n: int) -> str:
    words = (rng.choice(["the", "of", "a", "in", "it", "reading", "éclair", "morning", "window", "garden"]) for _ in range(n))
    return "".join(w + rng.choice([" ", " ", " ", ", ", ".\n"]) for w in words)


def test_counts_and_verdicts(spark):
    rng = random.Random(4)
    good = [_prose(rng, rng.randint(60, 300)) for _ in range(300)]
    junk = [" ".join(w + "$$#" for w in _prose(rng, 90).split()) for _ in range(12)]
    junk += [" ".join(w + "!!" for w in _prose(rng, 90).upper().split()) for _ in range(12)]
    odd = [None, "", "\n \n", "too short", "again " * 50, "a b c d e f g h\n" * 3 + _prose(rng, 40), "  \x1f x"]
    texts = good + junk + odd
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    rows = {r.doc_id: r for r in judge_quality(documents).collect()}
    for i, text in enumerate(texts):
        r, expected = rows[i], _counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
    assert all(rows[i].kept for i in range(300))
    assert not any(rows[i].kept for i in range(300, 300 + len(junk) + 5))
    assert {r.doc_id for r in keep_fine_documents(documents).collect()} == {i for i, r in rows.items() if r.kept}


def test_nothing_to_judge(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id int, text string")).count() == 0
    assert RuleWeights().poor_share == 0.1


def test_rule_that_fires_on_one_in_a_hundred_fine_documents():
    cast = np.array(list(itertools.product((0, 1), repeat=7)))
    on_fine, on_poor = np.array([0.01] + [0.0001] * 6), np.array([0.3] * 7)
    fine, poor = (share * np.prod(np.where(cast == 1, rate, 1 - rate), axis=1) for share, rate in ((0.98, on_fine), (0.02, on_poor)))
    weights = RuleWeights().fit(cast, 1_000_000 * (fine + poor))
    rejected = weights.fine_probability(cast) < 0.5
    assert fine[rejected].sum() < 0.001
    assert poor[rejected].sum() > 0.5 * poor.sum()
    np.testing.assert_allclose(weights.alarms[0][0], 0.01, rtol=0.1)


def test_lists_of_marked_words_are_poor(spark):
    rng = random.Random(5)
    texts = [_prose(rng, 100) for _ in range(200)]
    texts += [" | ".join(rng.choices(["reading", "morning", "window", "garden", "evening"], k=60)) for _ in range(10)]
    rows = judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id for r in rows if not r.kept} == set(range(200, 210))
    assert all(r.n_marks == (59 if r.doc_id >= 200 else 0) for r in rows)
