"""The model equals a direct computation on small texts and predicts held-out text better than word counts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from arenalake.llm import language_model
from arenalake.llm.textbytes import SPACE, SubstringHash, chunks


def _tokens(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().lower().split()] + ["</s>"]


def _runs(text: str | None, order: int) -> list[tuple[str, ...]]:
    tokens = ["<s>"] * (order - 1) + _tokens(text)
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def _direct(training: list[str | None], asked: list[str | None], order: int) -> list[tuple[float, float]]:
    """Base and model scores by plain counting."""
    words = Counter(w for t in training for w in _tokens(t))
    counts = {order: Counter(run for t in training for run in _runs(t, order))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter()
        for run, c in counts[n + 1].items():
            counts[n][run[1:]] += c if run[1] == "<s>" else 1

    def discounts(counts) -> list[float]:
        n = Counter(counts)
        if not all(n[i] for i in (1, 2, 3, 4)):
            return [0, 0.5, 1.0, 1.5]
        y = n[1] / (n[1] + 2 * n[2])
        return [0] + [min(max(i - (i + 1) * y * n[i + 1] / n[i], 0), i) for i in (1, 2, 3)]

    d = {n: discounts(c.values()) for n, c in counts.items()}
    context, freed = Counter(), defaultdict(float)
    for n, runs in counts.items():
        for run, c in runs.items():
            context[n, run[:-1]] += c
            freed[n, run[:-1]] += d[n][min(c, 3)]

    def chance(run: tuple[str, ...]) -> float:
        n = len(run)
        if not n:
            return 1 / (len(words) + 1)
        shorter, total = chance(run[1:]), context[n, run[:-1]]
        c = counts[n][run]
        return (c - d[n][min(c, 3)] + freed[n, run[:-1]] * shorter) / total if total else shorter

    every = sum(words.values()) + len(words) + 1
    return [
        (sum(math.log10((words[w] + 1) / every) for w in _tokens(t)), sum(math.log10(chance(r)) for r in _runs(t, order)))
        for t in asked
    ]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_direct_computation(spark, order):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("a b C d é f g h ij kl".split(), range(1, 11), k=rng.randint(0, 40))) for _ in range(60)]
    texts += [None, "", "A\tb\n a"]
    schema = "doc_id int, text string"
    model = language_model.train(spark.createDataFrame(list(enumerate(texts)), schema).repartition(3), order=order)
    asked = [*texts[:10], None, "", "new words a b", "a " * 500]
    rows = {r.doc_id: r for r in language_model.score(spark.createDataFrame(list(enumerate(asked)), schema), model).collect()}
    for i, expected in enumerate(_direct(texts, asked, order)):
        np.testing.assert_allclose((rows[i].base_score, rows[i].score), expected, rtol=1e-9)
        assert rows[i].n_tokens == len(_tokens(asked[i]))


def test_two_words_back_count(spark):
    texts = ["a x b", "c x d"] * 50
    schema = "doc_id int, text string"
    model = language_model.train(spark.createDataFrame(list(enumerate(texts)), schema))
    asked = spark.createDataFrame([(0, "a x b"), (1, "a x d")], schema)
    scores = {r.doc_id: r.score for r in language_model.score(asked, model).collect()}
    assert scores[0] > scores[1] + 1


def test_held_out_text_is_predicted_better_than_by_single_words(spark):
    rng = random.Random(4)
    following = {i: rng.sample(range(50), 4) for i in range(50)}

    def text() -> str:
        word, out = rng.randrange(50), []
        for _ in range(60):
            word = rng.choice(following[word])
            out.append(f"w{word}")
        return " ".join(out)

    texts = spark.createDataFrame([(i, text()) for i in range(220)], "doc_id int, text string")
    model = language_model.train(texts.where("doc_id < 200"))
    total = language_model.score(texts.where("doc_id >= 200"), model).groupBy().sum("score", "base_score").first()
    assert total[0] > 0.6 * total[1]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id int, text string")
    model = language_model.train(empty)
    assert language_model.score(empty, model).count() == 0
    assert language_model.score(spark.createDataFrame([(1, "a")], empty.schema), model).first().score == 0


def test_words_with_partly_equal_hashes_keep_their_own_counts(spark):
    names = [f"w{i}" for i in range(300_000)]
    (chunk,) = chunks(pa.array([" ".join(names)]))
    hashes = SubstringHash(chunk.data, fold_case=True).of(*chunk.words(~SPACE)) >> np.uint64(32)
    order = np.argsort(hashes)
    at = np.flatnonzero(np.diff(hashes[order]) == 0)[0]
    one, other = (names[i] for i in order[at : at + 2])
    schema = "doc_id int, text string"
    texts = [f"{one} left"] * 20 + [f"{other} right"] * 20
    model = language_model.train(spark.createDataFrame(list(enumerate(texts)), schema), order=2)
    asked = [f"{one} left", f"{one} right"]
    rows = {r.doc_id: r.score for r in language_model.score(spark.createDataFrame(list(enumerate(asked)), schema), model).collect()}
    for i, (_, expected) in enumerate(_direct(texts, asked, 2)):
        np.testing.assert_allclose(rows[i], expected, rtol=1e-9)
