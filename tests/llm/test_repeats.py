"""Repeated byte strings are cut exactly, and the merge keeps order and shared lengths."""

from __future__ import annotations

import hashlib
import random

import pytest

from arenalake.llm.repeats import LoserTree, cut_repeats


def _brute_force(texts: list[bytes], length: int) -> list[tuple[int, int, str]]:
    seen: dict[bytes, int] = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i : i + length]] = seen.get(text[i : i + length], 0) + 1
    results = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        results.append((sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return results


@pytest.mark.parametrize("common", [4096, 12, 2])
def test_repeats_match_brute_force(spark, common):
    rng = random.Random(5)

    def word(n: int) -> str:
        return "".join(rng.choice("abcdé ") for _ in range(n))

    passages = [word(n) for n in (199, 200, 201, 230, 320, 600)]
    texts = [None, "", "x" * 199, "y" * 200, "z" * 201, "ab" * 400, word(3000)]
    for _ in range(40):
        parts = [word(rng.randint(0, 150))]
        for _ in range(rng.randint(1, 4)):
            p = rng.choice(passages)
            a = rng.randint(0, 60)
            parts += [p[a : len(p) - rng.randint(0, 60)], word(rng.randint(0, 120))]
        texts.append("".join(parts))
    texts += [texts[10], texts[10][:-7]]
    source = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    rows = {r.doc_id: r for r in cut_repeats(source, common=common).collect()}
    expected = _brute_force([(t or "").encode() for t in texts], 200)
    assert [(rows[i].n_removed, rows[i].n_spans, rows[i].kept_sha256) for i in range(len(texts))] == expected


@pytest.mark.parametrize("shard_bytes", [1 << 40, 1 << 14])
def test_many_passages_in_one_or_many_shards(spark, shard_bytes):
    rng = random.Random(8)

    def word(n: int) -> str:
        return "".join(rng.choice("abcdefgh") for _ in range(n))

    passages = [word(rng.randint(190, 260)) for _ in range(700)]
    # Most passages occur twice, and those of just over 200 bytes have one-byte neighbourhoods that differ.
    texts = [word(rng.randint(0, 90)) + p + word(rng.randint(0, 90)) for p in passages + passages[:600]]
    source = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(6)
    rows = {r.doc_id: r for r in cut_repeats(source, shard_bytes=shard_bytes).collect()}
    expected = _brute_force([t.encode() for t in texts], 200)
    assert [(rows[i].n_removed, rows[i].n_spans, rows[i].kept_sha256) for i in range(len(texts))] == expected


def test_no_rows_give_no_rows(spark):
    assert cut_repeats(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_loser_tree_merges_front_coded_runs():
    rng = random.Random(1)
    strings = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 9))) for _ in range(300)]

    def common(a: bytes, b: bytes) -> int:
        return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))

    def coded(run):
        last = b""
        for s in sorted(run):
            yield common(last, s), s[common(last, s) :], None
            last = s

    for runs in (1, 2, 3, 7):
        merged = list(LoserTree([coded(strings[i::runs]) for i in range(runs)]))
        assert [m[1] for m in merged] == sorted(strings)
        assert all(m[0] == common(a[1], m[1]) for a, m in zip(merged, merged[1:], strict=False))
