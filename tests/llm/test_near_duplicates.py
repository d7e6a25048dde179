"""Classes and link counts equal a comparison of all pairs."""

from __future__ import annotations

import random
import re

from arenalake.llm import near_duplicates
from arenalake.llm.near_duplicates import dropped_matches, group_near_duplicates, keep_one_of_each


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def _brute_force(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = [_shingles(t) for t in texts]
    root, links = list(range(len(texts))), [0] * len(texts)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]) - 1e-9:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return list(zip(root, links, strict=True))


def _texts(rng: random.Random) -> list[str | None]:
    def words(n: int) -> list[str]:
        return ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 4))) for _ in range(n)]

    texts: list[str | None] = [None, "", " \n ", "one", "One!", "two words", "a b c d", "a b c d e"]
    shared = words(60)
    for _ in range(12):
        base = words(rng.randint(40, 300))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = "zz"
            texts.append(" ".join(copy))
        texts.append(" ".join(shared + words(rng.randint(5, 60))))
    return texts + texts[8:20]


def test_classes_match_all_pairs(spark, monkeypatch):
    texts = _texts(random.Random(2))
    expected = _brute_force(texts)
    source = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    for block in (near_duplicates.BLOCK_SHINGLES, 400):
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
        rows = {r.doc_id: (r.class_id, r.n_links) for r in group_near_duplicates(source).collect()}
        assert [rows[i] for i in range(len(texts))] == expected
    kept = sorted(r.doc_id for r in keep_one_of_each(source).collect())
    assert kept == [i for i, (root, _) in enumerate(expected) if root == i]


def test_odd_rows(spark):
    rows = [(None, "a text without an id"), (1, None), (2, "a text"), (2, "a text")]
    found = group_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(str, found)) == sorted(
        map(str, [type(found[0])(doc_id=i, class_id=i, n_links=n) for i, n in ((None, 0), (1, 0), (2, 0))])
    )
    assert group_near_duplicates(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_rows_that_share_an_id_are_told_apart_by_their_texts(spark):
    texts = [" ".join(f"{kind}{i}" for i in range(40)) for kind in ("a", "b", "c", "d")]
    near = texts[1] + " end"
    rows = [(5, texts[0]), (5, texts[1]), (5, texts[1]), (5, texts[2]), (6, near), (7, texts[3]), (7, texts[3] + " end"), (8, texts[0])]
    source = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, class_id string").repartition(3)
    found = group_near_duplicates(source).collect()
    assert sorted((r.doc_id, r.n_links) for r in found) == [(5, 0), (5, 1), (5, 1), (6, 1), (7, 1), (7, 1), (8, 1)]
    assert {r.class_id for r in found if r.doc_id == 7} == {7}
    kept = keep_one_of_each(source)
    assert kept.columns == source.columns
    # Every text is still there, itself or as a near copy.
    assert {r.text.split()[0] for r in kept.collect()} == {"a0", "b0", "c0", "d0"}


def test_pairs_are_dropped_only_when_hopeless():
    limits = dropped_matches(0.8, 1e-6)
    assert limits == sorted(limits) and 0 < limits[0] < 0.5 * near_duplicates.STEP_VALUES
    assert limits[-1] < 0.8 * near_duplicates.STEPS * near_duplicates.STEP_VALUES
