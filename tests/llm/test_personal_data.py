"""Plain personal data is found as by the patterns alone; disguises map back to the source.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from arenalake.llm.personal_data import disguised_spans, find_personal_data, normalised, plain_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _holds(kind: str, found: str) -> bool:
    digits = [int(d) for d in found if d.isascii() and d.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        checked = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and checked % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_plain_finds_match_the_patterns():
    rng = random.Random(6)
    pieces = ["@", ".", "-", " ", "+", "(", "a", "b.c", "1", "25", "255", "256", "4111 1111", "+1 ", "é", "\n", "x@y.zz", "0.0.0.0", "%"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 40)))
        expected = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _holds(k, m[0])]
        assert plain_spans(text) == expected, text


@pytest.mark.parametrize(
    ("text", "kind", "span"),
    [
        ("write to ann.lee (at) mail [dot] example [dot] com today", "email", "ann.lee (at) mail [dot] example [dot] com"),
        ("ann at example dot com", "email", "ann at example dot com"),
        ("ann arroba example punto org", "email", "ann arroba example punto org"),
        ("é ann＠example．com", "email", "ann＠example．com"),
        ("аnn@example.com", "email", "аnn@example.com"),  # begins with a Cyrillic letter
        ("ann​@​example.com", "email", "ann​@​example.com"),
        ("host 10 dot 0 dot 0 dot 17!", "ip", "10 dot 0 dot 0 dot 17"),
        ("one nine two dot one six eight dot one dot four", "ip", "one nine two dot one six eight dot one dot four"),
        ("call +1 212 five five five oh one two three now", "phone", "+1 212 five five five oh one two three"),
        ("plus eins zwei drei vier fünf sechs sieben acht neun", "phone", "plus eins zwei drei vier fünf sechs sieben acht neun"),
        ("４111 1111 1111 1111", "card", "４111 1111 1111 1111"),
        ("4lll 1111 1111 1111", "card", "4lll 1111 1111 1111"),
    ],
)
def test_disguised_finds_map_back(text, kind, span):
    found = disguised_spans(text, plain_spans(text))
    assert [(k, text[a:b]) for k, a, b in found] == [(kind, span)]


@pytest.mark.parametrize(
    "text",
    [
        "See us at example dot com.", "One. Two. Three. Four.", "un un un dans au point de", "Meet at noon, at the dot.",
        "Оса и мёд в июле", "10² and 4 of 5", "",
    ],
)
def test_ordinary_text_is_left_alone(text):
    assert disguised_spans(text, plain_spans(text)) == []


def test_long_texts_take_little_time():
    for text in ("a" * 300_000, "1" * 300_000, "+1 (" * 50_000, "a@" * 100_000, "one " * 50_000, " at " * 50_000, "a dot " * 50_000, "1." * 100_000):
        disguised_spans(text, plain_spans(text))
    assert normalised("a" * 10).changed == []


def test_documents(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a@b.cc or c (at) d.ee, 1.2.3.4", "x"), (3, "none", "x")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id int, text string, found string")).collect()
    spans = {(r.doc_id, s.kind, s.start, s.end, s.disguised) for r in found for s in r.found}
    assert len(found) == 4
    assert spans == {(3, "email", 0, 6, False), (3, "email", 10, 21, True), (3, "ip", 23, 30, False)}
