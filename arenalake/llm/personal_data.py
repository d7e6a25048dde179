"""Find e-mail addresses, IP addresses, card and phone numbers in texts, disguised ones too.

Plain forms are found in the text as it is. For disguised ones the text is
rewritten step by step: look-alike characters become the plain ones, "(at)" and
"dot" become signs, spelled digits become digits. Every character of the
rewritten text knows which part of the source it stands for, so what is found
there is reported as a span of the source.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Letters of other scripts that look like a Latin one.
LOOK_ALIKES = dict(
    zip(
        "АВЕЅІЈКМНОРСТУХаеѕіјорсухԁԛԝ" + "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧοανι",
        "ABESIJKMHOPCTYXaesijopcyxdqw" + "ABEZHIKMNOPTYXoavi",
        strict=True,
    )
)

#: Words for the digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    ("zero", "oh", "null", "zéro", "cero"),
    ("one", "eins", "un", "uno"),
    ("two", "zwei", "zwo", "deux", "dos"),
    ("three", "drei", "trois", "tres"),
    ("four", "vier", "quatre", "cuatro"),
    ("five", "fünf", "cinq", "cinco"),
    ("six", "sechs", "seis"),
    ("seven", "sieben", "sept", "siete"),
    ("eight", "acht", "huit", "ocho"),
    ("nine", "neun", "neuf", "nueve"),
)
#: Words for the signs; "at" is a common word and counts only in brackets or before a spoken "dot".
AT_SIGN_WORDS = ("arobase", "arroba")
AT_WORDS = ("at", "ät", *AT_SIGN_WORDS)
DOT_WORDS = ("dot", "punkt", "point", "punto")
PLUS_WORDS = ("plus", "más")
#: Words that come before "at" where it tells a place: "see us at example dot com".
PLACE_WORDS = "available down find found here her him is it look me meet online page site them there us visit was website".split()
# Spelled digits in a row from which they count as a number.
MIN_SPELLED = 4
_SLICE_ROWS = 256

_DIGITS = {word: str(digit) for digit, words in enumerate(DIGIT_WORDS) for word in words}


def _any(words: tuple[str, ...] | dict[str, str] | list[str]) -> str:
    return "(?:" + "|".join(sorted(words, key=len, reverse=True)) + ")"


_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Between digits nothing else can match, so a search may start at the first of them only.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses; the search goes from one @ to the next, so long words cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _is_ip(found: str) -> bool:
    return all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in found.split(".")))


def _is_card(found: str) -> bool:
    digits = _NOT_DIGITS.sub("", found)
    return 13 <= len(digits) <= 19 and _passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", found)) <= 15


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what stands in the text openly, by kind and place."""
    spans = [("email", *span) for span in _emails(text)]
    for kind, pattern, holds in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if holds(m[0])]
    return spans


class MappedText:
    """A rewritten text with the source span of each character."""

    def __init__(self, source: str):
        self.text = source
        self.starts: list[int] | range = range(len(source))
        self.ends: list[int] | range = range(1, len(source) + 1)
        self.changed: list[int] = []  # where rewritten parts begin in the source, in order

    def rewrite(self, pattern: re.Pattern, parts: Callable[[re.Match], list[tuple[str, int, int]]]) -> None:
        """Replace each match by ``parts``: characters, each with the span of the text it stands for."""
        text, starts, ends, last = [], [], [], 0
        changed = set(self.changed)
        for match in pattern.finditer(self.text):
            text.append(self.text[last : match.start()])
            starts += self.starts[last : match.start()]
            ends += self.ends[last : match.start()]
            for character, begin, end in parts(match):
                text.append(character)
                starts.append(self.starts[begin])
                ends.append(self.ends[end - 1])
            changed.add(self.starts[match.start()])
            last = match.end()
        if last:
            self.text = "".join(text) + self.text[last:]
            self.starts, self.ends = starts + list(self.starts[last:]), ends + list(self.ends[last:])
            self.changed = sorted(changed)

    def source_span(self, start: int, end: int) -> tuple[int, int, bool]:
        """The source span behind a span of the text, and whether any of it was rewritten."""
        begin, stop = self.starts[start], self.ends[end - 1]
        return begin, stop, bisect_right(self.changed, stop - 1) > bisect_right(self.changed, begin - 1)


@functools.cache
def _plain_character(character: str) -> str:
    """The ASCII character that another looks like, "" for invisible ones, else the character itself."""
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    if category == "Nd":
        return str(unicodedata.digit(character))
    if category in ("Pd", "Zs") or character == "−":
        return " " if category == "Zs" else "-"
    plain = unicodedata.normalize("NFKC", character)
    plain = LOOK_ALIKES.get(plain, plain)
    # Raised and lowered digits are footnote marks and powers, not parts of a number.
    raised = unicodedata.decomposition(character).startswith(("<super>", "<sub>"))
    return plain if len(plain) == 1 and plain.isascii() and not raised else character


_NAME = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_BRACKETED = r"\s*[\[({{<]\s*(?:{})\s*[\])}}>]\s*"
_AT = re.compile(_BRACKETED.format(f"{_any(AT_WORDS)}|@") + rf"|\s+{_any(AT_SIGN_WORDS)}\s+", re.IGNORECASE)
_DOT = re.compile(
    _BRACKETED.format(rf"{_any(DOT_WORDS)}|\.") + rf"|(?<={_LABEL})\s+{_any(DOT_WORDS)}\s+(?={_LABEL})", re.IGNORECASE
)
# A bare "at" is a sign only where a spoken "dot" follows.
_SPOKEN_AT = re.compile(
    rf"(?<!{_NAME})(?!{_any(PLACE_WORDS)}\s)(?P<name>{_NAME}++)\s+at\s+"
    rf"(?={_LABEL}++(?:(?:\.|\s+{_any(DOT_WORDS)}\s+){_LABEL}++)*?\s+{_any(DOT_WORDS)}\s+[A-Za-z])",
    re.IGNORECASE,
)
_SPELLED = re.compile(
    rf"(?<!\w)(?:{_any(PLUS_WORDS)}\s+)?{_any(_DIGITS)}(?:(?:\.|[\s,-]{{1,3}}){_any(_DIGITS)}){{{MIN_SPELLED - 1},}}(?!\w)",
    re.IGNORECASE,
)
_SPELLED_PART = re.compile(rf"{_any([*_DIGITS, *PLUS_WORDS])}|\.", re.IGNORECASE)
_LETTERS_IN_NUMBER = re.compile("(?<=[0-9])[OolI]+(?=[ -]?[0-9])")


def _sign(sign: str) -> Callable[[re.Match], list[tuple[str, int, int]]]:
    return lambda match: [(sign, *match.span())]


def _each(plain: Callable[[str], str]) -> Callable[[re.Match], list[tuple[str, int, int]]]:
    return lambda match: [(plain(c), i, i + 1) for i, c in enumerate(match[0], match.start()) if plain(c)]


def _spoken_at(match: re.Match) -> list[tuple[str, int, int]]:
    name = [(c, i, i + 1) for i, c in enumerate(match["name"], match.start())]
    return [*name, ("@", match.end("name"), match.end())]


def _spelled_number(match: re.Match) -> list[tuple[str, int, int]]:
    parts = _SPELLED_PART.finditer(match.string, *match.span())
    signs = _DIGITS | dict.fromkeys(PLUS_WORDS, "+") | {".": "."}
    return [(signs[part[0].lower()], *part.span()) for part in parts]


def normalised(source: str) -> MappedText:
    """The text with look-alikes, spelled signs and spelled digits made plain."""
    mapped = MappedText(source)
    if not source.isascii():
        foreign = [c for c in sorted(set(source)) if not c.isascii() and _plain_character(c) != c]
        if foreign:
            mapped.rewrite(re.compile("[" + "".join(map(re.escape, foreign)) + "]+"), _each(_plain_character))
    if _DOT.search(mapped.text) or _AT.search(mapped.text):
        for pattern, parts in ((_AT, _sign("@")), (_SPOKEN_AT, _spoken_at), (_DOT, _sign("."))):
            mapped.rewrite(pattern, parts)
    mapped.rewrite(_SPELLED, _spelled_number)
    mapped.rewrite(_LETTERS_IN_NUMBER, _each(lambda c: "0" if c in "Oo" else "1"))
    return mapped


def disguised_spans(text: str, plain: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Kind, start and end of what shows only in the rewritten text and lies in no plain span of its kind."""
    mapped = normalised(text)
    found = []
    for kind, start, end in plain_spans(mapped.text) if mapped.changed else []:
        start, end, changed = mapped.source_span(start, end)
        if changed and not any(k == kind and a <= start and end <= b for k, a, b in plain):
            found.append((kind, start, end))
    return found


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and what was ``found``, in the order of KINDS and then of place.

    ``found`` holds structs of ``kind``, ``start``, ``end`` (code points, end
    exclusive) and ``disguised``. All that stands in a text openly is listed;
    a disguised span may contain an open one, where only part of an address
    was hidden. A null or empty text has none. Rows are searched one by one.
    """
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])

    def spans(value: str | None) -> list[dict]:
        plain = plain_spans(value or "")
        found = [(*s, False) for s in plain] + [(*s, True) for s in disguised_spans(value or "", plain)]
        found.sort(key=lambda s: (KINDS.index(s[0]), *s[1:]))
        return [dict(zip(("kind", "start", "end", "disguised"), s, strict=True)) for s in found]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _SLICE_ROWS):
                part = batch.slice(at, _SLICE_ROWS)
                found = pa.array([spans(v) for v in part.column(1).to_pylist()], pa.list_(span))
                yield pa.record_batch([part.column(0), found], names=["doc_id", "found"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        search, f"doc_id {kind}, found array<struct<kind string, start long, end long, disguised boolean>>"
    )
