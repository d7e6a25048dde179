"""Texts as byte arrays: words, lines and constant-time hashes of any substring.

A chunk joins the UTF-8 bytes of several texts, each followed by one line feed,
so that neither words nor lines run from one text into the next. Prefix sums of
a polynomial over the bytes give the hash of any substring in two look-ups, so
hashing all words, lines or windows of a chunk takes a few array operations.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts per chunk are added up to this many bytes; the arrays of a chunk take
# about 40 times as much. A longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20
# Texts of a batch that are copied out of it at once.
_SLICE_ROWS = 512

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII letters and digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_low : _high + 1] = True
#: Bytes that begin a character: all but UTF-8 continuation bytes.
LEADING = (np.arange(256) & 0xC0) != 0x80

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, CHUNK_BYTES + (1 << 16))
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers, _inverse_powers = tables
    return _powers, _inverse_powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _byte_codes(seed: int, fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95) + np.uint64(seed)) | np.uint64(1)
    if fold_case:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


class SubstringHash:
    """64-bit hashes of substrings ``data[start:end]``, equal for equal bytes wherever they stand.

    With ``fold_case`` A-Z count as a-z. Different seeds give independent hashes.
    """

    def __init__(self, data: np.ndarray, fold_case: bool = False, seed: int = 0):
        powers, self._inverse = _power_tables(len(data) + 1)
        terms = _byte_codes(seed, fold_case)[data]
        terms *= powers[: len(data)]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        values = self._sums[ends]
        values -= self._sums[starts]
        values *= self._inverse[starts]
        return mix(values)


class Chunk:
    """Some consecutive texts of a batch: ``rows`` of the batch, ``data`` and each text's byte bounds."""

    def __init__(self, first_row: int, texts: list[bytes]):
        self.rows = slice(first_row, first_row + len(texts))
        self.texts = texts
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths

    def words(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the maximal runs of bytes that the table ``inside`` marks (never a line feed)."""
        mask = inside[self.data]
        edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
        if mask[0]:
            edges = np.concatenate(([0], edges))
        return edges[::2], edges[1::2]

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of all lines; an empty text is one empty line."""
        ends = np.flatnonzero(self.data == 0x0A)
        return np.concatenate(([0], ends[:-1] + 1)), ends

    def first_of(self, positions: np.ndarray) -> np.ndarray:
        """For sorted byte positions: where those of each text begin, with the total at the end."""
        return np.append(np.searchsorted(positions, self.starts), len(positions))


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a column of texts into chunks; null counts as the empty text."""
    first, held, size = 0, [], 0
    slices = (texts.slice(at, _SLICE_ROWS).cast(pa.large_binary()) for at in range(0, len(texts), _SLICE_ROWS))
    for value in itertools.chain.from_iterable(part.to_pylist() for part in slices):
        value = value or b""
        if held and size + len(value) > limit:
            yield Chunk(first, held)
            first, held, size = first + len(held), [], 0
        held.append(value)
        size += len(value) + 1
    if held:
        yield Chunk(first, held)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, in order."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    values = np.zeros(count, np.uint64)
    for i in range(size):
        values *= np.uint64(_BASE)
        values += words[i : i + count]
    return mix(values)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Which of the windows of ``size`` items lie inside one text, ``first`` being each text's first item."""
    count = max(first[-1] - size + 1, 0)
    room = np.repeat(first[1:], np.diff(first))[:count]
    return np.arange(count) + size <= room
