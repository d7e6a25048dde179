"""Cut out every long byte string that occurs more than once in a corpus.

Sorting the suffixes of a corpus puts equal strings side by side. Not every
suffix is needed: the middle half of each string of ``length`` bytes is searched
for its anchor, the position whose next eight bytes hash lowest, and equal
strings have their anchor at the same place. So only suffixes at anchors are
sorted, and of these only the ones whose surroundings occur twice.

Tasks send sorted runs of suffixes, front-coded: each suffix as the length it
shares with the one before and the rest. A loser tree merges the runs of a range
of suffixes. It knows how much each run's head shares with the last suffix put
out and compares bytes only beyond that. The shared lengths of neighbours then
tell which strings around an anchor occur again.

Surroundings that very many anchors share, as a passage in most documents has,
would put all their suffixes into one range. The strings around such anchors are
counted one by one instead, by their hashes, which tasks combine before they
send them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.llm import arrays
from arenalake.llm.textbytes import Chunk, SubstringHash, chunks, mix
from arenalake.sources.storage import new_folder

LENGTH = 200
# Bytes of text for each shard of what is learned from them.
SHARD_BYTES = 8 << 20
# Anchors with the same surroundings from which on the strings around them are counted by hash.
COMMON = 4096

_GRAM = 8
_PREFIX = 8  # bytes of the surroundings' hash before each suffix, by which suffixes are dealt out in ranges
# Suffixes that a task gathers before it sends them as sorted runs.
_RUN_SUFFIXES = 100_000

_SURROUNDINGS, _REACH, _STRINGS = range(3)
_SLICE_ANCHORS = 4096
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_ENTRY = np.dtype([("shared", "<u2"), ("rest", "<u2"), ("left", "<u2"), ("again", "u1"), ("key", "<u8")])


class _Anchors:
    """The anchors of a chunk whose surroundings lie inside one text.

    A string of ``length`` bytes that starts ``d`` bytes before its anchor has
    ``margin <= d < margin + span``; ``margin`` bytes on either side of an
    anchor belong to every string it stands for.
    """

    def __init__(self, chunk: Chunk, length: int):
        self.margin, self.span = length // 4, length // 2
        data = chunk.data
        none = np.zeros(0, np.int64)
        self.at = self.low = self.high = none
        count = len(data) - _GRAM + 1
        if count > self.span:
            grams = np.ndarray(count, "<u8", data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
            lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(count, dtype=np.uint64)
            width = 1
            while width < self.span:
                step = min(width, self.span - width)
                lowest = np.minimum(lowest[:-step], lowest[step:])
                width += step
            at = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
            at = at[np.concatenate(([True], at[1:] != at[:-1]))]
            text = np.searchsorted(chunk.starts, at, side="right") - 1
            low, high = chunk.starts[text], chunk.ends[text]
            inside = (at - self.margin >= low) & (at + self.margin <= high)
            self.at, low, high = at[inside], low[inside], high[inside]
            # Bounds of the bytes that strings with this anchor can reach.
            self.low = np.maximum(low, self.at - self.margin - self.span + 1)
            self.high = np.minimum(high, self.at + length - self.margin)
        self.hashes = SubstringHash(data)

    def surroundings(self) -> np.ndarray:
        return self.hashes.of(self.at - self.margin, self.at + self.margin)

    def keys(self) -> np.ndarray:
        """Hash of all reachable bytes before and after the margin's start."""
        cut = self.at - self.margin
        return mix(self.hashes.of(self.low, cut) * np.uint64(3) + self.hashes.of(cut, self.high))


    def strings(self, which: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For slices of the given anchors: all strings they can stand for as anchor, distance of the start, and key.

        A string can hold several anchors; the distance in the key keeps it from being counted for each of them alike.
        """
        distances = np.arange(self.margin, self.margin + self.span)
        for part in range(0, len(which), _SLICE_ANCHORS):
            anchors = which[part : part + _SLICE_ANCHORS]
            starts = self.at[anchors][:, None] - distances
            row, column = np.nonzero((starts >= self.low[anchors][:, None]) & (starts + length <= self.high[anchors][:, None]))
            start, distance = starts[row, column], distances[column]
            yield anchors[row], distance, mix(self.hashes.of(start, start + length) + distance.astype(np.uint64))


def _shared(one: bytes, other: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share the first ``known`` bytes."""
    end = min(len(one), len(other))
    if one[known:end] == other[known:end]:
        return end
    low, high = known, end  # equal up to low, different before high
    while high - low > 1:
        middle = (low + high) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle
    return low if one[low] != other[low] else high


class LoserTree:
    """Merge sorted runs of strings without comparing any byte known to be shared.

    A run yields ``(shared, rest, item)``: how many bytes the string has in
    common with the one before it in the run, its other bytes and whatever goes
    with it. Iterating gives ``(shared, string, item)`` in order, ``shared`` now
    being the common length with the string put out before.
    """

    def __init__(self, runs: list[Iterator[tuple[int, bytes, object]]]):
        self._runs = runs
        self._heads: list[list | None] = [self._next(i, b"") for i in range(len(runs))]
        self._losers = [-1] * max(len(runs), 1)

    def _next(self, run: int, last: bytes) -> list | None:
        found = next(self._runs[run], None)
        return found and [found[0], last[: found[0]] + found[1], found[2]]

    def _wins(self, a: int, b: int) -> bool:
        """Whether run a's head comes first; the loser's head then knows what it shares with the winner's."""
        one, other = self._heads[a], self._heads[b]
        if one is None or other is None:
            return other is None
        if one[0] != other[0]:
            return one[0] > other[0]
        shared = _shared(one[1], other[1], one[0])
        first = len(one[1]) == shared or (len(other[1]) > shared and one[1][shared] < other[1][shared])
        (other if first else one)[0] = shared
        return first

    def _build(self, node: int) -> int:
        """Play all matches below a node; returns the winning run."""
        if node >= len(self._runs):
            return node - len(self._runs)
        a, b = self._build(2 * node), self._build(2 * node + 1)
        if not self._wins(a, b):
            a, b = b, a
        self._losers[node] = b
        return a

    def __iter__(self) -> Iterator[tuple[int, bytes, object]]:
        if not self._runs:
            return
        winner = self._build(1)
        while (head := self._heads[winner]) is not None:
            yield tuple(head)
            self._heads[winner] = self._next(winner, head[1])
            node = (winner + len(self._runs)) // 2
            while node:
                if self._wins(self._losers[node], winner):
                    self._losers[node], winner = winner, self._losers[node]
                node //= 2


def _front_coded(entries: list[tuple[bytes, bytes, int]]) -> Iterator[tuple[tuple, bytes, bytes]]:
    """Sorted distinct (suffix, left part, key) as shared lengths and remaining bytes."""
    last, i = b"", 0
    while i < len(entries):
        suffix, left, key = entries[i]
        following = i + 1
        while following < len(entries) and entries[following] == entries[i]:
            following += 1
        shared = _shared(last, suffix, 0)
        yield (shared, len(suffix) - shared, len(left), following > i + 1, key), suffix[shared:], left
        last, i = suffix, following


def _decoded(block: tuple[bytes, bytes, bytes]) -> Iterator[tuple[int, bytes, tuple]]:
    rests, entries, lefts = block
    at = left_at = 0
    for shared, rest, left, again, key in np.frombuffer(entries, _ENTRY).tolist():
        yield shared, rests[at : at + rest], (lefts[left_at : left_at + left], again, key)
        at, left_at = at + rest, left_at + left


def _twins(values: np.ndarray) -> np.ndarray:
    """Which values occur at least twice."""
    order = np.argsort(values)
    same = np.flatnonzero(values[order][1:] == values[order][:-1])
    twin = np.zeros(len(values), bool)
    twin[order[same]] = twin[order[same + 1]] = True
    return twin


def repeated_reach(merged: Iterator[tuple[int, bytes, tuple]], length: int) -> dict[str, np.ndarray]:
    """For merged suffixes: how far to the left and right of each anchor repeated strings reach.

    Two strings around different anchors are equal if their suffixes share
    enough bytes and their left parts do. Suffixes that share so much stand
    together in the order, so each possible start is one pass over the list.
    """
    margin, span = length // 4, length // 2
    shared, suffix_length, lefts, again, keys = [], [], [], [], []
    for common, suffix, (left, many, key) in merged:
        shared.append(common - _PREFIX)
        suffix_length.append(len(suffix) - _PREFIX)
        lefts.append(left)
        again.append(many)
        keys.append(key)
    keys, again = np.array(keys, np.uint64), np.array(again, bool)
    shared, right_room = np.array(shared, np.int64), np.array(suffix_length, np.int64)
    left_room = np.fromiter(map(len, lefts), np.int64, len(lefts))
    nearest = np.full(len(keys), length, np.int64)  # least and greatest distance of a start before the anchor
    farthest = np.zeros(len(keys), np.int64)

    # Only suffixes that have a neighbour with the same surroundings can match another one.
    close = np.concatenate((shared >= 2 * margin, [False]))
    member = np.flatnonzero(close[:-1] | close[1:])
    padded = np.frombuffer(b"".join(lefts[i].ljust(span, b"\0") for i in member), np.uint8).reshape(-1, span)
    left_hash = np.zeros(len(member), np.uint64)
    common = shared[member]
    for distance in range(margin, margin + span):
        left, right = distance - margin, length + margin - distance
        if left:
            left_hash = mix(left_hash + padded[:, left - 1] + np.uint64(1))
        fits = np.flatnonzero((left_room[member] >= left) & (right_room[member] >= right))
        together = np.cumsum(common < right).astype(np.uint64)
        hit = member[fits[_twins(mix(left_hash[fits] * _SPREAD + together[fits]))]]
        nearest[hit] = np.minimum(nearest[hit], distance)
        farthest[hit] = distance
    # Suffixes with equal left parts that one task met twice repeat as far as they fit.
    fit_near = np.maximum(margin, length + margin - right_room)
    fit_far = np.minimum(margin + span - 1, margin + left_room)
    whole = again & (fit_near <= fit_far)
    nearest[whole], farthest[whole] = fit_near[whole], fit_far[whole]

    found = np.flatnonzero(farthest)
    keys, at = np.unique(keys[found], return_index=True)
    return {
        "keys": keys,
        "before": farthest[found][at].astype(np.uint16),
        "after": (length - nearest[found][at]).astype(np.uint16),
    }


def _find_repeated_surroundings(documents: DataFrame, folder: str, bits: int, length: int, common: int) -> None:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((_Anchors(c, length).surroundings(),) for b in batches for c in chunks(b.column(0)))
        for (keys,) in arrays.gathered(found):
            keys, counts = arrays.count_keys(keys)
            yield arrays.blocks(_SURROUNDINGS, bits, keys, np.minimum(counts, 0xFFFF).astype(np.uint16))

    def merge(_: int, group: pa.Table) -> tuple[dict[str, np.ndarray], int, list[int]]:
        keys, counts = arrays.read_blocks(group, np.uint64, np.uint16)
        keys, counts = arrays.combine(keys, (np.add, counts.astype(np.int64)))
        several = counts > 1
        return {"keys": keys[several], "common": (counts[several] >= common).astype(np.uint8)}, 0, []

    arrays.merge_shards(documents.mapInArrow(send, arrays.BLOCKS), folder, merge).count()


def _sort_suffixes(documents: DataFrame, folder: str, bits: int, length: int) -> None:
    """Store how far repeated strings reach around each anchor, and which strings around common surroundings repeat."""

    def runs(entries: list[tuple[bytes, bytes, int]]) -> pa.RecordBatch:
        entries.sort()
        first = np.frombuffer(b"".join(e[0][:_PREFIX] for e in entries), ">u8").astype(np.uint64)
        bounds = arrays.shard_bounds(first, bits)
        columns: list[list] = [[], [], [], []]
        for shard in np.flatnonzero(np.diff(bounds)):
            coded = list(_front_coded(entries[bounds[shard] : bounds[shard + 1]]))
            parts = (b"".join(c[1] for c in coded), np.array([c[0] for c in coded], _ENTRY).tobytes(), b"".join(c[2] for c in coded))
            for column, value in zip(columns, (int(shard), *parts), strict=True):
                column.append(value)
        return arrays.block_rows(_REACH, *columns)

    def counted(strings: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = arrays.count_keys(np.concatenate(strings))
        return arrays.blocks(_STRINGS, bits, keys, np.minimum(counts, 2).astype(np.uint8))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = arrays.ArrayShards(folder, _SURROUNDINGS, bits)
        entries: list[tuple[bytes, bytes, int]] = []
        strings: list[np.ndarray] = []
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                anchors = _Anchors(chunk, length)
                surroundings = anchors.surroundings()
                found, common = repeated.lookup(surroundings, "common")
                for _, _, keys in anchors.strings(np.flatnonzero(common), length):
                    strings.append(keys)
                    if sum(map(len, strings)) >= arrays.BLOCK_ENTRIES:
                        yield counted(strings)
                        strings = []
                hit = np.flatnonzero(found & (common == 0))
                data = chunk.data.tobytes()
                prefixes = surroundings[hit].astype(">u8").tobytes()
                spans = (anchors.low[hit], anchors.at[hit] - anchors.margin, anchors.high[hit], anchors.keys()[hit])
                for i, (low, cut, high, key) in enumerate(zip(*(s.tolist() for s in spans), strict=True)):
                    left = data[low:cut][::-1]
                    entries.append((prefixes[_PREFIX * i : _PREFIX * (i + 1)] + data[cut:high], left, key))
                if len(entries) >= _RUN_SUFFIXES:
                    yield runs(entries)
                    entries = []
        if entries:
            yield runs(entries)
        if strings:
            yield counted(strings)

    def merge(kind: int, group: pa.Table) -> tuple[dict[str, np.ndarray], int, list[int]]:
        if kind == _STRINGS:
            keys, counts = arrays.read_blocks(group, np.uint64, np.uint8)
            keys, counts = arrays.combine(keys, (np.add, counts.astype(np.int64)))
            return {"keys": keys[counts > 1]}, 0, []
        blocks = zip(*(group[c].to_pylist() for c in ("keys", "first", "second")), strict=True)
        return repeated_reach(iter(LoserTree([_decoded(b) for b in blocks])), length), 0, []

    arrays.merge_shards(documents.mapInArrow(send, arrays.BLOCKS), folder, merge).count()


def cut_repeats(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    length: int = LENGTH,
    shard_bytes: int = SHARD_BYTES,
    common: int = COMMON,
) -> DataFrame:
    """One row per document: id, the bytes that are ``kept``, ``n_bytes`` it had, ``n_removed``, ``n_spans``, ``kept_sha256``.

    Texts are taken as UTF-8; a null text is empty. A byte is removed if a
    string of ``length`` bytes (32 or more) that covers it also starts anywhere
    else, in the same text or another; ``n_spans`` counts the runs removed.
    Strings never run from one text into the next. Every row is a text of its
    own, so rows that repeat a long text lose it everywhere.
    """
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    folder = new_folder(documents.sparkSession, "repeats")
    bits = arrays.shard_bits(source, "text", shard_bytes)
    _find_repeated_surroundings(source.select("text"), folder, bits, length, common)
    _sort_suffixes(source.select("text"), folder, bits, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, reach, strings = (arrays.ArrayShards(folder, kind, bits) for kind in (_SURROUNDINGS, _REACH, _STRINGS))
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                anchors = _Anchors(chunk, length)
                surroundings = anchors.surroundings()
                found, before, after = reach.lookup(anchors.keys(), "before", "after", dealt_by=surroundings)
                at = anchors.at[found]
                change = np.zeros(len(chunk.data) + 1, np.int32)
                np.add.at(change, at - before[found], 1)
                np.add.at(change, at + after[found], -1)
                common = np.flatnonzero(repeated.lookup(surroundings, "common")[1])
                for anchor, distance, keys in anchors.strings(common, length):
                    again = np.flatnonzero(strings.lookup(keys)[0])
                    start = anchors.at[anchor[again]] - distance[again]
                    np.add.at(change, start, 1)
                    np.add.at(change, start + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed = np.add.reduceat(gone, chunk.starts, dtype=np.int64)
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                kept = list(chunk.texts)
                for i in np.flatnonzero(removed):
                    part = slice(chunk.starts[i], chunk.ends[i])
                    kept[i] = chunk.data[part][~gone[part]].tobytes()
                yield pa.record_batch(
                    [
                        batch.column(0)[chunk.rows],
                        pa.array(kept, pa.binary()),
                        pa.array(chunk.ends - chunk.starts),
                        pa.array(removed),
                        pa.array(np.add.reduceat(begins, chunk.starts, dtype=np.int64)),
                        pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
                    ],
                    names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
                )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        cut, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
