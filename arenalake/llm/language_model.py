"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

Tasks count words and runs of words and send them as sorted blocks; the merged
counts are stored as sorted hash arrays, which scoring tasks memory-map. A
word's probability after the words before it is its discounted count; what the
discounts take away goes to words by their probability after one word less.
There a run counts once for each different word it follows. What is taken away
from single words goes to all words alike, unknown ones included.

Runs of each length are counted by themselves, in several passes over the texts.
A pass takes the runs whose first words hash into its part, and its shuffle
files go when it ends, so the disk never holds the shuffled runs of all parts.

Words and runs of words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.llm import arrays, compact
from arenalake.llm.textbytes import SPACE, Chunk, SubstringHash, chunks, mix
from arenalake.sources.storage import new_folder

_WORDS = 0
_START, _END = mix(np.array([1, 2], np.uint64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_PASS_BITS = 2  # leading bits of a context's hash that name the pass its runs are counted in
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _grams(length: int) -> int:
    """The kind of array that holds runs of so many words."""
    return 2 * length - 1


def _contexts(length: int) -> int:
    """The kind of array that holds what comes before the last word of such runs."""
    return 2 * length - 2


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays of a model are, and its totals."""

    folder: str
    bits: int
    order: int  # words in the longest runs
    tokens: int  # all training tokens
    vocabulary: int  # different ones
    pair_types: int  # different pairs
    discounts: tuple[tuple[float, float, float], ...]  # by length from 1: of runs counted once, twice and more often
    unseen_share: float  # of the probability, for all words alike


def _tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and a closing end token, and where each text's begin."""
    starts, ends = chunk.words(~SPACE)
    first = chunk.first_of(starts)
    words = SubstringHash(chunk.data, fold_case=True).of(starts, ends)
    return np.insert(words, first[1:], _END), first + np.arange(len(first))


def _before(tokens: np.ndarray, first: np.ndarray, start: np.uint64 | int) -> np.ndarray:
    """The token before each token; a text's first one follows the start token."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = start
    return before


def _history(tokens: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """The ``order - 1`` tokens before each token, the farthest first."""
    columns = [_before(tokens, first, _START)]
    while len(columns) < order - 1:
        columns.insert(0, _before(columns[0], first, _START))
    return columns


def _joined(words: Sequence[np.ndarray]) -> np.ndarray:
    """One number for each run of words; :func:`mix` makes it the run's key."""
    value = words[0]
    for word in words[1:]:
        value = value * _STEP + word
    return value


def _discounts(counts: np.ndarray) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many entries were seen 1, 2, 3 and 4 times.

    Where a corpus is too small to have all four, the discounts are 1/2, 1 and 3/2.
    """
    if not counts.all():
        return 0.5, 1.0, 1.5
    n1, n2, n3, n4 = (float(c) for c in counts)
    y = n1 / (n1 + 2 * n2)
    return tuple(float(np.clip(i - (i + 1) * y * b / a, 0, i)) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def _discount_of(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.array((0.0, *discounts))[np.minimum(counts, 3)]


def _merged(keys: np.ndarray, before: np.ndarray, counts: np.ndarray, contexts: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct pairs of key and word before, with their summed counts and contexts."""
    order = np.lexsort((before, keys)) if before.any() else np.argsort(keys, kind="stable")
    keys, before = keys[order], before[order]
    new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (before[1:] != before[:-1])))[: len(keys)]
    first = np.flatnonzero(new)
    counts = np.add.reduceat(counts[order], first) if len(first) else counts
    return [keys[first], before[first], counts, contexts[order][first]]


def _run_blocks(kind: int, part: int, bits: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Runs of one pass, merged and packed for the shards that their keys name; ``bits`` don't count the pass."""
    keys, before, counts, contexts = _merged(*columns)
    bounds = arrays.shard_bounds(keys, bits)
    shards = np.flatnonzero(np.diff(bounds))
    cut = [slice(bounds[s], bounds[s + 1]) for s in shards]
    return arrays.block_rows(
        kind,
        [part << bits | int(s) for s in shards],
        [compact.pack_sorted(keys[c]) for c in cut],
        [compact.pack(before[c]) for c in cut],
        [compact.pack(counts[c]) for c in cut],
        [compact.pack(contexts[c], by_byte=False) for c in cut],
    )


def _sum_blocks(kind: int, bits: int, keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    """Keys with rows of numbers to add up, packed for the shards that the keys name."""
    keys, sums = arrays.combine(keys, (np.add, sums))
    bounds = arrays.shard_bounds(keys, bits)
    shards = np.flatnonzero(np.diff(bounds))
    cut = [slice(bounds[s], bounds[s + 1]) for s in shards]
    return arrays.block_rows(
        kind, shards.tolist(), [compact.pack_sorted(keys[c]) for c in cut], [compact.pack(sums[c].ravel()) for c in cut]
    )


def _send_runs(texts: DataFrame, bits: int, length: int, longest: bool, part: int) -> DataFrame:
    """Runs of ``length`` words whose contexts belong to this pass.

    The longest runs count as often as they occur, as do those that begin
    before a text, since only the start token comes before these. Others are
    sent once with each word before them, told apart by 32 bits of its hash,
    and with a count of zero.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for chunk in chunks(batch.column(0)):
                    tokens, first = _tokens(chunk)
                    earlier = _history(tokens, first, length if longest else length + 1)
                    joined = _joined(earlier[1 - length :])
                    contexts = mix(joined)
                    mine = np.flatnonzero(contexts >> np.uint64(64 - _PASS_BITS) == part)
                    keys = mix(joined[mine] * _STEP + tokens[mine])
                    if longest:
                        counts, before = np.ones(len(mine), np.int64), np.zeros(len(mine), np.uint32)
                    else:
                        counts = (earlier[1][mine] == _START).astype(np.int64)
                        before = np.where(counts, 0, mix(earlier[0][mine]) >> np.uint64(32)).astype(np.uint32)
                    yield keys, before, counts, contexts[mine]

        for columns in arrays.gathered(found(), arrays.BLOCK_ENTRIES):
            yield _run_blocks(_grams(length), part, bits - _PASS_BITS, *columns)

    return texts.mapInArrow(send, arrays.BLOCKS)


def _send_words(texts: DataFrame, bits: int) -> DataFrame:
    """Counts of single words, and the distinct pairs that tell how many words each one follows."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in batches:
                for chunk in chunks(batch.column(0)):
                    tokens, first = _tokens(chunk)
                    yield mix(_joined([_before(tokens, first, _START), tokens])), mix(tokens)

        for pairs, words in arrays.gathered(found(), arrays.BLOCK_ENTRIES):
            ones = np.ones(len(words), np.int64)
            yield _sum_blocks(_WORDS, bits, words, ones[:, None])
            yield _run_blocks(_grams(2), 0, bits, pairs, np.zeros(len(pairs), np.uint32), ones, words)

    return texts.mapInArrow(send, arrays.BLOCKS)


def _read_runs(group: pa.Table) -> list[np.ndarray]:
    """Keys, counts and contexts of one shard's distinct runs."""
    blocks = zip(*(group[name].to_pylist() for name in ("keys", "first", "second", "third")), strict=True)
    read = [
        (compact.unpack_sorted(k), compact.unpack(b, np.uint32), compact.unpack(n, np.int64), compact.unpack(c, np.uint64, by_byte=False))
        for k, b, n, c in blocks
    ]
    keys, _, counts, contexts = _merged(*(np.concatenate(column) for column in zip(*read, strict=True)))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return [keys[first], np.add.reduceat(np.maximum(counts, 1), first), contexts[first]]


def _store(sent: DataFrame, folder: str, bits: int, length: int) -> None:
    """Merge and store the runs of ``length`` words and then their contexts; for one word, the words and what they follow."""

    def merge(key: tuple, group: pa.Table) -> pa.Table:
        kind, shard = key[0].as_py(), key[1].as_py()
        if kind == _WORDS:
            return add_up(key, group)
        keys, counts, contexts = _read_runs(group)
        if length == 1:
            made = _sum_blocks(_grams(1), bits, contexts, np.ones((len(keys), 1), np.int64))
        else:
            arrays.write_arrays(folder, f"{kind}-{shard}", compact.table(keys, counts[:, None], bits - _PASS_BITS))
            seen = np.stack((counts, counts == 1, counts == 2, counts > 2), axis=1).astype(np.int64)
            made = _sum_blocks(_contexts(length), bits, contexts, seen)
        del group
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches([made])

    def add_up(key: tuple, group: pa.Table) -> pa.Table:
        kind, shard = key[0].as_py(), key[1].as_py()
        keys = np.concatenate([compact.unpack_sorted(b) for b in group["keys"].to_pylist()])
        sums = np.concatenate([compact.unpack(b, np.int64) for b in group["first"].to_pylist()])
        keys, sums = arrays.combine(keys, (np.add, sums.reshape(len(keys), -1)))
        arrays.write_arrays(folder, f"{kind}-{shard}", compact.table(keys, sums, bits))
        return pa.Table.from_batches([arrays.block_rows(kind, [])])

    made = sent.groupBy("kind", "shard").applyInArrow(merge, arrays.BLOCKS)
    made.groupBy("kind", "shard").applyInArrow(add_up, arrays.BLOCKS).count()  # nothing is left to count; this runs it


@contextmanager
def _dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let the session delete a job's shuffle files as soon as the job ends."""
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)


def _totals(spark: SparkSession, folder: str, bits: int, order: int) -> dict[int, tuple[int, int, np.ndarray]]:
    """For words and runs of each length: entries, sum of counts, and how many entries were seen 1 to 4 times."""
    kinds = [_WORDS, *map(_grams, range(1, order + 1))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                for kind in kinds:
                    if stored := arrays.map_arrays(folder, f"{kind}-{shard}"):
                        counts = compact.values_at(stored, slice(None), 1)[:, 0]
                        seen = [int(np.count_nonzero(counts == i)) for i in range(1, 5)]
                        row = (kind, len(counts), int(counts.sum(dtype=np.int64)), *seen)
                        yield pa.record_batch([pa.array([v], pa.int64()) for v in row], names=names)

    names = ["kind", "entries", "total", "n1", "n2", "n3", "n4"]
    found = spark.range(1 << bits).mapInArrow(read, ", ".join(f"{n} long" for n in names))
    rows = found.groupBy("kind").agg(*(F.sum(n) for n in names[1:])).collect()
    none = (0, 0, np.zeros(4, np.int64))
    return dict.fromkeys(kinds, none) | {r[0]: (r[1], r[2], np.array(r[3:], np.int64)) for r in rows}


def train(documents: DataFrame, text: str = "text", order: int = 3) -> NgramModel:
    """Learn a model of runs of up to ``order`` words (at least 2) from whole texts; a null text is an empty one."""
    if order < 2:
        raise ValueError(f"order must be at least 2, not {order}")
    spark = documents.sparkSession
    folder = new_folder(spark, "ngrams")
    texts = documents.select(text)
    bits = max(arrays.shard_bits(texts, text, (16 << 20) // order), _PASS_BITS)
    with _dropping_shuffles(spark):
        _store(_send_words(texts, bits), folder, bits, 1)
        for length in range(order, 1, -1):
            for part in range(1 << _PASS_BITS):
                _store(_send_runs(texts, bits, length, length == order, part), folder, bits, length)
    totals = _totals(spark, folder, bits, order)
    discounts = tuple(_discounts(totals[_grams(length)][2]) for length in range(1, order + 1))
    types, pairs, seen = totals[_grams(1)]
    once, twice = (int(n) for n in seen[:2])
    freed = np.dot(discounts[0], (once, twice, types - once - twice))
    unseen = float(freed / pairs) if pairs else 1.0
    return NgramModel(folder, bits, order, totals[_WORDS][1], totals[_WORDS][0], pairs, discounts, unseen)


class _Scorer:
    def __init__(self, model: NgramModel):
        self.model = model
        self.shards = [arrays.ArrayShards(model.folder, kind, model.bits) for kind in range(2 * model.order)]

    def _look_up(self, kind: int, keys: np.ndarray, width: int = 1, contexts: np.ndarray | None = None) -> np.ndarray:
        """Each key's row of numbers, zeros for those not stored; runs lie in the shards of their contexts' passes."""
        same, deal = self.model.bits, keys
        if contexts is not None:
            same -= _PASS_BITS
            rest = np.uint64(64 - _PASS_BITS)
            deal = contexts >> rest << rest | keys >> np.uint64(_PASS_BITS)
        values = np.zeros((len(keys), width), np.int64)
        shards = (deal >> np.uint64(64 - self.model.bits)).astype(np.min_scalar_type((1 << self.model.bits) - 1))
        order = np.argsort(shards, kind="stable")  # small numbers are sorted much faster than whole keys
        bounds = np.searchsorted(shards[order], np.arange((1 << self.model.bits) + 1))
        for number in np.flatnonzero(np.diff(bounds)):
            if stored := self.shards[kind].shard(int(number)):
                places = order[bounds[number] : bounds[number + 1]]
                hit, at = compact.find(stored, keys[places], same)
                values[places[hit]] = compact.values_at(stored, at[hit], width)
        return values

    def __call__(self, chunk: Chunk) -> dict[str, np.ndarray]:
        """Per text: tokens, known ones, and the log10 probability by single-word counts and by the model."""
        model = self.model
        tokens, first = _tokens(chunk)
        distinct, place = np.unique(tokens, return_inverse=True)

        counts = self._look_up(_WORDS, mix(distinct))[:, 0]
        base = np.log10((counts + 1.0) / (model.tokens + model.vocabulary + 1.0))
        follows = self._look_up(_grams(1), mix(distinct))[:, 0]
        single = (follows - _discount_of(follows, model.discounts[0])) / max(model.pair_types, 1)
        chance = (single + model.unseen_share / (model.vocabulary + 1))[place]

        earlier = _history(tokens, first, model.order)
        for length in range(2, model.order + 1):
            context, discounts = _joined(earlier[1 - length :]), model.discounts[length - 1]
            hashed = mix(context)
            if length == 2:  # one word: far fewer different ones than tokens
                rows = self._look_up(_contexts(length), mix(np.append(distinct, _START)), 4)
                total, *seen = rows[_before(place, first, len(distinct))].T
            else:
                total, *seen = self._look_up(_contexts(length), hashed, 4).T
            runs = self._look_up(_grams(length), mix(context * _STEP + tokens), contexts=hashed)[:, 0]
            freed = sum(d * n for d, n in zip(discounts, seen, strict=True))
            after = (runs - _discount_of(runs, discounts) + freed * chance) / np.maximum(total, 1)
            chance = np.where(total > 0, after, chance)
        return {
            "n_tokens": np.diff(first),
            "n_known": np.add.reduceat(counts[place] > 0, first[:-1], dtype=np.int64),
            "base_score": np.add.reduceat(base[place], first[:-1]),
            "score": np.add.reduceat(np.log10(chance), first[:-1]),
        }


def score(documents: DataFrame, model: NgramModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Words are runs without white space, A-Z as a-z, and every text closes with
    an end token, so an empty or null text has one token. ``score`` is the
    model's log10 probability of the whole text; ``base_score`` takes each
    token for itself, with one added to its count. Perplexity is
    ``10 ** (-score / n_tokens)``. Rows are scored one by one.
    """
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                columns = scorer(chunk)
                yield pa.record_batch(
                    [batch.column(0)[chunk.rows], *map(pa.array, columns.values())], names=["doc_id", *columns]
                )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
