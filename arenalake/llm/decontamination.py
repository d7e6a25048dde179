"""Find documents that contain passages of benchmark items.

An item's passages are its windows of 13 consecutive words. A document holds a
window exactly if it holds all of the window's shingles, so it is enough to
look for one of them: the rarest, counted over all documents. Documents probe
an index of these prefix shingles; a hit that leaves room for its whole window
is then compared word by word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.llm import arrays
from arenalake.llm.textbytes import ALPHANUMERIC, Chunk, SubstringHash, chunks, mix, whole_windows, window_hashes
from arenalake.sources.storage import new_folder

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document is contaminated if windows cover at least one in this many words.
HIT_SHARE = 20

_WINDOWS = "item string, words binary, shingles array<long>"


def _chunk_words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z as a-z, and the first word of each text."""
    starts, ends = chunk.words(ALPHANUMERIC)
    return SubstringHash(chunk.data, fold_case=True).of(starts, ends), chunk.first_of(starts)


def _shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the shingles of ``size`` words that lie inside one text."""
    at = np.flatnonzero(whole_windows(first, size))
    return at, mix(window_hashes(words, size)[at] + np.uint64(size))


def item_windows(benchmark: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """One row per item and window: the item, the word hashes and the window's shingles in order.

    An item of fewer than ``window`` words is one window; one without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, windows, shingles = [], [], []
            for chunk in chunks(batch.column(1)):
                words, first = _chunk_words(chunk)
                names = batch.column(0)[chunk.rows].to_pylist()
                for name, begin, end in zip(names, first[:-1], first[1:], strict=True):
                    for start in range(begin, max(end - window + 1, min(begin + 1, end))):
                        part = words[start : min(start + window, end)]
                        bounds = np.array([0, len(part)])
                        items.append(name)
                        windows.append(part.tobytes())
                        shingles.append(_shingles(part, bounds, min(SHINGLE_WORDS, len(part)))[1].view(np.int64))
            yield pa.record_batch(
                [pa.array(items, pa.string()), pa.array(windows, pa.binary()), pa.array(shingles, pa.list_(pa.int64()))],
                names=["item", "words", "shingles"],
            )

    named = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text))
    return named.mapInArrow(cut, _WINDOWS)


def _store_shingles(shingles: DataFrame, folder: str, bits: int) -> None:
    """Store a table of distinct shingles as sorted keys."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (keys,) in arrays.gathered((b.column(0).to_numpy().view(np.uint64),) for b in batches):
            yield arrays.blocks(0, bits, np.unique(keys))

    def merge(_: int, group: pa.Table) -> tuple[dict[str, np.ndarray], int, list[int]]:
        return {"keys": np.unique(arrays.read_blocks(group, np.uint64)[0])}, 0, []

    arrays.merge_shards(shingles.mapInArrow(send, arrays.BLOCKS), folder, merge).count()


def _shingle_counts(documents: DataFrame, folder: str, bits: int, sizes: list[int]) -> DataFrame:
    """How often each stored shingle occurs in the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = arrays.ArrayShards(folder, 0, bits)

        def found() -> Iterator[tuple[np.ndarray]]:
            for batch in batches:
                for chunk in chunks(batch.column(0)):
                    words, first = _chunk_words(chunk)
                    for size in sizes:
                        keys = _shingles(words, first, size)[1]
                        yield (keys[index.lookup(keys)[0]],)

        for (keys,) in arrays.gathered(found()):
            keys, counts = arrays.count_keys(keys)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], names=["shingle", "n"])

    counted = documents.mapInArrow(count, "shingle long, n long")
    return counted.groupBy("shingle").agg(F.sum("n").alias("n"))


def index_benchmark(
    benchmark: DataFrame, documents: DataFrame, folder: str, bits: int, item_id: str, text: str, window: int
) -> list[int]:
    """Store each distinct window under its rarest shingle; returns the sizes of shingles in use.

    ``documents`` holds one column of texts, over which shingles are counted.
    """
    distinct = item_windows(benchmark, item_id, text, window).groupBy("words", "shingles").agg(
        F.array_sort(F.collect_set("item")).alias("items")
    )
    distinct.write.parquet(f"{folder}-windows")
    windows = documents.sparkSession.read.parquet(f"{folder}-windows")
    at = windows.select("words", F.posexplode("shingles").alias("offset", "shingle"))
    _store_shingles(at.select("shingle").distinct(), f"{folder}-shingles", bits)
    size = F.least(F.octet_length("words") / 8, F.lit(SHINGLE_WORDS)).cast("int")
    sizes = [row[0] for row in windows.select(size).distinct().collect()]
    counts = _shingle_counts(documents, f"{folder}-shingles", bits, sizes)
    rarest = (
        at.join(counts, "shingle", "left")
        .groupBy("words")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("prefix"))
        .join(windows.select("words", "items"), "words")
        .select("prefix.shingle", "prefix.offset", "words", F.array_join("items", "\n").alias("items"))
        .withColumn("shard", F.shiftrightunsigned("shingle", 64 - bits) if bits else F.lit(0))
    )

    def store(key: tuple, group: pa.Table) -> pa.Table:
        group = group.append_column("key", pa.array(group["shingle"].to_numpy().view(np.uint64))).sort_by("key")
        words = group["words"].to_pylist()
        padded = np.frombuffer(b"".join(w.ljust(8 * window, b"\0") for w in words), np.uint64)
        names = [i.encode() for i in group["items"].to_pylist()]
        stored = {
            "keys": group["key"].to_numpy(),
            "offsets": group["offset"].to_numpy().astype(np.int64),
            "lengths": np.array([len(w) // 8 for w in words], np.int64),
            "words": padded,
            "names": np.frombuffer(b"".join(names), np.uint8),
            "name_ends": np.cumsum([len(n) for n in names]),
        }
        arrays.write_arrays(folder, f"0-{key[0].as_py()}", stored)
        return pa.table({"windows": pa.array([len(words)], pa.int64())})

    rarest.groupBy("shard").applyInArrow(store, "windows long").count()
    return sizes


class _Matcher:
    """Finds the benchmark windows that occur in the texts of a chunk."""

    def __init__(self, folder: str, bits: int, window: int, sizes: list[int]):
        self._index, self._window, self._sizes = arrays.ArrayShards(folder, 0, bits), window, sizes

    def __call__(self, chunk: Chunk) -> list[np.ndarray | list[set[str]]]:
        """Per text: its words, those inside windows, and the items whose windows occur."""
        words, first = _chunk_words(chunk)
        items: list[set[str]] = [set() for _ in chunk.texts]
        cover = np.zeros(len(words) + 1, np.int64)
        for size in self._sizes:
            at, keys = _shingles(words, first, size)
            for table, wanted, places in self._index.slices(keys):
                low = np.searchsorted(table["keys"], wanted)
                count = np.searchsorted(table["keys"], wanted, side="right") - low
                hit = np.flatnonzero(count)
                entry = np.repeat(low[hit] - np.cumsum(count[hit]) + count[hit], count[hit]) + np.arange(count[hit].sum())
                self._verify(table, entry, np.repeat(at[places[hit]], count[hit]), words, first, cover, items)
        inside = np.concatenate(([0], np.cumsum(np.cumsum(cover[:-1]) > 0)))
        return [np.diff(first), np.diff(inside[first]), items]

    def _verify(self, table, entry, position, words, first, cover, items) -> None:
        start, length = position - table["offsets"][entry], table["lengths"][entry]
        text = np.searchsorted(first, position, side="right") - 1
        fits = (start >= first[text]) & (start + length <= first[text + 1])
        entry, start, length, text = entry[fits], start[fits], length[fits], text[fits]
        expected = table["words"].reshape(-1, self._window)
        for i in range(self._window):
            same = (i >= length) | (words[np.minimum(start + i, len(words) - 1)] == expected[entry, i])
            entry, start, length, text = entry[same], start[same], length[same], text[same]
        np.add.at(cover, start, 1)
        np.add.at(cover, start + length, -1)
        for pair in np.unique(text * len(table["keys"]) + entry):
            owner, window = divmod(int(pair), len(table["keys"]))
            begin = table["name_ends"][window - 1] if window else 0
            items[owner].update(table["names"][begin : table["name_ends"][window]].tobytes().decode().split("\n"))


def _prepared(documents: DataFrame, benchmark: DataFrame, text: str, item_id: str, item_text: str, window: int):
    folder = new_folder(documents.sparkSession, "benchmark-windows")
    bits = arrays.shard_bits(benchmark, item_text)
    sizes = index_benchmark(benchmark, documents.select(text), folder, bits, item_id, item_text, window)
    return lambda: _Matcher(folder, bits, window, sizes)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit`` words inside item windows, the ``items`` found, ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    as a-z. Null texts have no words; items without words match nothing; items
    that repeat an id count once and a null item id counts as an empty name.
    Rows are judged one by one, so repeated documents give repeated results.
    """
    matcher = _prepared(documents, benchmark, text, item_id, item_text, window)
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = matcher()
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                n_words, n_hit, items = match(chunk)
                columns = [n_words, n_hit, [sorted(i) for i in items], (n_hit > 0) & (HIT_SHARE * n_hit >= n_words)]
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.bool_()]
                yield pa.record_batch(
                    [batch.column(0)[chunk.rows], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                    names=["doc_id", "n_words", "n_hit", "items", "contaminated"],
                )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        judge, f"doc_id {kind}, n_words long, n_hit long, items array<string>, contaminated boolean"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The documents that :func:`find_contamination` does not call contaminated, with all their columns."""
    matcher = _prepared(documents, benchmark, text, item_id, item_text, WINDOW_WORDS)
    place = documents.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = matcher()
        for batch in batches:
            kept = [np.zeros(0, bool)]
            for chunk in chunks(batch.column(place)):
                n_words, n_hit, _ = match(chunk)
                kept.append((n_hit == 0) | (HIT_SHARE * n_hit < n_words))
            yield batch.filter(pa.array(np.concatenate(kept)))

    return documents.mapInArrow(keep, documents.schema)
