"""Find documents whose word shingles are nearly the same.

Texts are compared as sets of five-word shingles. Equal texts are one text from
the start. MinHash bands propose which texts to compare: two texts with the
wanted similarity share a band with near certainty. Texts that hang together
through bands are compared in blocks. There the MinHash values are compared a
few at a time, and a pair goes as soon as the values seen leave almost no chance
that it reaches the threshold; the pairs that stay are verified on their sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.llm import arrays
from arenalake.llm.components import components
from arenalake.llm.textbytes import ALPHANUMERIC, Chunk, SubstringHash, chunks, mix, window_hashes
from arenalake.sources.storage import new_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold shares none of the bands once in 300,000 cases.
BANDS, BAND_VALUES = 42, 6
# MinHash values of a pair are compared in steps; a pair is dropped when the
# chance that it reaches the threshold is below the tolerance.
STEPS, STEP_VALUES = 4, 16
TOLERANCE = 1e-6
# Shingles that a block of texts holds at most, unless one text has more.
BLOCK_SHINGLES = 3 << 20

# Ids are below this number.
_FURTHER = 1 << 62
_TEXTS, _BUCKETS, _MEMBERS = 0, 1, 2
_MULTIPLIERS = mix(np.arange(1, 1 + BANDS * BAND_VALUES + STEPS * STEP_VALUES, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def _shingle_sets(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, text by text, and where each text's begin.

    A text of fewer than ``size`` words is one shingle; one without words has none.
    """
    starts, ends = chunk.words(ALPHANUMERIC)
    words, first = SubstringHash(chunk.data, fold_case=True).of(starts, ends), chunk.first_of(starts)
    count = np.diff(first)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    shingles = window_hashes(padded, size)[: len(words)]
    place = np.arange(len(words)) - np.repeat(first[:-1], count)
    whole = place + size <= np.repeat(count, count)
    for text in np.flatnonzero((count > 0) & (count < size)):
        begin = first[text]
        shingles[begin] = window_hashes(words[begin : first[text + 1]], int(count[text]))[0]
        whole[begin] = True
    text = np.repeat(np.arange(len(count)), count)[whole]
    shingles = shingles[whole]
    order = np.argsort(shingles)
    order = order[np.argsort(text[order], kind="stable")]
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _minhashes(shingles: np.ndarray, begins: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """One row per multiplier: the least product with any shingle of each text (no text may be without)."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(values * m, begins) for m in multipliers])


def _fingerprints(documents: DataFrame, size: int) -> DataFrame:
    """Per document with words: the given hash of its text, its number of shingles and its bands."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                shingles, first = _shingle_sets(chunk, size)
                some = np.flatnonzero(np.diff(first))
                if not len(some):
                    continue
                least = _minhashes(shingles, first[some], _MULTIPLIERS[: BANDS * BAND_VALUES])
                bands = np.stack([
                    mix(window_hashes_of(least[i * BAND_VALUES : (i + 1) * BAND_VALUES]) + np.uint64(i)) for i in range(BANDS)
                ])
                yield pa.record_batch(
                    [
                        batch.column(0)[chunk.rows].take(pa.array(some)),
                        batch.column(2)[chunk.rows].take(pa.array(some)),
                        pa.array(np.diff(first)[some]),
                        pa.array([b.tobytes() for b in np.ascontiguousarray(bands.T)], pa.binary()),
                    ],
                    names=["id", "text_hash", "shingles", "bands"],
                )

    return documents.mapInArrow(describe, "id long, text_hash long, shingles long, bands binary")


def _told_apart(prints: DataFrame, folder: str) -> DataFrame:
    """Add ``doc_id``, a number for each pair of id and text: the id itself, but for further texts of one id a number above all ids."""
    several = prints.groupBy("id").agg(F.min("text_hash").alias("least"), F.max("text_hash").alias("most")).where("least != most")
    several.select("id", "least").write.parquet(folder)
    clashes = prints.sparkSession.read.parquet(folder)
    further = F.col("text_hash") != F.col("least")  # null where the id has one text
    number = F.pmod(F.xxhash64("id", "text_hash"), F.lit(_FURTHER)) + _FURTHER
    return prints.join(clashes, "id", "left").withColumn("doc_id", F.when(further, number).otherwise(F.col("id"))).drop("least")


def window_hashes_of(rows: np.ndarray) -> np.ndarray:
    """One hash per column of a matrix."""
    value = np.zeros(rows.shape[1], np.uint64)
    for row in rows:
        value = mix(value + row + np.uint64(1))
    return value


def _store_least(table: DataFrame, folder: str, kind: int, bits: int, entries) -> None:
    """Store for each key its number of documents and the least of them; only keys of several documents, but for texts.

    ``entries(batch)`` gives keys and document ids.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids in arrays.gathered(map(entries(), batches)):
            yield arrays.blocks(kind, bits, *arrays.combine(keys, (np.add, np.ones(len(keys), np.int64)), (np.minimum, ids)))

    def merge(_: int, group: pa.Table) -> tuple[dict[str, np.ndarray], int, list[int]]:
        keys, counts, ids = arrays.read_blocks(group, np.uint64, np.int64, np.int64)
        keys, counts, ids = arrays.combine(keys, (np.add, counts), (np.minimum, ids))
        several = counts > 1
        return {"keys": keys[several], "counts": counts[several], "least": ids[several]}, 0, []

    arrays.merge_shards(table.mapInArrow(send, arrays.BLOCKS), folder, merge).count()


def _first_copies(folder: str, bits: int):
    """A function that gives which rows of a fingerprint batch are the first of equal texts, and their numbers of copies."""
    texts = arrays.ArrayShards(folder, _TEXTS, bits)

    def first(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = batch.column("doc_id").to_numpy()
        found, least, counts = texts.lookup(batch.column("text_hash").to_numpy().view(np.uint64), "least", "counts")
        return ids, np.where(found, least, ids), np.where(found, counts, 1)

    return first


def _bands(batch: pa.RecordBatch, rows: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("bands").take(pa.array(rows)).to_pylist()), np.uint64).reshape(-1, BANDS)


def dropped_matches(similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> list[int]:
    """For each step: up to how many equal MinHash values a pair is dropped (-1: never).

    With a uniform prior, the similarity after ``m`` matches among ``n`` values
    follows a beta distribution. The chance that it is at least ``s`` equals the
    chance of at most ``m`` successes in ``n + 1`` trials that succeed with ``s``.
    """
    limits = []
    for step in range(1, STEPS + 1):
        n, chance, matches = step * STEP_VALUES + 1, 0.0, -1
        while (chance := chance + math.comb(n, matches + 1) * similarity ** (matches + 1) * (1 - similarity) ** (n - matches - 1)) < tolerance:
            matches += 1
        limits.append(matches)
    return limits


def _local_roots(count: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The least linked node of each of ``count`` nodes."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[one], root[other])
        after = root.copy()
        for side in (one, other):
            np.minimum.at(after, side, low)
            np.minimum.at(after, root[side], low)
        after = after[after]
        if np.array_equal(after, root):
            return root
        root = after


class _Block:
    """Texts that are compared with one another: MinHash values, sets and copies."""

    def __init__(self, table: pa.Table, similarity: float):
        self.ids, self.copies = table["doc_id"].to_numpy(), table["copies"].to_numpy()
        self.part = table["part"].to_numpy()
        self.minhashes = np.frombuffer(b"".join(table["minhashes"].to_pylist()), np.uint32).reshape(len(self.ids), -1)
        sets = table["shingles"].to_pylist()
        self.sizes = np.array([len(s) // 8 for s in sets])
        self.first = np.concatenate(([0], np.cumsum(self.sizes)))
        distinct, self.members = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
        self.mark = np.zeros(len(distinct), bool)
        self.similarity, self.limits = similarity, dropped_matches(similarity)

    def likely(self, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that may be similar, by size and by MinHash values taken step by step."""
        size = self.sizes[rows][:, None], self.sizes[columns][None, :]
        matches = np.zeros((len(rows), len(columns)), np.uint8)
        for i in range(STEP_VALUES):
            matches += self.minhashes[rows, i][:, None] == self.minhashes[columns, i][None, :]
        close = np.minimum(*size) >= self.similarity * np.maximum(*size)
        a, b = np.nonzero(close & (matches.astype(np.int16) > self.limits[0]))
        matches = matches[a, b].astype(np.int64)
        a, b = rows[a], columns[b]
        for step in range(1, STEPS):
            part = slice(step * STEP_VALUES, (step + 1) * STEP_VALUES)
            matches += (self.minhashes[a, part] == self.minhashes[b, part]).sum(axis=1)
            stay = matches > self.limits[step]
            a, b, matches = a[stay], b[stay], matches[stay]
        return a, b

    def similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs, sorted by a, have sets as similar as wanted."""
        common = np.zeros(len(a), np.int64)
        bounds = np.flatnonzero(np.concatenate(([True], a[1:] != a[:-1], [True]))) if len(a) else []
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            own = self.members[self.first[a[low]] : self.first[a[low] + 1]]
            self.mark[own] = True
            others = b[low:high]
            sizes = self.sizes[others]
            begins = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(self.first[others] - begins, sizes)
            common[low:high] = np.add.reduceat(self.mark[self.members[at]], begins, dtype=np.int64)
            self.mark[own] = False
        return common >= self.similarity * (self.sizes[a] + self.sizes[b] - common) - 1e-9

    def links(self, texts: np.ndarray, one: int, other: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Similar pairs among some texts; with two different parts only pairs across them."""
        across = one != other
        rows, columns = (texts[self.part[texts] == p] for p in (one, other)) if across else (texts, texts)
        for begin in range(0, len(rows), 256):
            a, b = self.likely(rows[begin : begin + 256], columns if across else columns[begin:])
            if not across:
                a, b = a[b > a], b[b > a]
            hit = self.similar(a, b)
            yield a[hit], b[hit]


_ROWS = "task long, one int, other int, component long, part int, doc_id long, copies long, minhashes binary, shingles binary"


def _compare(parts: tuple[int, int], table: pa.Table, similarity: float) -> pa.Table:
    """Links found in one block: per text the number of similar documents and a link towards its group."""
    table = table.take(np.unique(table["doc_id"].to_numpy(), return_index=True)[1])
    block = _Block(table.sort_by("component"), similarity)
    count = len(block.ids)
    found = np.zeros(count, np.int64)
    one, other = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    component = np.sort(table["component"].to_numpy())
    bounds = np.flatnonzero(np.concatenate(([True], component[1:] != component[:-1], [True])))
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        for a, b in block.links(np.arange(low, high), *parts):
            np.add.at(found, a, block.copies[b])
            np.add.at(found, b, block.copies[a])
            root = _local_roots(high - low, a - low, b - low) + low
            moved = np.flatnonzero(root != np.arange(low, high)) + low
            one.append(moved)
            other.append(root[moved - low])
    root = _local_roots(count, np.concatenate(one), np.concatenate(other))
    linked = np.flatnonzero(found)
    return pa.table({"doc_id": block.ids[linked], "linked": block.ids[root[linked]], "links": found[linked]})


def group_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """One row per document: its id, ``class_id`` and ``n_links``.

    ``n_links`` is the number of other documents whose sets of shingles have at
    least the given Jaccard similarity with the document's own, equal texts
    included. Documents connected by such links form a class, named after the
    smallest id in it. Words are runs of letters and digits, A-Z as a-z; a text
    of fewer than ``shingle_words`` words is one shingle. Documents without
    words, or without an id, are linked to none. Ids are whole numbers below
    2**62. Rows that share an id but not the text are documents of their own, and
    all but one of them name a class only if it has no other document; of rows
    that share both, one is taken if they have words.
    """
    return _classes(documents, id_column, text, similarity, shingle_words).select("doc_id", "class_id", "n_links")


def _classes(documents: DataFrame, id_column: str, text: str, similarity: float, shingle_words: int) -> DataFrame:
    """The result of :func:`group_near_duplicates` with each text's hash and whether the document names its class."""
    spark = documents.sparkSession
    folder = new_folder(spark, "near-duplicates")
    source = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash")
    )
    known = source.where(F.col("doc_id").isNotNull())
    bits = arrays.shard_bits(source, "text")
    _fingerprints(known, shingle_words).dropDuplicates(["id", "text_hash"]).write.parquet(f"{folder}/fingerprints")
    prints = _told_apart(spark.read.parquet(f"{folder}/fingerprints"), f"{folder}/clashes")

    def texts():
        return lambda batch: (batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy())

    _store_least(prints.select("text_hash", "doc_id"), f"{folder}/arrays", _TEXTS, bits, texts)

    def buckets():
        first = _first_copies(f"{folder}/arrays", bits)

        def entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            ids, least, _ = first(batch)
            own = np.flatnonzero(ids == least)
            return _bands(batch, own).ravel(), np.repeat(ids[own], BANDS)

        return entries

    _store_least(prints, f"{folder}/arrays", _BUCKETS, bits, buckets)

    def proposed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, least_of = _first_copies(f"{folder}/arrays", bits), arrays.ArrayShards(f"{folder}/arrays", _BUCKETS, bits)
        for batch in batches:
            ids, least, copies = first(batch)
            own = np.flatnonzero(ids == least)
            found, root = least_of.lookup(_bands(batch, own).ravel(), "least")
            at = np.flatnonzero(found)
            pairs = np.unique(np.stack((own[at // BANDS], root[at])), axis=1)
            row = pairs[0]
            kept = [batch.column(c).to_numpy()[row] for c in ("id", "text_hash", "shingles")]
            yield pa.record_batch([ids[row], pairs[1], *kept, copies[row]], names=["a", "b", "id", "text_hash", "shingles", "copies"])

    prints.mapInArrow(proposed, "a long, b long, id long, text_hash long, shingles long, copies long").write.parquet(f"{folder}/proposed")
    pairs = spark.read.parquet(f"{folder}/proposed")
    roots = components(pairs.select("a", "b"))
    texts_in = pairs.drop("b").distinct().join(roots.toDF("a", "root"), "a", "left").select(
        F.col("a").alias("doc_id"), "id", "text_hash", F.coalesce("root", "a").alias("component"), "shingles", "copies"
    )
    sizes = texts_in.groupBy("component").agg(F.sum("shingles").alias("size"))
    parts = F.ceil(F.col("size") / BLOCK_SHINGLES).alias("parts")
    members = texts_in.join(sizes, "component").select("text_hash", "id", "doc_id", "component", "copies", parts)
    _store_members(members, f"{folder}/arrays", bits)
    tasks = max(1, (pairs.agg(F.sum("shingles")).first()[0] or 0) // BLOCK_SHINGLES)

    links = (
        known.mapInArrow(_dealer(f"{folder}/arrays", bits, int(tasks), shingle_words), _ROWS)
        .groupBy("task", "one", "other")
        .applyInArrow(lambda key, table: _compare((key[1].as_py(), key[2].as_py()), table, similarity), "doc_id long, linked long, links long")
    )
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    classes = components(links.select(F.col("doc_id").alias("a"), F.col("linked").alias("b")))
    counted = links.groupBy("doc_id").agg(F.sum("links").alias("links")).join(classes.toDF("doc_id", "root"), "doc_id", "left")

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = _first_copies(f"{folder}/arrays", bits)
        for batch in batches:
            columns = [batch.column("id"), batch.column("text_hash"), *first(batch)]
            yield pa.record_batch(columns, names=["id", "text_hash", "doc_id", "first", "copies"])

    found = prints.select("id", "text_hash", "doc_id").mapInArrow(copies, "id long, text_hash long, doc_id long, first long, copies long")
    further = prints.where(F.col("doc_id") >= _FURTHER).select(F.col("doc_id").alias("class"), F.col("id").alias("class_id"))
    result = (
        found.join(counted.toDF("first", "links", "root"), "first", "left")
        .withColumn("class", F.coalesce("root", "first"))
        .join(further, "class", "left")
        .select(
            F.col("id").alias("doc_id"),
            F.coalesce("class_id", "class").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            "text_hash",
            (F.col("doc_id") == F.col("class")).alias("names_class"),
        )
    )
    alone = _without_words(source).select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), "text_hash", F.lit(True).alias("names_class")
    )
    return result.union(alone)


def _without_words(source: DataFrame) -> DataFrame:
    """Documents that :func:`_fingerprints` leaves out: no id or no word."""
    word = F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
    return source.where(F.col("doc_id").isNull() | ~word)


# Of the first document with a text: its id, its number, its component, its number of copies and the component's parts.
_MEMBER = ("id", "doc_id", "component", "copies", "parts")


def _store_members(members: DataFrame, folder: str, bits: int) -> None:
    """Store, under the hash of each text to compare, its _MEMBER columns."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ((b.column(0).to_numpy().view(np.uint64), np.stack([c.to_numpy() for c in b.columns[1:]], axis=1)) for b in batches)
        for keys, rows in arrays.gathered(columns):
            order = np.argsort(keys)
            yield arrays.blocks(_MEMBERS, bits, keys[order], rows[order])

    def merge(_: int, group: pa.Table) -> tuple[dict[str, np.ndarray], int, list[int]]:
        keys, rows = arrays.read_blocks(group, np.uint64, np.int64)
        order = np.argsort(keys)
        columns = rows.reshape(len(keys), len(_MEMBER))[order].T
        return {"keys": keys[order]} | dict(zip(_MEMBER, columns, strict=True)), 0, []

    arrays.merge_shards(members.mapInArrow(send, arrays.BLOCKS), folder, merge).count()


def _dealer(folder: str, bits: int, tasks: int, size: int):
    """Sends each text that has to be compared to the blocks that compare it.

    Small components share a task. A component of several parts is compared
    part by part, and a text goes to every pair of parts that has its own.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = arrays.ArrayShards(folder, _MEMBERS, bits)
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                texts = batch.column(2)[chunk.rows].to_numpy().view(np.uint64)
                found, first_id, ids, component, copies, parts = members.lookup(texts, *_MEMBER)
                wanted = np.flatnonzero(found & (first_id == batch.column(0)[chunk.rows].to_numpy()))
                keys = mix(texts)
                if not len(wanted):
                    continue
                small = Chunk(0, [chunk.texts[i] for i in wanted])
                shingles, first = _shingle_sets(small, size)
                least = np.ascontiguousarray(_minhashes(shingles, first[:-1], _MULTIPLIERS[BANDS * BAND_VALUES :]).T)
                rows = []
                for i, text in enumerate(wanted):
                    many, group = int(parts[text]), int(component[text])
                    part = int(keys[text] % np.uint64(many))
                    row = (group, part, int(ids[text]), int(copies[text]), least[i].tobytes(), shingles[first[i] : first[i + 1]].tobytes())
                    if many == 1:
                        rows.append((int(mix(np.array([group], np.uint64))[0] % np.uint64(tasks)), -1, -1, *row))
                    else:
                        rows += [(group, min(part, x), max(part, x), *row) for x in range(many)]
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
                names = [c.split()[0] for c in _ROWS.split(", ")]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return deal


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each class only the one with the smallest id, with all its columns.

    Rows that repeat a document's id and text stay or go together; rows that
    share only the id are judged by their texts. Documents without an id stay.
    """
    gone = _classes(documents, id_column, text, SIMILARITY, SHINGLE_WORDS).where("NOT names_class")
    same = (documents[id_column] == gone["doc_id"]) & (F.xxhash64(documents[text]) == gone["text_hash"])
    return documents.join(gone, same, "left_anti")
