"""Remove lines that many documents share, such as licence texts, notices and menus.

Tasks count in how many documents each long line occurs. The lines that occur
often enough go, by the leading bits of their hash, into shards; each shard
gets a minimal perfect hash that points into arrays of fingerprints, counts and
keepers. Documents probe these arrays, so no line is ever joined with another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.llm import arrays, perfect_hash
from arenalake.llm.textbytes import LEADING, SPACE, Chunk, SubstringHash, chunks, mix
from arenalake.sources.storage import new_folder

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5

_NO_ID = np.iinfo(np.int64).min


class _Lines:
    """The lines of a chunk with the hashes of their keys; ``long`` marks keys of enough characters."""

    def __init__(self, chunk: Chunk, min_characters: int):
        self.starts, self.ends = chunk.lines()
        self.first = chunk.first_of(self.starts)
        filled = np.flatnonzero(~SPACE[chunk.data])
        begin, end = np.searchsorted(filled, self.starts), np.searchsorted(filled, self.ends)
        filled = np.append(filled, 0)
        starts = np.where(end > begin, filled[begin], 0)
        ends = np.where(end > begin, filled[end - 1] + 1, 0)
        characters = np.concatenate(([0], np.cumsum(LEADING[chunk.data])))
        self.long = np.flatnonzero(characters[ends] - characters[starts] >= min_characters)
        self.text = np.searchsorted(self.first, self.long, side="right") - 1
        spans = starts[self.long], ends[self.long]
        self.keys = SubstringHash(chunk.data, fold_case=True).of(*spans)
        self.prints = SubstringHash(chunk.data, fold_case=True, seed=1).of(*spans)


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(_NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)


def index_shared_lines(
    documents: DataFrame, folder: str, bits: int, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS
) -> int:
    """Store the index of shared lines of ``documents`` (id, text) in ``folder``; returns their number."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lines() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                ids = _ids(batch.column(0))
                for chunk in chunks(batch.column(1)):
                    found = _Lines(chunk, min_characters)
                    once = np.unique(found.keys ^ mix(found.text.astype(np.uint64)), return_index=True)[1]
                    yield found.keys[once], found.prints[once], ids[chunk.rows][found.text[once]]

        for keys, prints, ids in arrays.gathered(lines()):
            counts = np.ones(len(keys), np.int64)
            yield arrays.blocks(0, bits, *arrays.combine(keys, (np.maximum, prints), (np.add, counts), (np.maximum, ids)))

    def merge(_: int, group: pa.Table) -> tuple[dict[str, np.ndarray], int, list[int]]:
        keys, prints, counts, ids = arrays.read_blocks(group, np.uint64, np.uint64, np.int64, np.int64)
        keys, prints, counts, ids = arrays.combine(keys, (np.maximum, prints), (np.add, counts), (np.maximum, ids))
        shared = counts >= min_documents
        table = perfect_hash.build(keys[shared])
        order = np.argsort(perfect_hash.number(table, keys[shared]))
        columns = {"prints": prints, "counts": counts, "keepers": ids}
        return {n: a[shared][order] for n, a in columns.items()} | table, int(shared.sum()), []

    written = arrays.merge_shards(documents.mapInArrow(send, arrays.BLOCKS), folder, merge)
    return written.agg(F.sum("total")).first()[0] or 0


def _dropped(lines: _Lines, index: arrays.ArrayShards, ids: np.ndarray) -> np.ndarray:
    """Numbers of the chunk's lines that are shared and kept by another document."""
    dropped = []
    for table, keys, places in index.slices(lines.keys):
        at = perfect_hash.number(table, keys)
        known = at >= 0
        places, at = places[known], at[known]
        hit = table["prints"][at] == lines.prints[places]
        places, at = places[hit], at[hit]
        dropped.append(lines.long[places[table["keepers"][at] != ids[lines.text[places]]]])
    return np.sort(np.concatenate(dropped)) if dropped else np.zeros(0, np.int64)


def drop_shared_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """One row per document: its id, the text that is left, ``n_lines`` it had, ``n_dropped`` and ``kept_sha256``.

    A line's key is the line without white space at its ends, A-Z as a-z. Keys
    of at least ``min_characters`` that occur in at least ``min_documents``
    documents keep their lines only in the document with the largest id. Ids
    are whole numbers; a null id counts as the smallest. A null or empty text
    is one empty line. Every row is a document of its own, so of repeated rows
    with the largest id each keeps its lines.
    """
    source = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    folder = new_folder(documents.sparkSession, "shared-lines")
    bits = arrays.shard_bits(source, "text")
    index_shared_lines(source, folder, bits, min_characters, min_documents)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = arrays.ArrayShards(folder, 0, bits)
        for batch in batches:
            ids = _ids(batch.column(0))
            for chunk in chunks(batch.column(1)):
                lines = _Lines(chunk, min_characters)
                dropped = _dropped(lines, index, ids[chunk.rows])
                bounds = np.searchsorted(dropped, lines.first)
                kept = list(chunk.texts)
                for i in np.flatnonzero(np.diff(bounds)):
                    gone = set((dropped[bounds[i] : bounds[i + 1]] - lines.first[i]).tolist())
                    kept[i] = b"\n".join(x for k, x in enumerate(kept[i].split(b"\n")) if k not in gone)
                yield pa.record_batch(
                    [
                        batch.column(0)[chunk.rows],
                        pa.array(kept, pa.binary()).cast(pa.string()),
                        pa.array(np.diff(lines.first)),
                        pa.array(np.diff(bounds)),
                        pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
                    ],
                    names=["doc_id", "text", "n_lines", "n_dropped", "kept_sha256"],
                )

    return source.mapInArrow(rewrite, "doc_id long, text string, n_lines long, n_dropped long, kept_sha256 string")
