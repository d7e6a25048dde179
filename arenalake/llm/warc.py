"""Web archives (WARC): a writer that stores equal payloads once, and a splittable reader.

An archive is a row of gzip members, one per record. The reader cuts files into
byte ranges. A task looks for the gzip magic number in its range, takes a member
as a record if it unpacks to a WARC header, and owns all records that start in
the range, reading beyond its end to finish the last one.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Equal payloads shorter than this are stored each time.
MIN_SHARED_BYTES = 100
RANGE_BYTES = 16 << 20
# Beyond this many ranges, tasks read several.
MAX_READ_TASKS = 50_000

_READ_BYTES = 1 << 18
_MAGIC = b"\x1f\x8b\x08"
_GZIP = 31  # zlib window bits that stand for the gzip format
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "file string, offset long, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def with_revisits(pages: DataFrame, page_id: str, url: str, html: str, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """One record to write per page: ``record_id``, ``target_uri``, ``payload``, ``digest`` and ``refers_to``.

    Of pages with equal payloads of at least ``min_bytes`` the one with the
    smallest id is stored in full, and the others refer to it. A null page is an
    empty payload.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    records = pages.select(
        F.col(page_id).alias("record_id"), F.col(url).cast("string").alias("target_uri"), payload.alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    shared = (
        records.where(F.octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("record_id").alias("first"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    refers_to = F.when(F.col("record_id") != F.col("first"), F.col("first").cast("string"))
    return records.join(shared, "digest", "left").select(
        F.col("record_id").cast("string"), "target_uri", "payload", "digest", refers_to.alias("refers_to")
    )


def _record(record_id: str | None, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record as a gzip member."""
    fields = {
        "WARC-Type": "revisit" if refers_to is not None else "response",
        "WARC-Record-ID": f"<urn:page:{record_id or ''}>",
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": refers_to and f"<urn:page:{refers_to}>",
        "WARC-Profile": refers_to and _REVISIT_PROFILE,
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http;msgtype=response",
    }
    block = _HTTP if refers_to is not None else _HTTP + payload
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{k}: {re.sub(r'[\x00-\x1f]+', ' ', v)}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def write_warc(records: DataFrame, folder: str) -> int:
    """Write the records of :func:`with_revisits` as archives in ``folder``, one per task; returns their number.

    A file gets its name when it is complete, and a task that runs again
    replaces it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name = f"part-{TaskContext.get().partitionId():06}.warc.gz"
        draft, count = f"{root}/_{uuid.uuid4().hex}-{name}", 0
        with system.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    out.write(_record(*(column[i].as_py() for column in batch.columns)))
                count += batch.num_rows
        if count:
            system.move(draft, f"{root}/{name}")
        else:
            system.delete_file(draft)
        yield pa.record_batch([pa.array([count])], names=["records"])

    order = ("record_id", "target_uri", "payload", "digest", "refers_to")
    return records.select(*order).mapInArrow(write, "records long").agg(F.sum("records")).first()[0] or 0


class _Archive:
    """Finds and unpacks the gzip members of one file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()

    def _read(self, at: int, size: int = _READ_BYTES) -> bytes:
        self._file.seek(at)
        return self._file.read(min(size, self._size - at))

    def find(self, at: int, end: int) -> int | None:
        """Where the first record at or after ``at`` starts, if before ``end``."""
        end = min(end, self._size)
        while at < end:
            data = self._read(at, min(_READ_BYTES, end - at) + len(_MAGIC) - 1)
            place = data.find(_MAGIC)
            while place >= 0:
                if self._is_record(at + place):
                    return at + place
                place = data.find(_MAGIC, place + 1)
            at += max(len(data) - len(_MAGIC) + 1, 1)
        return None

    def _is_record(self, at: int) -> bool:
        try:
            return zlib.decompressobj(_GZIP).decompress(self._read(at, 4096), 16).startswith(b"WARC/")
        except zlib.error:
            return False

    def unpack(self, at: int) -> tuple[bytes, int]:
        """The member at ``at`` and where it ends."""
        unpacker, parts = zlib.decompressobj(_GZIP), []
        while not unpacker.eof:
            if at >= self._size:
                raise zlib.error("the archive ends inside a record")
            data = self._read(at)
            parts.append(unpacker.decompress(data))
            at += len(data)
        return b"".join(parts), at - len(unpacker.unused_data)

    def records(self, start: int, end: int) -> Iterator[tuple[int, bytes]]:
        """All records that start in the range; a damaged one is passed over."""
        at = self.find(start, end)
        while at is not None:
            try:
                record, following = self.unpack(at)
                yield at, record
            except zlib.error:
                following = at + 1
            at = self.find(following, end)


def _parsed(record: bytes) -> tuple:
    """The columns of RECORDS after the place."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    block = rest[: int(fields.get("content-length", len(rest)))]
    if fields.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    kind = fields.get("warc-type")

    def plain(name: str) -> str | None:
        value = fields.get(name)
        return value and value.strip("<>").removeprefix("urn:page:")

    size = len(block) if kind != "revisit" else int(fields.get("x-payload-length", 0))
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    return plain("warc-record-id"), kind, fields.get("warc-target-uri"), plain("warc-refers-to"), digest, size, block


def read_warc(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the ``*.warc.gz`` files in ``folder``, as RECORDS, read in ranges of ``range_bytes``.

    A revisit has no payload; its digest and size are those of the payload it
    stands for. Archives by other writers are read too, as long as their text
    does not itself hold packed archives.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes)))
    ranges = files.select(F.substring_index("path", "/", -1).alias("name"), starts.alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        kinds = (pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary())
        names = [c.split()[0] for c in RECORDS.split(", ")]

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    with system.open_input_file(f"{root}/{name}") as file:
                        for at, record in _Archive(file).records(start, start + range_bytes):
                            yield name, at, *_parsed(record)

        held, size = [], 0
        for row in rows():
            held.append(row)
            size += len(row[-1])
            if size >= 8 << 20 or len(held) == 5000:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names=names)
                held, size = [], 0
        if held:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names=names)

    # Spark would merge these few small rows into one task if their number of partitions were left to it.
    tasks = min(max(ranges.count(), 1), MAX_READ_TASKS)
    return ranges.repartition(tasks, "name", "start").mapInArrow(read, RECORDS)
