"""Pages survive writing and reading, however the archives are cut into ranges."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

from arenalake.llm import warc
from arenalake.sources.storage import new_folder


def test_round_trip_in_ranges(spark):
    rng = random.Random(2)
    long = ["<p>" + "".join(rng.choice("abcé\n") for _ in range(n)) for n in (97, 98, 5000, 300_000)]
    pages = [(i, f"http://a.example/{i}", rng.choice([None, "", "short", *long])) for i in range(80)]
    pages += [(100, None, "\r\n\r\n" + "line" * 40), (101, "http://b.example/\r\nX: y", "WARC/1.1")]
    source = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    folder = new_folder(spark, "archive-test")
    assert warc.write_warc(warc.with_revisits(source, "page_id", "url", "html"), folder) == len(pages)
    first: dict[bytes, int] = {}
    for i, _, html in sorted(pages, reverse=True, key=lambda p: p[0]):
        first[(html or "").encode()] = i
    for size in (997, 50_000, warc.RANGE_BYTES):
        rows = {int(r.record_id): r for r in warc.read_warc(spark, folder, size).collect()}
        assert len(rows) == len(pages)
        for i, _, html in pages:
            payload, row = (html or "").encode(), rows[i]
            revisit = len(payload) >= 100 and first[payload] != i
            assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
            assert row.record_type == ("revisit" if revisit else "response")
            assert row.refers_to == (str(first[payload]) if revisit else None)
            assert row.payload == (b"" if revisit else payload)


def test_damaged_and_foreign_members_are_passed_over(spark, tmp_path):
    good = warc._record("1", None, b"one", "d", None), warc._record("2", None, b"two", "d", None)
    broken = bytearray(warc._record("3", None, b"three" * 50, "d", None))
    broken[40] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"no record") + good[0] + bytes(broken) + b"junk" + good[1] + good[1][:30])
    assert os.listdir(tmp_path) == ["a.warc.gz"]
    assert [r.payload for r in warc.read_warc(spark, f"file://{tmp_path}").orderBy("offset").collect()] == [b"one", b"two"]
