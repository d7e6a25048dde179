"""Shards follow the published jump hash, and slots are gapless."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from arenalake.llm.sharding import assign_shards, jump_hash, shard_directory


def _jump(key: int, shards: int) -> int:
    shard, following = -1, 0
    while following < shards:
        shard = following
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        following = int((shard + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return shard


def test_jump_hash_values(spark):
    keys = [0, 1, -1, 256, 0xDEAD10CC, (1 << 63) - 1, -(1 << 63), *(i * 0x9E3779B97F4A7C for i in range(200))]
    rows = spark.createDataFrame([(k,) for k in keys], "key long")
    for shards in (1, 2, 16, 17, 666):
        found = rows.select("key", jump_hash(F.col("key"), shards)).collect()
        assert [r[1] for r in found] == [_jump(r.key % (1 << 64), shards) for r in found]


def test_directory(spark):
    rows = [(i, None if i % 50 == 0 else "é" * (i % 7)) for i in range(3000)] + [(7, "twice"), (7, "twice"), (None, "no id")]
    documents = spark.createDataFrame(rows, "doc_id int, text string")
    found = shard_directory(documents).collect()
    assert len(found) == len(rows)
    slots: dict[int, list[int]] = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sorted(slots) == list(range(16))
    first = next(r for r in found if r.doc_id == 6)
    assert (first.size, first.text_crc32) == (13, zlib.crc32(("é" * 6).encode()))
    assert shard_directory(documents.limit(0)).count() == 0
    clashing = assign_shards(documents.withColumn("shard", F.lit("old")))
    assert {r.doc_id: r.shard for r in clashing.collect()} == {r.doc_id: r.shard for r in found}


def test_plan_has_no_python(spark):
    plan = shard_directory(spark.range(5).selectExpr("id AS doc_id", "'a' AS text"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
