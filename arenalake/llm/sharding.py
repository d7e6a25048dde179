"""Deal documents to shards by jump consistent hashing.

The shard follows from a document's id and the number of shards alone. With one
shard more, only the documents that the new shard receives move. The hash jumps
from one shard count at which the id would move to the next such count, until
it passes the wanted one; no table of shards is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from arenalake.sources.storage import new_folder

SHARDS = 16
# Rows of a shard are numbered in this many slices.
SLICES = 1 << 12

# The generator multiplies its 64-bit state by this number and adds one.
_MULTIPLIER = 2862933555777941757
_LOW = 0xFFFFFFFF


def _low_product(value: Column, factor: int) -> Column:
    """The low 32 bits of a product of 32-bit numbers, without overflow."""
    high = (value * (factor >> 16)).bitwiseAND(F.lit(0xFFFF))
    return (value * (factor & 0xFFFF) + F.shiftleft(high, 16)).bitwiseAND(F.lit(_LOW))


def _next_state(high: Column, low: Column) -> tuple[Column, Column]:
    """The two 32-bit halves of the generator's next state."""
    factor_high, factor_low = _MULTIPLIER >> 32, _MULTIPLIER & _LOW
    by_low, by_high = low * (factor_low & 0xFFFF), low * (factor_low >> 16)
    total = by_low + F.shiftleft(by_high.bitwiseAND(F.lit(0xFFFF)), 16) + 1
    carry = F.shiftright(total, 32) + F.shiftright(by_high, 16)
    high = (carry + _low_product(high, factor_low) + _low_product(low, factor_high)).bitwiseAND(F.lit(_LOW))
    return high, total.bitwiseAND(F.lit(_LOW))


def jump_hash(key: Column, shards: int) -> Column:
    """The shard from 0 to ``shards - 1`` of a 64-bit key."""

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_state(state["high"], state["low"])
        target = F.floor((state["next"] + 1) * (float(1 << 31) / (F.shiftright(high, 1) + 1)))
        moved = F.struct(state["next"].alias("shard"), target.alias("next"), high.alias("high"), low.alias("low"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(
        F.lit(0).cast("long").alias("shard"),
        F.lit(0).cast("long").alias("next"),
        F.shiftrightunsigned(key, 32).alias("high"),
        key.bitwiseAND(F.lit(_LOW)).alias("low"),
    )
    # Each jump moves at least one shard on.
    return F.aggregate(F.sequence(F.lit(0), F.lit(shards)), start, jump, lambda state: state["shard"].cast("int"))


def shard_key(id_column: str) -> Column:
    """A 64-bit key that spreads ids evenly; it depends on the id's text, not its type."""
    return F.xxhash64(F.col(id_column).cast("string"))


def assign_shards(documents: DataFrame, id_column: str = "doc_id", shards: int = SHARDS, shard: str = "shard") -> DataFrame:
    """The documents with a column ``shard``, which replaces one of that name. Null ids share one shard."""
    return documents.withColumn(shard, jump_hash(shard_key(id_column), shards))


def shard_directory(documents: DataFrame, id_column: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` numbers a shard's rows
    from 0 without gaps, and ``grown_shard`` is the shard once there is one
    more. A null text counts as empty. Rows are counted as they are, so
    repeated ones get slots of their own.
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "shards")
    content = F.coalesce(F.col(text), F.lit(""))
    key = shard_key(id_column)
    documents.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        jump_hash(key, shards).alias("shard"),
        jump_hash(key, shards + 1).alias("grown_shard"),
        F.pmod(key, F.lit(SLICES)).cast("int").alias("slice"),
    ).write.parquet(folder)
    placed = spark.read.parquet(folder)
    earlier = W.partitionBy("shard").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    begins = placed.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("rows"))
    begins = begins.select("shard", "slice", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("begin"))
    order = W.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    numbered = placed.withColumn("place", F.row_number().over(order) - 1)
    return numbered.join(begins, ["shard", "slice"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("place")).alias("slot"), "grown_shard"
    )
