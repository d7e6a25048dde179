"""Declared schemas of the raw game documents, and readers for them.

Raw documents are read with a fixed schema and never inferred: undeclared
fields are dropped, a mistyped field becomes null and an unreadable document
becomes a row of nulls (the reader's default ``PERMISSIVE`` mode).

Two layouts carry the same documents:

* the landing zone written by :mod:`arenalake.sources.landing`: JSON Lines under
  ``<kind folder>/year=YYYY/month=MM/day=DD/``, read with partition discovery so
  a filter on the day prunes whole folders;
* payload tables already in Parquet, one row per document (or per battle of a
  battle log) with ``year``, ``month``, ``day`` columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    FloatType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

SMAP = MapType(StringType(), StringType())

PLAYER_SCHEMA = StructType(
    [
        StructField("tag", StringType()),
        StructField("name", StringType()),
        StructField("expLevel", IntegerType()),
        StructField("trophies", IntegerType()),
        StructField("bestTrophies", IntegerType()),
        StructField("wins", IntegerType()),
        StructField("losses", IntegerType()),
        StructField("battleCount", IntegerType()),
        StructField("threeCrownWins", IntegerType()),
        StructField("warDayWins", IntegerType()),
        StructField("currentDeck", ArrayType(SMAP)),
        StructField("currentDeckSupportCards", ArrayType(SMAP)),
        StructField("currentFavouriteCard", SMAP),
        StructField("clan", SMAP),
    ]
)

CLAN_SCHEMA = StructType(
    [
        StructField("tag", StringType()),
        StructField("name", StringType()),
        StructField("type", StringType()),
        StructField("location", SMAP),
        StructField("clanScore", IntegerType()),
        StructField("clanWarTrophies", IntegerType()),
        StructField("requiredTrophies", IntegerType()),
        StructField("members", IntegerType()),
        StructField("memberList", ArrayType(SMAP)),
    ]
)

CARD_PLAYED = StructType(
    [
        StructField("id", IntegerType()),
        StructField("name", StringType()),
        StructField("level", IntegerType()),
    ]
)

SIDE_SCHEMA = StructType(
    [
        StructField("tag", StringType()),
        StructField("cards", ArrayType(CARD_PLAYED)),
        StructField("elixirLeaked", FloatType()),
        StructField("kingTowerHitPoints", IntegerType()),
        StructField("trophyChange", IntegerType()),
        StructField("crowns", IntegerType()),
        StructField("princessTowersHitPoints", ArrayType(IntegerType())),
    ]
)

BATTLE_SCHEMA = StructType(
    [
        StructField("battleTime", StringType()),
        StructField(
            "gameMode",
            StructType([StructField("id", IntegerType()), StructField("name", StringType())]),
        ),
        StructField("isLadderTournament", BooleanType()),
        StructField("isHostedMatch", BooleanType()),
        StructField("team", ArrayType(SIDE_SCHEMA)),
        StructField("opponent", ArrayType(SIDE_SCHEMA)),
    ]
)

CATALOG_CARD = StructType(
    [
        StructField("id", IntegerType()),
        StructField("name", StringType()),
        StructField("rarity", StringType()),
        StructField("maxLevel", IntegerType()),
        StructField("elixirCost", IntegerType()),
        StructField("maxEvolutionLevel", IntegerType()),
    ]
)

CATALOG_SCHEMA = StructType(
    [
        StructField("items", ArrayType(CATALOG_CARD)),
        StructField("supportItems", ArrayType(CATALOG_CARD)),
    ]
)

PARTITION_FIELDS = [
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("day", IntegerType()),
]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def day_filter(days: Iterable | None):
    """Predicate on ``year``, ``month``, ``day`` selecting the given dates (all when None).

    Written on the partition columns, so a partitioned scan prunes folders.
    """
    if days is None:
        return F.lit(True)
    cond = F.lit(False)
    for d in sorted(set(days)):
        cond = cond | ((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))
    return cond


def _scan_dated_json(
    spark: SparkSession, folder: str, schema: StructType, days, mode: str
) -> DataFrame:
    full = StructType(list(schema.fields) + PARTITION_FIELDS)
    df = (
        spark.read.schema(full)
        .option("mode", mode)
        .option("basePath", folder)
        .json(folder)
    )
    return df.where(day_filter(days))


def scan_players(spark: SparkSession, root: str, days=None, mode: str = "PERMISSIVE") -> DataFrame:
    """Player documents under ``<root>/raw/players/players_info``."""
    return _scan_dated_json(spark, f"{root}/raw/players/players_info", PLAYER_SCHEMA, days, mode)


def scan_clans(spark: SparkSession, root: str, days=None, mode: str = "PERMISSIVE") -> DataFrame:
    """Clan documents under ``<root>/raw/clans``."""
    return _scan_dated_json(spark, f"{root}/raw/clans", CLAN_SCHEMA, days, mode)


def scan_battle_logs(
    spark: SparkSession, root: str, days=None, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Battle-log documents under ``<root>/raw/players/battle_log``, one row per battle.

    A battle log is a JSON array; one line of the landing zone holds one battle
    with the log owner's tag in ``file_tag``.
    """
    schema = StructType([StructField("file_tag", StringType())] + list(BATTLE_SCHEMA.fields))
    return _scan_dated_json(spark, f"{root}/raw/players/battle_log", schema, days, mode)


def scan_card_catalog(spark: SparkSession, root: str, mode: str = "PERMISSIVE") -> DataFrame:
    """The one, undated catalog document ``<root>/raw/latest_cards.json``."""
    return spark.read.schema(CATALOG_SCHEMA).option("mode", mode).json(f"{root}/raw/latest_cards.json")
