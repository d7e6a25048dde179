"""Small hand-made payload rows for tests (invented players, cards and battles)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenalake.sources.raw import (
    BATTLE_SCHEMA,
    CATALOG_SCHEMA,
    CLAN_SCHEMA,
    PARTITION_FIELDS,
    PLAYER_SCHEMA,
)
from pyspark.sql.types import StringType, StructField, StructType

LOG_SCHEMA = StructType([StructField("file_tag", StringType())] + list(BATTLE_SCHEMA.fields) + PARTITION_FIELDS)
PLAYER_ROWS_SCHEMA = StructType(list(PLAYER_SCHEMA.fields) + PARTITION_FIELDS)
CLAN_ROWS_SCHEMA = StructType(list(CLAN_SCHEMA.fields) + PARTITION_FIELDS)


def side(tag, crowns=0, king=4000, towers=(3000, 3000), cards=None, elixir=1.0, trophy=None):
    cards = cards if cards is not None else [(26000000 + i, f"card{i}", 11) for i in range(8)]
    return {
        "tag": tag,
        "cards": [{"id": i, "name": n, "level": lv} for i, n, lv in cards],
        "elixirLeaked": elixir,
        "kingTowerHitPoints": king,
        "trophyChange": trophy,
        "crowns": crowns,
        "princessTowersHitPoints": list(towers) if towers is not None else None,
    }


def battle(file_tag, time, team, opponent, day=(2026, 11, 2), mode=(72000006, "Ladder")):
    y, m, d = day
    return {
        "file_tag": file_tag,
        "battleTime": time,
        "gameMode": {"id": mode[0], "name": mode[1]} if mode else None,
        "isLadderTournament": False,
        "isHostedMatch": False,
        "team": team,
        "opponent": opponent,
        "year": y,
        "month": m,
        "day": d,
    }


def logs(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, LOG_SCHEMA)


def catalog(spark: SparkSession, items: list[tuple], support: list[tuple] = ()) -> DataFrame:
    def card(t):
        return dict(zip(["id", "name", "rarity", "maxLevel", "elixirCost", "maxEvolutionLevel"], t))

    return spark.createDataFrame(
        [{"items": [card(t) for t in items], "supportItems": [card(t) for t in support]}], CATALOG_SCHEMA
    )


def player(tag, day, trophies=5000, wins=100, losses=50, battles=200, clan="#C1", name=None, exp=50):
    y, m, d = day
    return {
        "tag": tag,
        "name": name or f"name{tag}",
        "expLevel": exp,
        "trophies": trophies,
        "bestTrophies": 6000,
        "wins": wins,
        "losses": losses,
        "battleCount": battles,
        "threeCrownWins": 10,
        "warDayWins": 1,
        "currentDeck": [{"id": "26000000", "name": "card0", "level": "11", "rarity": "common"}],
        "currentDeckSupportCards": [],
        "currentFavouriteCard": {"id": "26000000", "name": "card0"},
        "clan": {"tag": clan, "name": "clan"} if clan else None,
        "year": y,
        "month": m,
        "day": d,
    }


def players(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, PLAYER_ROWS_SCHEMA)


def clan(tag, day, members: list[tuple]):
    """members: (tag, donations) pairs; donations None leaves the key out."""
    y, m, d = day
    roster = []
    for i, (mtag, donations) in enumerate(members):
        entry = {"tag": mtag, "name": f"m{i}", "role": "member", "clanRank": str(i + 1), "expLevel": "50",
                 "donationsReceived": "0"}
        if donations is not None:
            entry["donations"] = str(donations)
        roster.append(entry)
    return {
        "tag": tag, "name": "clan", "type": "open", "location": {"id": "57000000", "name": "Somewhere"},
        "clanScore": 1000, "clanWarTrophies": 100, "requiredTrophies": 4000, "members": len(members),
        "memberList": roster, "year": y, "month": m, "day": d,
    }


def clans(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, CLAN_ROWS_SCHEMA)
