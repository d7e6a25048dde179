"""Flatten raw game documents into the ten landing tables.

Every function takes the documents as read (Parquet payload tables or the JSON
landing zone, both with ``year``, ``month``, ``day``) and returns one flat
DataFrame. Explodes are inner: a null or empty list gives no child rows. These
are narrow transformations only (``Project`` and ``Generate``), so no shuffle
happens before the landing tables are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.functions.columns import (
    battle_id,
    map_number,
    map_value,
    snapshot_date_of,
)

DATE_PARTS = ["year", "month", "day"]


def _catalog_list(catalog: DataFrame, list_col: str) -> DataFrame:
    c = F.col("c")
    return catalog.select(F.explode(list_col).alias("c")).select(
        c["id"].alias("card_id"),
        c["name"].alias("card_name"),
        c["rarity"].alias("rarity"),
        c["maxLevel"].alias("max_level"),
        c["elixirCost"].alias("elixir_cost"),
        c["maxEvolutionLevel"].alias("max_evolution_level"),
    )


def flatten_cards(catalog: DataFrame) -> DataFrame:
    """One row per entry of the catalog's standard card list, fields copied unchanged."""
    return _catalog_list(catalog, "items")


def flatten_support_cards(catalog: DataFrame) -> DataFrame:
    """One row per entry of the catalog's support card list."""
    return _catalog_list(catalog, "supportItems")


def stamp_snapshot(df: DataFrame, day=None, with_parts: bool = True) -> DataFrame:
    """Add the landing day as ``snapshot_date``.

    By default the day comes from the document's own ``year``/``month``/``day``;
    passing ``day`` stamps a fixed date instead (and sets the parts to match).
    """
    if day is not None:
        parts = {"year": F.lit(day.year), "month": F.lit(day.month), "day": F.lit(day.day)}
        stamped = df.withColumns(parts) if with_parts else df
        return stamped.withColumn("snapshot_date", F.lit(day))
    return df.withColumn("snapshot_date", snapshot_date_of())


def flatten_players(players: DataFrame) -> DataFrame:
    """Player documents as flat rows; the clan and favourite-card maps become JSON text."""
    return players.select(
        "tag",
        "name",
        "expLevel",
        "trophies",
        "bestTrophies",
        "wins",
        "losses",
        "battleCount",
        "threeCrownWins",
        "warDayWins",
        F.to_json("currentFavouriteCard").alias("currentFavouriteCard"),
        F.to_json("clan").alias("clan"),
        *DATE_PARTS,
        snapshot_date_of().alias("snapshot_date"),
    )


def flatten_clans(clans: DataFrame) -> DataFrame:
    """Clan documents as flat rows; the location map becomes JSON text, the roster is dropped."""
    return clans.select(
        "tag",
        "name",
        "type",
        F.to_json("location").alias("location"),
        "clanScore",
        "clanWarTrophies",
        "requiredTrophies",
        "members",
        *DATE_PARTS,
        snapshot_date_of().alias("snapshot_date"),
    )


def flatten_decks(players: DataFrame) -> DataFrame:
    """One row per card of each player's current deck, map values cast to numbers."""
    m = F.col("m")
    return players.select("tag", *DATE_PARTS, F.explode("currentDeck").alias("m")).select(
        F.col("tag").alias("player_tag"),
        map_number(m, "id", "bigint").alias("card_id"),
        map_value(m, "name").alias("card_name"),
        map_number(m, "level", "int").alias("card_level"),
        map_value(m, "rarity").alias("card_rarity"),
        map_number(m, "elixirCost", "int").alias("card_elixir_cost"),
        map_number(m, "evolutionLevel", "int").alias("card_evolution_level"),
        *DATE_PARTS,
        snapshot_date_of().alias("snapshot_date"),
    )


def flatten_deck_support(players: DataFrame) -> DataFrame:
    """One row per support card equipped in a player's current deck."""
    m = F.col("m")
    return players.select(
        "tag", *DATE_PARTS, F.explode("currentDeckSupportCards").alias("m")
    ).select(
        F.col("tag").alias("player_tag"),
        map_value(m, "name").alias("spp_name"),
        map_number(m, "id", "bigint").alias("spp_id"),
        map_number(m, "level", "int").alias("spp_level"),
        *DATE_PARTS,
        snapshot_date_of().alias("snapshot_date"),
    )


def flatten_members(clans: DataFrame) -> DataFrame:
    """One row per member of each clan document's roster."""
    m = F.col("m")
    return clans.select("tag", *DATE_PARTS, F.explode("memberList").alias("m")).select(
        F.col("tag").alias("clan_tag"),
        map_value(m, "tag").alias("member_tag"),
        map_value(m, "name").alias("member_name"),
        map_value(m, "role").alias("member_role"),
        map_number(m, "clanRank", "int").alias("member_clan_rank"),
        map_number(m, "expLevel", "int").alias("member_exp_level"),
        map_number(m, "donations", "int").alias("member_donations"),
        map_number(m, "donationsReceived", "int").alias("donations_received"),
        *DATE_PARTS,
        snapshot_date_of().alias("snapshot_date"),
    )


def _first(side: str, field: str):
    return F.get(F.col(side), 0)[field]


def identify_battles(logs: DataFrame) -> DataFrame:
    """Add ``battle_id``: the same id whichever player's log the battle came from."""
    return logs.withColumn(
        "battle_id",
        battle_id("battleTime", _first("team", "tag"), _first("opponent", "tag")),
    )


def flatten_battles(logs: DataFrame) -> DataFrame:
    """One row per battle-log row: mode, flags, and the first player of each side.

    Teammates are ignored; an empty or null side gives nulls for that side.
    """
    sides = []
    for side, prefix in (("team", "player"), ("opponent", "opp")):
        sides += [
            _first(side, "tag").alias(f"{prefix}_tag"),
            _first(side, "elixirLeaked").alias(f"{prefix}_elixir_leaked"),
            _first(side, "kingTowerHitPoints").alias(f"{prefix}_king_tower_hit_points"),
            _first(side, "princessTowersHitPoints").alias(f"{prefix}_princess_tower_hit_points"),
            _first(side, "trophyChange").alias(f"{prefix}_trophy_change"),
            _first(side, "crowns").alias(f"{prefix}_crowns"),
        ]
    return identify_battles(logs).select(
        "battle_id",
        F.col("battleTime").alias("battle_time"),
        F.col("gameMode.id").alias("game_mode_id"),
        F.col("gameMode.name").alias("game_mode_name"),
        F.col("isLadderTournament").alias("is_ladder_tournament"),
        F.col("isHostedMatch").alias("is_hosted_match"),
        *sides,
        snapshot_date_of().alias("snapshot_date"),
    )


def _side_cards(logs: DataFrame, side: str, tag_name: str) -> DataFrame:
    member, card = F.col("member"), F.col("card")
    return (
        identify_battles(logs)
        .select("battle_id", *DATE_PARTS, F.explode(side).alias("member"))
        .select("battle_id", *DATE_PARTS, member["tag"].alias(tag_name), F.explode(member["cards"]).alias("card"))
        .select(
            "battle_id",
            tag_name,
            card["id"].alias("card_id"),
            card["name"].alias("card_name"),
            card["level"].alias("card_level"),
            snapshot_date_of().alias("snapshot_date"),
        )
    )


def flatten_team_cards(logs: DataFrame) -> DataFrame:
    """One row per card of every player on the log owner's side."""
    return _side_cards(logs, "team", "player_tag")


def flatten_opponent_cards(logs: DataFrame) -> DataFrame:
    """One row per card of every player on the opposing side."""
    return _side_cards(logs, "opponent", "opp_tag")


def battles_once(logs: DataFrame) -> DataFrame:
    """The rows of :func:`flatten_battles` without repeats, each with its earliest landing day.

    Battles reappear in the logs of following days. The result is partitioned by ``battle_id``.
    """
    battles = flatten_battles(logs).drop("battle_id")
    return _once(battles, "battle_time", "player_tag", "opp_tag")


def _hands(side: str, number: int):
    """The players of a side, each with the ids and levels of their cards."""
    return F.zip_with(
        F.col(side)["tag"],
        F.col(side)["cards"],
        lambda tag, cards: F.struct(
            F.lit(number).alias("side"),
            tag.alias("player_tag"),
            cards["id"].alias("card_ids"),
            cards["level"].alias("card_levels"),
        ),
    )


def hands_once(logs: DataFrame, *sides: str) -> DataFrame:
    """One row per battle, side ('team' or 'opponent') and player, whose cards stay together in two lists.

    Holds what :func:`flatten_team_cards` and :func:`flatten_opponent_cards` give, but for the names,
    without repeats from following days and in an eighth of the rows. ``side`` is 0 for the first of
    ``sides`` and 1 for the second. The result is partitioned by ``battle_id``.
    """
    hands = [_hands(side, number) for number, side in enumerate(sides)]
    battles = logs.select(
        "battleTime",
        _first("team", "tag").alias("team_tag"),
        _first("opponent", "tag").alias("opponent_tag"),
        F.flatten(F.array_compact(F.array(*hands))).alias("hands"),
        snapshot_date_of().alias("snapshot_date"),
    ).where(F.size("hands") > 0)
    return _once(battles, "battleTime", "team_tag", "opponent_tag").select(
        "battle_id", "snapshot_date", F.inline("hands")
    )


def _once(battles: DataFrame, battle_time: str, tag_a: str, tag_b: str) -> DataFrame:
    """Rows that are equal but for their landing day as one, with ``battle_id`` and partitioned by it.

    Repeats are merged before anything is shuffled, and the id, which takes more room than
    what it is made of, is added after the last shuffle.
    """
    merged = battles.groupBy(*[c for c in battles.columns if c != "snapshot_date"]).agg(
        F.min("snapshot_date").alias("snapshot_date")
    )
    identity = battle_id(battle_time, tag_a, tag_b)
    return merged.repartition(identity).select(identity.alias("battle_id"), *merged.columns)


# Reference SQL (DuckDB dialect) stating what the flattening jobs return. -------

def _sql_whole(expr: str, type_name: str = "INTEGER") -> str:
    """SQL text: ``expr`` as a whole number, null when it is not one."""
    return (
        f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') "
        f"THEN try_cast(trim({expr}) AS {type_name}) END"
    )


FLATTEN_CARDS_SQL = """
SELECT c.id AS card_id, c.name AS card_name, c.rarity AS rarity, c.maxLevel AS max_level,
       c.elixirCost AS elixir_cost, c.maxEvolutionLevel AS max_evolution_level
FROM (SELECT unnest(items) AS c FROM card_catalog)
"""

FLATTEN_SUPPORT_CARDS_SQL = FLATTEN_CARDS_SQL.replace("unnest(items)", "unnest(supportItems)")

FLATTEN_PLAYERS_SQL = """
SELECT tag, name, expLevel, trophies, bestTrophies, wins, losses, battleCount, threeCrownWins,
       warDayWins, to_json(currentFavouriteCard)::VARCHAR AS currentFavouriteCard,
       to_json(clan)::VARCHAR AS clan, year, month, day, make_date(year, month, day) AS snapshot_date
FROM player_profiles
"""

FLATTEN_CLANS_SQL = """
SELECT tag, name, type, to_json(location)::VARCHAR AS location, clanScore, clanWarTrophies,
       requiredTrophies, members, year, month, day, make_date(year, month, day) AS snapshot_date
FROM clan_profiles
"""

FLATTEN_DECKS_SQL = f"""
SELECT tag AS player_tag,
       {_sql_whole("m['id']", "BIGINT")} AS card_id,
       m['name'] AS card_name,
       {_sql_whole("m['level']")} AS card_level,
       m['rarity'] AS card_rarity,
       {_sql_whole("m['elixirCost']")} AS card_elixir_cost,
       {_sql_whole("m['evolutionLevel']")} AS card_evolution_level,
       year, month, day, make_date(year, month, day) AS snapshot_date
FROM (SELECT tag, year, month, day, unnest(currentDeck) AS m FROM player_profiles)
"""

FLATTEN_DECK_SUPPORT_SQL = f"""
SELECT tag AS player_tag, m['name'] AS spp_name,
       {_sql_whole("m['id']", "BIGINT")} AS spp_id,
       {_sql_whole("m['level']")} AS spp_level,
       year, month, day, make_date(year, month, day) AS snapshot_date
FROM (SELECT tag, year, month, day, unnest(currentDeckSupportCards) AS m FROM player_profiles)
"""

FLATTEN_MEMBERS_SQL = f"""
SELECT tag AS clan_tag, m['tag'] AS member_tag, m['name'] AS member_name, m['role'] AS member_role,
       {_sql_whole("m['clanRank']")} AS member_clan_rank,
       {_sql_whole("m['expLevel']")} AS member_exp_level,
       {_sql_whole("m['donations']")} AS member_donations,
       {_sql_whole("m['donationsReceived']")} AS donations_received,
       year, month, day, make_date(year, month, day) AS snapshot_date
FROM (SELECT tag, year, month, day, unnest(memberList) AS m FROM clan_profiles)
"""

_BATTLE_ID_SQL = (
    "sha256(concat_ws('_', battleTime, least(team[1].tag, opponent[1].tag), "
    "greatest(team[1].tag, opponent[1].tag)))"
)

IDENTIFY_BATTLES_SQL = f"""
SELECT file_tag, make_date(year, month, day) AS snapshot_date, {_BATTLE_ID_SQL} AS battle_id
FROM battle_logs
"""


def _side_sql(side: str, prefix: str) -> str:
    return ",\n       ".join(
        f"{side}[1].{src} AS {prefix}_{dst}"
        for src, dst in [
            ("tag", "tag"),
            ("elixirLeaked", "elixir_leaked"),
            ("kingTowerHitPoints", "king_tower_hit_points"),
            ("princessTowersHitPoints", "princess_tower_hit_points"),
            ("trophyChange", "trophy_change"),
            ("crowns", "crowns"),
        ]
    )


FLATTEN_BATTLES_SQL = f"""
SELECT {_BATTLE_ID_SQL} AS battle_id, battleTime AS battle_time,
       gameMode.id AS game_mode_id, gameMode.name AS game_mode_name,
       isLadderTournament AS is_ladder_tournament, isHostedMatch AS is_hosted_match,
       {_side_sql("team", "player")},
       {_side_sql("opponent", "opp")},
       make_date(year, month, day) AS snapshot_date
FROM battle_logs
"""

FLATTEN_TEAM_CARDS_SQL = f"""
SELECT battle_id, player_tag, c.id AS card_id, c.name AS card_name, c.level AS card_level, snapshot_date
FROM (
    SELECT battle_id, snapshot_date, p.tag AS player_tag, unnest(p.cards) AS c
    FROM (
        SELECT {_BATTLE_ID_SQL} AS battle_id, make_date(year, month, day) AS snapshot_date,
               unnest(team) AS p
        FROM battle_logs
    )
)
"""

FLATTEN_OPPONENT_CARDS_SQL = (
    FLATTEN_TEAM_CARDS_SQL.replace("unnest(team)", "unnest(opponent)").replace("player_tag", "opp_tag")
)
