"""Staging: type, rename, default and deduplicate the landing tables.

Each function maps one landing table to its staging view. Where a staging
table has a key, :func:`deduplicate` keeps one row per key with a total order
(the earliest landing day for battles, then the remaining columns in output
order with nulls last), so the survivor never depends on how rows arrive.
Strings are kept whole: no truncation, trimming or re-casing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.functions.columns import parse_battle_time, round_half_even_int, whole_number
from arenalake.operators.dedup import deduplicate, first_by_packed_order, packed_order, unpacked_order
from arenalake.operators.joins import gathered

def stg_players(landing_players: DataFrame) -> DataFrame:
    """One typed player snapshot per tag and landing day, clan tag and favourite card pulled out."""
    typed = landing_players.select(
        F.col("tag").alias("player_tag"),
        F.get_json_object("clan", "$.tag").alias("clan_tag"),
        F.get_json_object("currentFavouriteCard", "$.id").alias("fav_card_id"),
        F.col("name").alias("player_name"),
        F.col("expLevel").alias("player_exp_level"),
        F.col("trophies").alias("player_trophies"),
        F.col("wins").alias("player_wins"),
        F.col("losses").alias("player_losses"),
        F.col("battleCount").alias("player_battle_count"),
        F.col("threeCrownWins").alias("player_three_crown_wins"),
        F.col("warDayWins").alias("player_war_day_wins"),
        "snapshot_date",
    )
    return deduplicate(typed, ["player_tag", "snapshot_date"])


def stg_clans(landing_clans: DataFrame) -> DataFrame:
    """One typed clan snapshot per tag and landing day, location id and name pulled out."""
    typed = landing_clans.select(
        F.col("tag").alias("clan_tag"),
        F.col("name").alias("clan_name"),
        F.col("type").alias("clan_type"),
        F.col("clanScore").alias("clan_score"),
        F.col("clanWarTrophies").alias("clan_war_trophies"),
        F.col("requiredTrophies").alias("clan_required_trophies"),
        F.col("members").alias("clan_members"),
        whole_number(F.get_json_object("location", "$.id"), "int").alias("location_id"),
        F.get_json_object("location", "$.name").alias("location_name"),
        "snapshot_date",
    )
    return deduplicate(typed, ["clan_tag", "snapshot_date"])


def stg_clan_members(landing_members: DataFrame) -> DataFrame:
    """Roster entries, one per clan, member and landing day, without member names."""
    typed = landing_members.select(
        "clan_tag",
        "member_tag",
        "member_role",
        F.col("member_clan_rank").alias("member_rank"),
        "member_exp_level",
        "member_donations",
        F.col("donations_received").alias("member_donations_received"),
        "year",
        "month",
        "day",
        "snapshot_date",
    )
    return deduplicate(
        typed, ["clan_tag", "member_tag", "snapshot_date"]
    )


def _catalog_cards(landing: DataFrame, prefix: str) -> DataFrame:
    return landing.select(
        F.col("card_id").alias(f"{prefix}_id"),
        F.col("card_name").alias(f"{prefix}_name"),
        F.col("rarity").alias(f"{prefix}_rarity"),
        F.col("max_level").alias(f"{prefix}_max_level"),
        F.coalesce("elixir_cost", F.lit(0)).alias(f"{prefix}_elixir_cost"),
        F.coalesce("max_evolution_level", F.lit(0)).alias(f"{prefix}_max_evolution_level"),
    )


def stg_cards(landing_cards: DataFrame) -> DataFrame:
    """Typed standard cards; missing cost and evolution level become 0. Not deduplicated."""
    return _catalog_cards(landing_cards, "card")


def stg_support_cards(landing_support_cards: DataFrame) -> DataFrame:
    """Typed support cards, one per id; missing cost and evolution level become 0."""
    typed = _catalog_cards(landing_support_cards, "support")
    return deduplicate(typed, ["support_id"])


def stg_player_cards(landing_player_cards: DataFrame) -> DataFrame:
    """Deck cards held per player and landing day; missing evolution level becomes 0."""
    typed = landing_player_cards.select(
        "player_tag",
        F.col("card_id").try_cast("int").alias("player_card_id"),
        F.col("card_level").alias("player_card_level"),
        F.coalesce("card_evolution_level", F.lit(0)).alias("player_card_evolution_level"),
        "year",
        "month",
        "day",
        "snapshot_date",
    )
    return deduplicate(typed, ["player_tag", "player_card_id", "snapshot_date"])


def stg_player_support_card(landing_player_support: DataFrame) -> DataFrame:
    """The support card equipped per player and landing day."""
    typed = landing_player_support.select(
        "player_tag",
        F.col("spp_id").try_cast("int").alias("player_support_id"),
        F.col("spp_level").alias("player_support_level"),
        "year",
        "month",
        "day",
        "snapshot_date",
    )
    return deduplicate(typed, ["player_tag", "player_support_id", "snapshot_date"])


def _tower(arr: str, position: int):
    return F.coalesce(F.try_element_at(F.col(arr), F.lit(position)), F.lit(0))


def battle_info_columns(landing_battle_info: DataFrame) -> DataFrame:
    """Typed battle rows before deduplication (shared with the streaming ingest)."""
    sides = []
    for p in ("player", "opp"):
        sides += [
            F.col(f"{p}_tag").alias(f"{p}_tag"),
            round_half_even_int(f"{p}_elixir_leaked").alias(f"{p}_elixir_leaked"),
            F.col(f"{p}_king_tower_hit_points").alias(f"{p}_king_tower_hp"),
            _tower(f"{p}_princess_tower_hit_points", 1).alias(f"{p}_left_tower_hp"),
            _tower(f"{p}_princess_tower_hit_points", 2).alias(f"{p}_right_tower_hp"),
            F.coalesce(f"{p}_trophy_change", F.lit(0)).alias(f"{p}_trophy_change"),
            F.col(f"{p}_crowns").alias(f"{p}_crowns"),
        ]
    return landing_battle_info.select(
        "battle_id",
        parse_battle_time("battle_time").alias("battle_time"),
        "game_mode_id",
        "game_mode_name",
        "is_ladder_tournament",
        "is_hosted_match",
        *sides,
        "snapshot_date",
    )


def battle_info_order():
    return [F.col("snapshot_date").asc_nulls_last()]


def stg_battle_info(landing_battle_info: DataFrame) -> DataFrame:
    """One typed row per battle and log owner over all days, from the earliest landing day.

    Battles reappear in the logs of following days and in the opponent's log;
    deduplicating over all history (not per day) keeps exactly one.
    """
    typed = battle_info_columns(landing_battle_info)
    return deduplicate(typed, ["battle_id", "player_tag"], battle_info_order())


def stg_player_cards_battle_log(landing_team_cards: DataFrame) -> DataFrame:
    """Cards of each team-side player per battle, earliest landing day kept, then the lowest level."""
    typed = landing_team_cards.select(
        "battle_id",
        F.col("player_tag").alias("battle_player_tag"),
        F.col("card_id").alias("battle_player_card_id"),
        F.col("card_level").alias("battle_player_card_level"),
        "snapshot_date",
    )
    kept = first_by_packed_order(
        typed,
        ["battle_id", "battle_player_tag", "battle_player_card_id"],
        [("snapshot_date", "date"), ("battle_player_card_level", "int")],
    )
    return kept.select(*typed.columns)


def stg_opp_cards_battle_log(landing_opp_cards: DataFrame) -> DataFrame:
    """Cards of each opposing player per battle, earliest landing day kept, then the lowest level."""
    typed = landing_opp_cards.select(
        "battle_id",
        F.col("opp_tag").alias("battle_opp_tag"),
        F.col("card_id").alias("battle_opp_card_id"),
        F.col("card_level").alias("battle_opp_card_level"),
        "snapshot_date",
    )
    kept = first_by_packed_order(
        typed,
        ["battle_id", "battle_opp_tag", "battle_opp_card_id"],
        [("snapshot_date", "date"), ("battle_opp_card_level", "int")],
    )
    return kept.select(*typed.columns)


def _first_cards(hands: DataFrame, ordered: list[tuple[str, str]]) -> DataFrame:
    """One row per battle and player with ``cards``: each card once, with the packed ``order`` of its first row."""
    hand = F.struct(packed_order(ordered).alias("order"), "card_ids", "card_levels")
    played = gathered(hands, ["battle_id", "player_tag"], hand, "hands")

    def cards(h):
        return F.transform(
            F.arrays_zip(h["card_ids"].alias("id"), h["card_levels"].alias("level")),
            lambda c: F.struct(
                c["id"].alias("card_id"), packed_order([(c["level"], "int")], after=h["order"]).alias("order")
            ),
        )

    known = F.array_compact(F.transform("hands", cards))  # without players whose cards are unknown
    every = played.select("battle_id", "player_tag", F.sort_array(F.flatten(known)).alias("cards"))
    first = F.filter(
        "cards", lambda c, i: (i == 0) | ~c["card_id"].eqNullSafe(F.get("cards", i - 1)["card_id"])
    )
    return every.select("battle_id", "player_tag", first.alias("cards"))


def first_cards_of_hands(hands: DataFrame, ordered: list[tuple[str, str]]) -> DataFrame:
    """One row per battle, player and card: the first by ``ordered``, then the lowest level.

    ``hands`` are partitioned by ``battle_id`` (see :func:`arenalake.operators.flatten.hands_once`),
    so they are split into cards without a shuffle, and joins and groupings on the battle need none either.
    """
    by = [*ordered, ("card_level", "int")]
    return _first_cards(hands, ordered).select("battle_id", "player_tag", F.explode("cards").alias("card")).select(
        "battle_id", "player_tag", F.col("card.card_id"), *unpacked_order(F.col("card.order"), by)
    )


def whole_hands(hands: DataFrame) -> DataFrame:
    """One row per battle and player with the list ``cards`` of the different cards played.

    Holds the cards of :func:`stg_side_cards`, but not their levels and days, and stays partitioned
    and sorted by ``battle_id``.
    """
    cards = _first_cards(hands, [("snapshot_date", "date")])
    return cards.withColumn("cards", F.transform("cards", lambda c: F.struct(c["card_id"].alias("card_id"))))


def stg_side_cards(hands: DataFrame, side: str) -> DataFrame:
    """The rows of the side's card staging ('player' or 'opp'), made from whole hands."""
    cards = first_cards_of_hands(hands, [("snapshot_date", "date")])
    return cards.select(
        "battle_id",
        F.col("player_tag").alias(f"battle_{side}_tag"),
        F.col("card_id").alias(f"battle_{side}_card_id"),
        F.col("card_level").alias(f"battle_{side}_card_level"),
        "snapshot_date",
    )


# Reference SQL (DuckDB dialect) stating what the staging views return. --------
# Each reads the landing step of the same name (see arenalake.operators.flatten).


def _first_row_sql(select: str, keys: str, order: str) -> str:
    """Keep the first row per key under ``order`` (a window with row_number = 1)."""
    return f"""
SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS __rn
    FROM ({select})
) WHERE __rn = 1
"""


def _rest_order(columns: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in columns)


_STG_PLAYERS_COLUMNS = [
    "clan_tag", "fav_card_id", "player_name", "player_exp_level", "player_trophies", "player_wins",
    "player_losses", "player_battle_count", "player_three_crown_wins", "player_war_day_wins",
]

STG_PLAYERS_SQL = _first_row_sql(
    """
    SELECT tag AS player_tag, json_extract_string(clan, '$.tag') AS clan_tag,
           json_extract_string(currentFavouriteCard, '$.id') AS fav_card_id, name AS player_name,
           expLevel AS player_exp_level, trophies AS player_trophies, wins AS player_wins,
           losses AS player_losses, battleCount AS player_battle_count,
           threeCrownWins AS player_three_crown_wins, warDayWins AS player_war_day_wins, snapshot_date
    FROM flatten_players
    """,
    "player_tag, snapshot_date",
    _rest_order(_STG_PLAYERS_COLUMNS),
)

STG_CLANS_SQL = _first_row_sql(
    """
    SELECT tag AS clan_tag, name AS clan_name, type AS clan_type, clanScore AS clan_score,
           clanWarTrophies AS clan_war_trophies, requiredTrophies AS clan_required_trophies,
           members AS clan_members,
           CASE WHEN regexp_full_match(trim(json_extract_string(location, '$.id')), '[+-]?[0-9]+')
                THEN try_cast(trim(json_extract_string(location, '$.id')) AS INTEGER) END AS location_id,
           json_extract_string(location, '$.name') AS location_name, snapshot_date
    FROM flatten_clans
    """,
    "clan_tag, snapshot_date",
    _rest_order(
        ["clan_name", "clan_type", "clan_score", "clan_war_trophies", "clan_required_trophies",
         "clan_members", "location_id", "location_name"]
    ),
)

STG_CLAN_MEMBERS_SQL = _first_row_sql(
    """
    SELECT clan_tag, member_tag, member_role, member_clan_rank AS member_rank, member_exp_level,
           member_donations, donations_received AS member_donations_received, year, month, day,
           snapshot_date
    FROM flatten_members
    """,
    "clan_tag, member_tag, snapshot_date",
    _rest_order(
        ["member_role", "member_rank", "member_exp_level", "member_donations",
         "member_donations_received", "year", "month", "day"]
    ),
)

STG_CARDS_SQL = """
SELECT card_id, card_name, rarity AS card_rarity, max_level AS card_max_level,
       coalesce(elixir_cost, 0) AS card_elixir_cost,
       coalesce(max_evolution_level, 0) AS card_max_evolution_level
FROM flatten_cards
"""

STG_SUPPORT_CARDS_SQL = _first_row_sql(
    """
    SELECT card_id AS support_id, card_name AS support_name, rarity AS support_rarity,
           max_level AS support_max_level, coalesce(elixir_cost, 0) AS support_elixir_cost,
           coalesce(max_evolution_level, 0) AS support_max_evolution_level
    FROM flatten_support_cards
    """,
    "support_id",
    _rest_order(
        ["support_name", "support_rarity", "support_max_level", "support_elixir_cost",
         "support_max_evolution_level"]
    ),
)

STG_PLAYER_CARDS_SQL = _first_row_sql(
    """
    SELECT player_tag, try_cast(card_id AS INTEGER) AS player_card_id, card_level AS player_card_level,
           coalesce(card_evolution_level, 0) AS player_card_evolution_level, year, month, day, snapshot_date
    FROM flatten_decks
    """,
    "player_tag, player_card_id, snapshot_date",
    _rest_order(["player_card_level", "player_card_evolution_level", "year", "month", "day"]),
)

STG_PLAYER_SUPPORT_CARD_SQL = _first_row_sql(
    """
    SELECT player_tag, try_cast(spp_id AS INTEGER) AS player_support_id, spp_level AS player_support_level,
           year, month, day, snapshot_date
    FROM flatten_deck_support
    """,
    "player_tag, player_support_id, snapshot_date",
    _rest_order(["player_support_level", "year", "month", "day"]),
)


def _parse_time_sql(s: str) -> str:
    compact = r"'([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})(\.[0-9]{1,6})?Z'"
    extended = r"'([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?Z'"

    def build(pattern: str) -> str:
        g = [f"regexp_extract({s}, {pattern}, {i})" for i in range(1, 8)]
        return (
            f"try(make_timestamp(CAST({g[0]} AS BIGINT), CAST({g[1]} AS BIGINT), CAST({g[2]} AS BIGINT), "
            f"CAST({g[3]} AS BIGINT), CAST({g[4]} AS BIGINT), CAST({g[5]} || {g[6]} AS DOUBLE)))"
        )

    return (
        f"CASE WHEN regexp_full_match({s}, {compact}) THEN {build(compact)} "
        f"WHEN regexp_full_match({s}, {extended}) THEN {build(extended)} END"
    )


def _battle_side_sql(p: str) -> str:
    return f"""
           {p}_tag, CAST(round_even(CAST({p}_elixir_leaked AS DOUBLE), 0) AS INTEGER) AS {p}_elixir_leaked,
           {p}_king_tower_hit_points AS {p}_king_tower_hp,
           coalesce({p}_princess_tower_hit_points[1], 0) AS {p}_left_tower_hp,
           coalesce({p}_princess_tower_hit_points[2], 0) AS {p}_right_tower_hp,
           coalesce({p}_trophy_change, 0) AS {p}_trophy_change, {p}_crowns"""


_BATTLE_REST = [
    "battle_time", "game_mode_id", "game_mode_name", "is_ladder_tournament", "is_hosted_match",
    "player_elixir_leaked", "player_king_tower_hp", "player_left_tower_hp", "player_right_tower_hp",
    "player_trophy_change", "player_crowns", "opp_tag", "opp_elixir_leaked", "opp_king_tower_hp",
    "opp_left_tower_hp", "opp_right_tower_hp", "opp_trophy_change", "opp_crowns",
]

STG_BATTLE_INFO_SQL = _first_row_sql(
    f"""
    SELECT battle_id, {_parse_time_sql("battle_time")} AS battle_time, game_mode_id, game_mode_name,
           is_ladder_tournament, is_hosted_match, {_battle_side_sql("player")}, {_battle_side_sql("opp")},
           snapshot_date
    FROM flatten_battles
    """,
    "battle_id, player_tag",
    "snapshot_date ASC NULLS LAST, " + _rest_order(_BATTLE_REST),
)

STG_PLAYER_CARDS_BATTLE_LOG_SQL = _first_row_sql(
    """
    SELECT battle_id, player_tag AS battle_player_tag, card_id AS battle_player_card_id,
           card_level AS battle_player_card_level, snapshot_date
    FROM flatten_team_cards
    """,
    "battle_id, battle_player_tag, battle_player_card_id",
    "snapshot_date ASC NULLS LAST, battle_player_card_level ASC NULLS LAST",
)

STG_OPP_CARDS_BATTLE_LOG_SQL = _first_row_sql(
    """
    SELECT battle_id, opp_tag AS battle_opp_tag, card_id AS battle_opp_card_id,
           card_level AS battle_opp_card_level, snapshot_date
    FROM flatten_opponent_cards
    """,
    "battle_id, battle_opp_tag, battle_opp_card_id",
    "snapshot_date ASC NULLS LAST, battle_opp_card_level ASC NULLS LAST",
)
