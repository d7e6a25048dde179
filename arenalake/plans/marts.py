"""The star schema: five dimensions and four facts built from the staging views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.functions import calendar as cal
from arenalake.functions.columns import NULL_KEY_SENTINEL, surrogate_key
from arenalake.operators.dedup import (
    deduplicate,
    first_by_packed_order,
    resetting_counter_deltas,
    snapshot_deltas,
)
from arenalake.operators.reshape import date_spine
from arenalake.operators.staging import first_cards_of_hands

CARD_COLUMNS = [
    "card_id",
    "card_name",
    "card_rarity",
    "card_max_level",
    "card_elixir_cost",
    "card_max_evolution_level",
]


def dim_cards(stg_cards: DataFrame, stg_support_cards: DataFrame) -> DataFrame:
    """Standard and support cards labelled by type, one row per card id.

    An id listed more than once keeps a Standard row before a Support row, then
    the row whose other columns sort first (nulls last).
    """
    standard = stg_cards.select(*CARD_COLUMNS, F.lit("Standard").alias("card_type"))
    support = stg_support_cards.select(
        *[F.col(c.replace("card_", "support_", 1)).alias(c) for c in CARD_COLUMNS],
        F.lit("Support").alias("card_type"),
    )
    both = standard.unionByName(support)
    order = [F.col("card_type").asc()] + [F.col(c).asc_nulls_last() for c in CARD_COLUMNS[1:]]
    return deduplicate(both, ["card_id"], order, rest_nulls_last=False)


PLAYER_DIM_COLUMNS = [
    "player_tag",
    "clan_tag",
    "player_name",
    "player_exp_level",
    "player_trophies",
    "player_wins",
    "player_losses",
    "player_battle_count",
    "player_three_crown_wins",
    "player_war_day_wins",
    "fav_card_id",
]


def dim_players(stg_players: DataFrame) -> DataFrame:
    """Latest known state of each player (null tags form one group)."""
    latest = deduplicate(
        stg_players, ["player_tag"], [F.col("snapshot_date").desc_nulls_last()]
    )
    return latest.select(*PLAYER_DIM_COLUMNS)


CLAN_DIM_COLUMNS = [
    "clan_tag",
    "clan_name",
    "clan_type",
    "clan_score",
    "clan_war_trophies",
    "clan_required_trophies",
    "clan_members",
    "location_id",
    "location_name",
]


def dim_clans(stg_clans: DataFrame) -> DataFrame:
    """Latest known state of each clan."""
    latest = deduplicate(stg_clans, ["clan_tag"], [F.col("snapshot_date").desc_nulls_last()])
    return latest.select(*CLAN_DIM_COLUMNS)


def dim_game_modes(stg_battle_info: DataFrame) -> DataFrame:
    """Distinct mode id and name pairs; a renamed mode gives two rows with one id."""
    return stg_battle_info.select("game_mode_id", "game_mode_name").distinct()


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end``: 35 calendar columns.

    Prior-year weeks go back 364 days (same weekday), prior-year months one year.
    """
    days = date_spine(spark, "day", start, end).withColumnRenamed("date_period", "date_day")
    d = F.col("date_day")
    prior_year = F.add_months(d, -12)
    prior_yoy = F.date_sub(d, 364)
    quarter_start = cal.quarter_start(d)
    return days.select(
        d,
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        prior_year.alias("prior_year_date_day"),
        prior_yoy.alias("prior_year_over_year_date_day"),
        cal.iso_day_of_week(d).alias("day_of_week"),
        cal.day_name(d).alias("day_of_week_name"),
        cal.day_name(d, short=True).alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        cal.week_start(d).alias("week_start_date"),
        cal.week_end(d).alias("week_end_date"),
        cal.week_start(prior_yoy).alias("prior_year_week_start_date"),
        cal.week_end(prior_yoy).alias("prior_year_week_end_date"),
        cal.week_of_year(d).alias("week_of_year"),
        cal.iso_week_start(d).alias("iso_week_start_date"),
        cal.iso_week_end(d).alias("iso_week_end_date"),
        cal.iso_week_start(prior_yoy).alias("prior_year_iso_week_start_date"),
        cal.iso_week_end(prior_yoy).alias("prior_year_iso_week_end_date"),
        cal.iso_week_of_year(d).alias("iso_week_of_year"),
        cal.week_of_year(prior_yoy).alias("prior_year_week_of_year"),
        cal.iso_week_of_year(prior_yoy).alias("prior_year_iso_week_of_year"),
        F.month(d).alias("month_of_year"),
        cal.month_name(d).alias("month_name"),
        cal.month_name(d, short=True).alias("month_name_short"),
        cal.month_start(d).alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        cal.month_start(prior_year).alias("prior_year_month_start_date"),
        F.last_day(prior_year).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        quarter_start.alias("quarter_start_date"),
        F.date_sub(F.add_months(quarter_start, 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        cal.year_start(d).alias("year_start_date"),
        F.date_sub(F.add_months(cal.year_start(d), 12), 1).alias("year_end_date"),
    )


# Calendar range of the date dimension the marts publish (end excluded).
DIM_DATE_START = dt.date(2016, 3, 2)
DIM_DATE_END = dt.date(2030, 12, 31)


def fct_battles(stg_battle_info: DataFrame) -> DataFrame:
    """One row per battle and log owner with capped crowns, outcome flags and tower measures.

    Everything is one ``select``: the flags read the uncapped input crowns, so a
    4-3 battle shows as 3-3, is a victory and is not a three-crown win.
    """
    pc, oc = F.col("player_crowns"), F.col("opp_crowns")

    def capped(c):
        return F.when(c > 3, F.lit(3)).otherwise(F.coalesce(c, F.lit(0)))

    def is_zero(c):
        return F.when(F.col(c) == 0, F.lit(1)).otherwise(F.lit(0))

    return stg_battle_info.select(
        surrogate_key("battle_id", "player_tag").alias("battle_key"),
        "battle_id",
        "player_tag",
        "opp_tag",
        "game_mode_id",
        "snapshot_date",
        "battle_time",
        capped(pc).alias("player_crowns"),
        capped(oc).alias("opp_crowns"),
        "player_trophy_change",
        "player_elixir_leaked",
        "player_king_tower_hp",
        "player_left_tower_hp",
        "player_right_tower_hp",
        "opp_king_tower_hp",
        "opp_left_tower_hp",
        "opp_right_tower_hp",
        F.when(pc > oc, F.lit(1)).otherwise(F.lit(0)).alias("is_victory"),
        F.when(pc == 3, F.lit(1)).otherwise(F.lit(0)).alias("is_three_crown_win"),
        is_zero("opp_left_tower_hp").alias("destroyed_left_tower"),
        is_zero("opp_right_tower_hp").alias("destroyed_right_tower"),
        (is_zero("opp_left_tower_hp") + is_zero("opp_right_tower_hp") + is_zero("opp_king_tower_hp"))
        .alias("total_towers_destroyed"),
        (F.col("player_king_tower_hp") + F.col("player_left_tower_hp") + F.col("player_right_tower_hp"))
        .alias("player_total_remaining_hp"),
        (F.col("opp_king_tower_hp") + F.col("opp_left_tower_hp") + F.col("opp_right_tower_hp"))
        .alias("opp_total_remaining_hp"),
    )


def fct_cards_usage(
    stg_player_cards_battle_log: DataFrame, stg_opp_cards_battle_log: DataFrame
) -> DataFrame:
    """Cards of both sides, one row per battle, player and card, labelled Player or Opponent.

    When a battle is in both players' logs a card shows on both sides; the
    Player row wins, then the earliest landing day, then the lowest level.
    """
    player = stg_player_cards_battle_log.select(
        "battle_id",
        F.col("battle_player_tag").alias("player_tag"),
        F.col("battle_player_card_id").alias("card_id"),
        F.col("battle_player_card_level").alias("card_level"),
        F.lit("Player").alias("played_by"),
        "snapshot_date",
    )
    opponent = stg_opp_cards_battle_log.select(
        "battle_id",
        F.col("battle_opp_tag").alias("player_tag"),
        F.col("battle_opp_card_id").alias("card_id"),
        F.col("battle_opp_card_level").alias("card_level"),
        F.lit("Opponent").alias("played_by"),
        "snapshot_date",
    )
    return _usage_from_union(player.unionByName(opponent))


def fct_cards_usage_from_landing(
    landing_team_cards: DataFrame, landing_opp_cards: DataFrame
) -> DataFrame:
    """The rows of :func:`fct_cards_usage`, built from the two landing tables with one shuffle.

    Staging keeps the earliest, lowest-level row per side and key, and the fact
    then prefers the Player side; ordering the raw union by (Player first,
    earliest day, lowest level) picks the same row, so the two per-side
    deduplications and their shuffles are skipped on the largest table.
    """
    player = landing_team_cards.select(
        "battle_id", "player_tag", "card_id", "card_level",
        F.lit("Player").alias("played_by"), "snapshot_date",
    )
    opponent = landing_opp_cards.select(
        "battle_id", F.col("opp_tag").alias("player_tag"), "card_id", "card_level",
        F.lit("Opponent").alias("played_by"), "snapshot_date",
    )
    return _usage_from_union(player.unionByName(opponent))


def fct_cards_usage_from_hands(hands: DataFrame) -> DataFrame:
    """The rows of :func:`fct_cards_usage`, built from the whole hands of both sides (side 0 is the team)."""
    cards = first_cards_of_hands(hands, [("side", "flag"), ("snapshot_date", "date")])
    return _usage(cards.withColumnRenamed("side", "__side"))


def _usage_from_union(union: DataFrame) -> DataFrame:
    """One row per (battle, player, card): Player before Opponent, then earliest day, then lowest level."""
    ranked = union.withColumn(
        "__side", F.when(F.col("played_by") == "Player", F.lit(0)).otherwise(F.lit(1))
    ).drop("played_by")
    kept = first_by_packed_order(
        ranked,
        ["battle_id", "player_tag", "card_id"],
        [("__side", "flag"), ("snapshot_date", "date"), ("card_level", "int")],
    )
    return _usage(kept)


def _usage(kept: DataFrame) -> DataFrame:
    return kept.select(
        surrogate_key("battle_id", "player_tag", "card_id").alias("usage_key"),
        "battle_id",
        "player_tag",
        "card_id",
        "card_level",
        F.when(F.col("__side") == 0, F.lit("Player")).otherwise(F.lit("Opponent")).alias("played_by"),
        "snapshot_date",
    )


def player_card_usage(stg_player_cards_battle_log: DataFrame) -> DataFrame:
    """The 'Player' rows of the card usage fact, read straight from the team-side staging table.

    A key present on the team side always keeps its Player row in the fact, so
    queries about the log owner's side skip the two-sided deduplication.
    """
    return stg_player_cards_battle_log.select(
        surrogate_key("battle_id", "battle_player_tag", "battle_player_card_id").alias("usage_key"),
        "battle_id",
        F.col("battle_player_tag").alias("player_tag"),
        F.col("battle_player_card_id").alias("card_id"),
        F.col("battle_player_card_level").alias("card_level"),
        F.lit("Player").alias("played_by"),
        "snapshot_date",
    )


def fct_player_card_holdings(
    stg_player_cards: DataFrame, stg_player_support_card: DataFrame
) -> DataFrame:
    """Daily cards in each player's current deck and support slot (no deduplication)."""
    standard = stg_player_cards.select(
        "player_tag",
        F.col("player_card_id").alias("card_id"),
        "snapshot_date",
        F.col("player_card_level").alias("card_level"),
        F.lit("Standard").alias("card_type_category"),
    )
    support = stg_player_support_card.select(
        "player_tag",
        F.col("player_support_id").alias("card_id"),
        "snapshot_date",
        F.col("player_support_level").alias("card_level"),
        F.lit("Support").alias("card_type_category"),
    )
    both = standard.unionByName(support)
    return both.select(
        surrogate_key("player_tag", "card_id", "snapshot_date").alias("holding_key"),
        "player_tag",
        "card_id",
        "snapshot_date",
        "card_level",
        "card_type_category",
    )


def one_membership_per_day(stg_players: DataFrame, stg_clan_members: DataFrame) -> DataFrame:
    """Each player snapshot with at most one roster row of the same day.

    On the day a player switches clan both rosters list them; the roster of the
    profile's own clan wins, else the lowest clan tag.
    """
    m = stg_clan_members.select(
        F.col("member_tag").alias("_m_tag"),
        F.col("snapshot_date").alias("_m_date"),
        F.col("clan_tag").alias("_m_clan"),
        F.col("member_donations").alias("_m_donations"),
        F.col("member_donations_received").alias("_m_received"),
    )
    joined = stg_players.join(
        m,
        (stg_players["player_tag"] == m["_m_tag"]) & (stg_players["snapshot_date"] == m["_m_date"]),
        "left",
    )
    order = [
        F.when(F.col("_m_clan") == F.col("clan_tag"), F.lit(0)).otherwise(F.lit(1)),
        F.col("_m_clan").asc_nulls_last(),
    ]
    return deduplicate(joined, ["player_tag", "snapshot_date"], order, rest_nulls_last=False)


def fct_player_daily_stats(stg_players: DataFrame, stg_clan_members: DataFrame) -> DataFrame:
    """Per player and landing day: totals, weekly donations and day-over-day changes."""
    joined = one_membership_per_day(stg_players, stg_clan_members)
    with_deltas = snapshot_deltas(
        joined,
        "player_tag",
        "snapshot_date",
        {
            "daily_trophy_change": "player_trophies",
            "daily_wins": "player_wins",
            "daily_battles_played": "player_battle_count",
        },
    )
    with_donations = resetting_counter_deltas(
        with_deltas, "player_tag", "snapshot_date", "_m_donations", "estimated_daily_donations"
    )
    return with_donations.select(
        surrogate_key("player_tag", "snapshot_date").alias("daily_stats_key"),
        "player_tag",
        "clan_tag",
        "snapshot_date",
        F.col("player_trophies").alias("total_trophies"),
        F.col("player_wins").alias("total_wins"),
        F.col("_m_donations").alias("week_total_donations"),
        F.col("_m_received").alias("week_total_donations_received"),
        "estimated_daily_donations",
        "daily_trophy_change",
        "daily_wins",
        "daily_battles_played",
    )


# Reference SQL (DuckDB dialect) stating what the marts return. ------------------
# Each reads the staging or mart steps of the same names.


def _sk(*cols: str) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '{NULL_KEY_SENTINEL}')" for c in cols)
    return f"md5(concat_ws('-', {parts}))"


DIM_CARDS_SQL = """
SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY card_id ORDER BY card_type, card_name NULLS LAST, card_rarity NULLS LAST,
        card_max_level NULLS LAST, card_elixir_cost NULLS LAST, card_max_evolution_level NULLS LAST) AS __rn
    FROM (
        SELECT card_id, card_name, card_rarity, card_max_level, card_elixir_cost,
               card_max_evolution_level, 'Standard' AS card_type
        FROM stg_cards
        UNION ALL
        SELECT support_id, support_name, support_rarity, support_max_level, support_elixir_cost,
               support_max_evolution_level, 'Support'
        FROM stg_support_cards
    )
) WHERE __rn = 1
"""

DIM_PLAYERS_SQL = f"""
SELECT {", ".join(PLAYER_DIM_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY player_tag ORDER BY snapshot_date DESC) AS __rn
    FROM stg_players
) WHERE __rn = 1
"""

DIM_CLANS_SQL = f"""
SELECT {", ".join(CLAN_DIM_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY clan_tag ORDER BY snapshot_date DESC) AS __rn
    FROM stg_clans
) WHERE __rn = 1
"""

DIM_GAME_MODES_SQL = "SELECT DISTINCT game_mode_id, game_mode_name FROM stg_battle_info"

FCT_BATTLES_SQL = f"""
SELECT {_sk("battle_id", "player_tag")} AS battle_key, battle_id, player_tag, opp_tag, game_mode_id,
       snapshot_date, battle_time,
       CASE WHEN player_crowns > 3 THEN 3 ELSE coalesce(player_crowns, 0) END AS player_crowns,
       CASE WHEN opp_crowns > 3 THEN 3 ELSE coalesce(opp_crowns, 0) END AS opp_crowns,
       player_trophy_change, player_elixir_leaked, player_king_tower_hp, player_left_tower_hp,
       player_right_tower_hp, opp_king_tower_hp, opp_left_tower_hp, opp_right_tower_hp,
       CASE WHEN player_crowns > opp_crowns THEN 1 ELSE 0 END AS is_victory,
       CASE WHEN player_crowns = 3 THEN 1 ELSE 0 END AS is_three_crown_win,
       CASE WHEN opp_left_tower_hp = 0 THEN 1 ELSE 0 END AS destroyed_left_tower,
       CASE WHEN opp_right_tower_hp = 0 THEN 1 ELSE 0 END AS destroyed_right_tower,
       (CASE WHEN opp_left_tower_hp = 0 THEN 1 ELSE 0 END) + (CASE WHEN opp_right_tower_hp = 0 THEN 1 ELSE 0 END)
         + (CASE WHEN opp_king_tower_hp = 0 THEN 1 ELSE 0 END) AS total_towers_destroyed,
       player_king_tower_hp + player_left_tower_hp + player_right_tower_hp AS player_total_remaining_hp,
       opp_king_tower_hp + opp_left_tower_hp + opp_right_tower_hp AS opp_total_remaining_hp
FROM stg_battle_info
"""

FCT_CARDS_USAGE_SQL = f"""
SELECT {_sk("battle_id", "player_tag", "card_id")} AS usage_key, battle_id, player_tag, card_id,
       card_level, played_by, snapshot_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY battle_id, player_tag, card_id
        ORDER BY CASE WHEN played_by = 'Player' THEN 0 ELSE 1 END, snapshot_date NULLS LAST,
                 card_level NULLS LAST) AS __rn
    FROM (
        SELECT battle_id, battle_player_tag AS player_tag, battle_player_card_id AS card_id,
               battle_player_card_level AS card_level, 'Player' AS played_by, snapshot_date
        FROM stg_player_cards_battle_log
        UNION ALL
        SELECT battle_id, battle_opp_tag, battle_opp_card_id, battle_opp_card_level, 'Opponent', snapshot_date
        FROM stg_opp_cards_battle_log
    )
) WHERE __rn = 1
"""

FCT_PLAYER_CARD_HOLDINGS_SQL = f"""
SELECT {_sk("player_tag", "card_id", "snapshot_date")} AS holding_key, player_tag, card_id, snapshot_date,
       card_level, card_type_category
FROM (
    SELECT player_tag, player_card_id AS card_id, snapshot_date, player_card_level AS card_level,
           'Standard' AS card_type_category
    FROM stg_player_cards
    UNION ALL
    SELECT player_tag, player_support_id, snapshot_date, player_support_level, 'Support'
    FROM stg_player_support_card
)
"""

FCT_PLAYER_DAILY_STATS_SQL = f"""
WITH joined AS (
    SELECT * EXCLUDE (__rn) FROM (
        SELECT p.*, c.clan_tag AS m_clan, c.member_donations AS m_donations,
               c.member_donations_received AS m_received,
               row_number() OVER (
                   PARTITION BY p.player_tag, p.snapshot_date
                   ORDER BY CASE WHEN c.clan_tag = p.clan_tag THEN 0 ELSE 1 END, c.clan_tag NULLS LAST
               ) AS __rn
        FROM stg_players p
        LEFT JOIN stg_clan_members c ON p.player_tag = c.member_tag AND p.snapshot_date = c.snapshot_date
    ) WHERE __rn = 1
)
SELECT {_sk("player_tag", "snapshot_date")} AS daily_stats_key, player_tag, clan_tag, snapshot_date,
       player_trophies AS total_trophies, player_wins AS total_wins,
       m_donations AS week_total_donations, m_received AS week_total_donations_received,
       CAST(CASE WHEN coalesce(m_donations, 0)
                      < lag(coalesce(m_donations, 0), 1, 0) OVER (PARTITION BY player_tag ORDER BY snapshot_date)
            THEN coalesce(m_donations, 0)
            ELSE coalesce(m_donations, 0)
                 - lag(coalesce(m_donations, 0), 1, 0) OVER (PARTITION BY player_tag ORDER BY snapshot_date)
       END AS INTEGER) AS estimated_daily_donations,
       CAST(player_trophies - lag(player_trophies, 1, player_trophies)
            OVER (PARTITION BY player_tag ORDER BY snapshot_date) AS INTEGER) AS daily_trophy_change,
       CAST(player_wins - lag(player_wins, 1, player_wins)
            OVER (PARTITION BY player_tag ORDER BY snapshot_date) AS INTEGER) AS daily_wins,
       CAST(player_battle_count - lag(player_battle_count, 1, player_battle_count)
            OVER (PARTITION BY player_tag ORDER BY snapshot_date) AS INTEGER) AS daily_battles_played
FROM joined
"""
