"""What battles in time order tell: sittings, fetch schedules, clan against clan, and shifts in win rates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalake.plans.analytics import cards_with_battles

SESSION_GAP_MINUTES = 30
LOG_BATTLES = 25
BREAK_PENALTY = 5.0


def play_sessions(stg_battle_info: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each player's sittings: battles that start at most ``gap_minutes`` after the one before.

    The windows share one sort of a player's battles, and a sitting's streaks
    are added up in two steps, so nothing is collected into lists.
    """
    order = Window.partitionBy("player_tag").orderBy("battle_time", "battle_id")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lost = F.coalesce(F.col("player_crowns") < F.col("opp_crowns"), F.lit(False))
    pause = F.timestamp_diff("MICROSECOND", F.lag("battle_time").over(order), F.col("battle_time"))
    battles = (
        stg_battle_info.where(F.col("player_tag").isNotNull() & F.col("battle_time").isNotNull())
        .withColumn("lost", lost.cast("long"))
        .withColumn("opens", F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True)).cast("long"))
        .withColumn("session", F.sum("opens").over(running))
        .withColumn("streak", F.sum(1 - F.col("lost")).over(running))  # the same for losses in succession
    )
    streaks = battles.groupBy("player_tag", "session", "streak").agg(
        F.min("battle_time").alias("first"),
        F.max("battle_time").alias("last"),
        F.count("*").alias("battles"),
        F.count_if(F.col("player_crowns") > F.col("opp_crowns")).alias("wins"),
        F.sum("lost").alias("losses"),
        F.sum("player_trophy_change").alias("trophies"),
    )
    return streaks.groupBy("player_tag", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("battles").alias("battles"),
        F.sum("wins").alias("wins"),
        F.sum("losses").alias("losses"),
        F.max("losses").alias("longest_losing_streak"),
        F.sum("trophies").alias("trophy_change"),
    ).drop("session")


def fetch_schedule(stg_battle_info: DataFrame, log_battles: int = LOG_BATTLES) -> DataFrame:
    """How often a day each player's log must be fetched, from the shortest time in which it ever filled up."""
    order = Window.partitionBy("player_tag").orderBy("battle_time")
    first = F.lag("battle_time", log_battles - 1).over(order)
    fills = stg_battle_info.where(F.col("player_tag").isNotNull() & F.col("battle_time").isNotNull()).select(
        "player_tag", F.timestamp_diff("SECOND", first, F.col("battle_time")).alias("seconds")
    )
    fill = F.greatest(F.col("fill_seconds"), F.when(F.col("fill_seconds").isNotNull(), F.lit(1)))
    return (
        fills.groupBy("player_tag")
        .agg(F.count("*").alias("battles"), F.min("seconds").alias("fill_seconds"))
        .withColumn("fill_seconds", fill.cast("long"))
        .withColumn("fetches_per_day", F.coalesce(F.ceil(F.lit(86400) / F.col("fill_seconds")), F.lit(1)).cast("int"))
    )


def clan_battle_record(fct_battles: DataFrame, player_history: DataFrame) -> DataFrame:
    """How each clan's players fare against those of every other clan, by the clans of the battle's day.

    A player's versions are one row, so both joins are on the tag alone and
    never multiply battles. An opponent who is in a tenth of all battles is a
    skewed key of the second join's large side, which Spark splits.
    """
    version = F.struct("valid_from", "clan_tag")
    clans = player_history.groupBy("player_tag").agg(F.array_sort(F.collect_list(version)).alias("versions"))

    def clan_of_day(versions: str):
        until = F.filter(versions, lambda v: v["valid_from"] <= F.col("played"))
        return F.try_element_at(until, F.lit(-1))["clan_tag"]

    battles = fct_battles.where(F.col("battle_time").isNotNull()).select(
        "player_tag", "opp_tag", "is_victory", F.to_date("battle_time").alias("played")
    )
    own = battles.join(clans, "player_tag").withColumn("clan_tag", clan_of_day("versions")).where("clan_tag IS NOT NULL")
    facing = own.drop("versions").join(clans.withColumnRenamed("player_tag", "opp_tag"), "opp_tag", "left")
    return (
        facing.withColumn("opp_clan_tag", clan_of_day("versions"))
        .groupBy("clan_tag", "opp_clan_tag", "player_tag")
        .agg(F.count("*").alias("battles"), F.sum("is_victory").alias("wins"))
        .groupBy("clan_tag", "opp_clan_tag")
        .agg(F.sum("battles").alias("battles"), F.count("*").alias("players"), F.sum("wins").alias("wins"))
        .withColumn("win_rate", F.col("wins") / F.col("battles"))
    )


def best_stretches(games: np.ndarray, wins: np.ndarray, penalty: float = BREAK_PENALTY) -> list[int]:
    """Where to cut a series of days so that each stretch has one win rate: the first day of every stretch.

    A stretch costs the negative log-likelihood of its results, and every cut
    ``penalty``. Costs equal to nine decimals go to fewer, then earlier cuts.
    """
    all_games, all_wins = (np.concatenate(([0], np.cumsum(c))) for c in (games, wins))
    best: list[tuple[float, tuple[int, ...]]] = [(-penalty, ())]
    costs = np.empty(len(games) + 1)
    costs[0] = -penalty
    for end in range(1, len(games) + 1):
        n, w = all_games[end] - all_games[:end], all_wins[end] - all_wins[:end]
        likelihood = sum(x * np.log(np.where(x > 0, x, 1) / n) for x in (w, n - w))
        total = costs[:end] + penalty - likelihood
        close = np.flatnonzero(np.round(total, 9) == np.round(total.min(), 9))
        cuts = min(((*best[begin][1], int(begin)) for begin in close), key=lambda c: (len(c), c))
        costs[end] = total[cuts[-1]]
        best.append((costs[end], cuts))
    return list(best[-1][1])


def card_trend_breaks(player_card_usage: DataFrame, fct_battles: DataFrame, penalty: float = BREAK_PENALTY) -> DataFrame:
    """Stretches of days over which each card's win rate stayed the same.

    The battles are reduced to one row per card and date first; a card's series
    is as long as the calendar, and each is divided in one task of its own.
    """
    results = fct_battles.where(F.col("battle_time").isNotNull()).select(
        "battle_id", "player_tag", F.to_date("battle_time").alias("played"), "is_victory"
    )
    days = (
        cards_with_battles(player_card_usage, results)
        .where(F.col("card_id").isNotNull())
        .groupBy("card_id", "played")
        .agg(F.count("*").alias("games"), F.sum("is_victory").cast("long").alias("wins"))
    )

    def divide(card: pd.DataFrame) -> pd.DataFrame:
        card = card.sort_values("played")
        starts = best_stretches(card["games"].to_numpy(), card["wins"].to_numpy(), penalty)
        stretch = np.searchsorted(starts, np.arange(len(card)), side="right")
        found = card.groupby(stretch).agg(
            card_id=("card_id", "first"), from_date=("played", "first"), to_date=("played", "last"), games=("games", "sum"), wins=("wins", "sum")
        )
        return found.assign(win_rate=found["wins"] / found["games"])

    kind = days.schema["card_id"].dataType.simpleString()
    return days.groupBy("card_id").applyInPandas(
        divide, f"card_id {kind}, from_date date, to_date date, games long, wins long, win_rate double"
    )


# Reference SQL (DuckDB dialect) over the staging and fact tables. ---------------

PLAY_SESSIONS_SQL = """
WITH b AS (
    SELECT *, lag(battle_time) OVER (PARTITION BY player_tag ORDER BY battle_time, battle_id) AS before
    FROM stg_battle_info WHERE player_tag IS NOT NULL AND battle_time IS NOT NULL
), s AS (
    SELECT *, count(*) FILTER (before IS NULL OR battle_time > before + INTERVAL 30 MINUTE)
        OVER (PARTITION BY player_tag ORDER BY battle_time, battle_id ROWS UNBOUNDED PRECEDING) AS session FROM b
), grouped AS (
    SELECT player_tag, min(battle_time) AS session_start, max(battle_time) AS session_end, count(*) AS battles,
           count(*) FILTER (player_crowns > opp_crowns) AS wins, count(*) FILTER (player_crowns < opp_crowns) AS losses,
           string_agg(CASE WHEN player_crowns < opp_crowns THEN 'L' ELSE '-' END, '' ORDER BY battle_time, battle_id) AS results,
           CAST(sum(player_trophy_change) AS BIGINT) AS trophy_change
    FROM s GROUP BY player_tag, session
)
SELECT player_tag, session_start, session_end, battles, wins, losses,
       CAST(list_max(list_transform(string_split(results, '-'), lambda x: length(x))) AS BIGINT) AS longest_losing_streak,
       trophy_change
FROM grouped
"""

FETCH_SCHEDULE_SQL = """
WITH b AS (
    SELECT player_tag, battle_time, row_number() OVER (PARTITION BY player_tag ORDER BY battle_time, battle_id) AS n
    FROM stg_battle_info WHERE player_tag IS NOT NULL AND battle_time IS NOT NULL
), fills AS (
    SELECT l.player_tag, min(greatest(1, floor(epoch_us(l.battle_time) / 1e6 - epoch_us(f.battle_time) / 1e6))) AS seconds
    FROM b f JOIN b l ON f.player_tag = l.player_tag AND l.n = f.n + 24 GROUP BY 1
)
SELECT player_tag, count(*) AS battles, CAST(any_value(seconds) AS BIGINT) AS fill_seconds,
       CAST(coalesce(ceil(86400 / any_value(seconds)), 1) AS INTEGER) AS fetches_per_day
FROM b LEFT JOIN fills USING (player_tag) GROUP BY 1
"""

CLAN_BATTLE_RECORD_SQL = """
SELECT p.clan_tag, o.clan_tag AS opp_clan_tag, count(*) AS battles, count(DISTINCT b.player_tag) AS players,
       CAST(sum(is_victory) AS BIGINT) AS wins, sum(is_victory) / count(*) AS win_rate
FROM fct_battles b
JOIN player_history p ON p.player_tag = b.player_tag AND CAST(battle_time AS DATE) >= p.valid_from
    AND (p.valid_to IS NULL OR CAST(battle_time AS DATE) < p.valid_to)
LEFT JOIN player_history o ON o.player_tag = b.opp_tag AND CAST(battle_time AS DATE) >= o.valid_from
    AND (o.valid_to IS NULL OR CAST(battle_time AS DATE) < o.valid_to)
WHERE p.clan_tag IS NOT NULL
GROUP BY 1, 2
"""
