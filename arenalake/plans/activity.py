"""How busy the game was in every minute, hour or day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.operators.reshape import date_spine, slugify
from arenalake.sources.storage import ensure_checkpoint_dir

SHOWN_MODES = ("Ladder", "Ranked Ascent", "Training Match")
_UNITS = {"minute": dt.timedelta(minutes=1), "hour": dt.timedelta(hours=1), "day": dt.timedelta(days=1)}


def activity(
    stg_battle_info: DataFrame,
    unit: str = "hour",
    modes: tuple[str, ...] = SHOWN_MODES,
    trailing: int | None = None,
    until: dt.date | None = None,
) -> DataFrame:
    """Different battles and players per ``unit``, quiet ones included, and players of chosen game modes.

    The rows run from the first battle to the last. With ``trailing`` they begin
    that many units before ``until`` and end with that day.
    """
    spark = stg_battle_info.sparkSession
    player = F.col("player_tag")
    counts = {"battles": F.count_distinct("battle_id"), "players": F.count_distinct(player)}
    for mode in modes:
        counts[slugify(f"players_{mode}")] = F.count_distinct(F.when(F.col("game_mode_name") == mode, player))
    played = (
        stg_battle_info.where(F.col("battle_time").isNotNull())
        .groupBy(F.date_trunc(unit, "battle_time").cast("timestamp_ntz").alias(unit))
        .agg(*[c.alias(name) for name, c in counts.items()])
    )
    ensure_checkpoint_dir(spark)
    played = played.checkpoint()  # one row per unit, read for the bounds and for the result
    if trailing is None:
        first, last = played.agg(F.min(unit), F.max(unit)).first()
        if first is None:
            return played
        start, end = first, last + _UNITS[unit]
    else:
        midnight = dt.datetime.combine(until, dt.time())
        start, end = midnight - trailing * _UNITS[unit], midnight + _UNITS["day"]
    periods = date_spine(spark, unit, start, end).select(F.col("date_period").cast("timestamp_ntz").alias(unit))
    return periods.join(played, unit, "left").fillna(0, list(counts))


# Reference SQL (DuckDB dialect) of the hourly activity. -------------------------

HOURLY_ACTIVITY_SQL = """
WITH battles AS (
    SELECT date_trunc('hour', battle_time) AS hour, battle_id, player_tag, game_mode_name
    FROM stg_battle_info WHERE battle_time IS NOT NULL
), hours AS (
    SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM battles
)
SELECT h.hour, count(DISTINCT battle_id) AS battles, count(DISTINCT player_tag) AS players,
       count(DISTINCT player_tag) FILTER (game_mode_name = 'Ladder') AS players_ladder,
       count(DISTINCT player_tag) FILTER (game_mode_name = 'Ranked Ascent') AS players_ranked_ascent,
       count(DISTINCT player_tag) FILTER (game_mode_name = 'Training Match') AS players_training_match
FROM hours h LEFT JOIN battles b ON b.hour = h.hour GROUP BY 1
"""
