"""Worked cases for rates and weekly trends. All battles here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from arenalake.plans import analytics


def test_win_rates_are_rounded_once(spark):
    cases = {(100_051, 300_003): "33.3", (23, 80): "28.8", (1, 8): "12.5", (0, 7): "0.0", (7, 7): "100.0", (1, 2000): "0.1"}
    rows = spark.createDataFrame([(*c, e) for c, e in cases.items()], "wins long, games long, expected string")
    found = rows.select("expected", analytics._percent_1dp(F.col("wins"), F.col("games")).cast("string")).collect()
    assert all(r[0] == r[1] for r in found)


def test_card_win_rate_counts_the_owner_side(spark):
    usage = [(f"b{i}", "#A", 1, "Player") for i in range(8)] + [("b0", "#B", 1, "Opponent"), ("b0", "#A", 2, "Player")]
    battles = [(f"b{i}", "#A", int(i < 3)) for i in range(8)]
    found = analytics.card_win_rate(
        spark.createDataFrame(usage, "battle_id string, player_tag string, card_id int, played_by string"),
        spark.createDataFrame(battles, "battle_id string, player_tag string, is_victory int"),
        spark.createDataFrame([(1, "Knight", 3), (2, "Rare", 1)], "card_id int, card_name string, card_elixir_cost int"),
    ).collect()
    assert [(r.card_name, r.total_games, str(r.win_rate_pct)) for r in found] == [("Knight", 8, "37.5")]


def test_daily_leaderboard_shows_the_latest_day(spark):
    days = [("#A", dt.date(2026, 1, 1), 9, 1, 1), ("#A", dt.date(2026, 1, 2), 5, 2, -4), ("#B", dt.date(2026, 1, 2), 7, 0, None)]
    stats = spark.createDataFrame(
        days, "player_tag string, snapshot_date date, total_trophies int, daily_wins int, daily_trophy_change int"
    )
    names = spark.createDataFrame([("#A", "Ann"), ("#B", "Bo")], "player_tag string, player_name string")
    assert [tuple(r) for r in analytics.daily_leaderboard(stats, names).collect()] == [("Bo", 7, 0, None), ("Ann", 5, 2, -4)]


def test_card_trend_compares_neighbouring_weeks(spark):
    monday = dt.datetime(2026, 1, 5)
    # card 1 is played in weeks 0, 2 and 3; the mode has battles in weeks 0 to 3 and 5
    battles = [(f"{week}-{i}", "#A", 7, int(i == 0), monday + dt.timedelta(weeks=week)) for week in (0, 1, 2, 3, 5) for i in range(4)]
    usage = [("0-0", 1), ("0-1", 1), ("2-0", 1), ("3-0", 1), ("3-1", 1), ("3-2", 1)]
    trend = analytics.card_meta_trend(
        spark.createDataFrame([(b, "#A", c) for b, c in usage], "battle_id string, player_tag string, card_id int"),
        spark.createDataFrame(battles, "battle_id string, player_tag string, game_mode_id int, is_victory int, battle_time timestamp_ntz"),
    )
    found = {(r.week_start - monday.date()).days // 7: r for r in trend.collect()}
    assert {w: (r.games, r.play_rate, r.play_rate_change) for w, r in found.items()} == {
        0: (2, 0.5, None),
        1: (0, 0.0, -0.5),
        2: (1, 0.25, 0.25),
        3: (3, 0.75, 0.5),
    }
    assert found[1].win_rate is None and found[2].win_rate_change is None
    assert round(found[3].win_rate_change, 6) == round(1 / 3 - 1, 6)
