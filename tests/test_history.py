"""Changes between landing days: names, rosters, missed battles, missing documents and weekly records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from arenalake.plans import activity, jobs
from arenalake.plans.warehouse import Warehouse
from tests import builders as b


def _day(d: int) -> dt.date:
    return dt.date(2026, 11, d)


def _warehouse(spark, players=(), clans=(), logs=()):
    return Warehouse.from_documents(
        spark,
        {
            "players": b.players(spark, list(players)),
            "clans": b.clans(spark, list(clans)),
            "battle_logs": b.logs(spark, list(logs)),
            "catalog": b.catalog(spark, [(26000000, "card0", "common", 14, 3, None)]),
        },
    )


def test_weekly_records_equal_the_weekly_summary(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    jobs.player_records(spark, folder).collect()
    found = {r.player_tag: r for r in jobs.player_records(spark, folder).collect()}  # archived again
    weeks: dict[str, list] = {}
    for r in jobs.player_weekly_summary(spark, folder).collect():
        weeks.setdefault(r.player_tag, []).append(r)
    assert found.keys() == weeks.keys()
    for tag, rows in weeks.items():
        best = min(rows, key=lambda r: (r.wins is None, -(r.wins or 0), r.week_start))
        wins = [r.wins for r in rows if r.wins is not None]
        trophies = [r.closing_trophies for r in rows if r.closing_trophies is not None]
        expected = (tag, len(rows), sum(wins) if wins else None, best.week_start, best.wins, max(trophies, default=None))
        assert tuple(found[tag]) == expected


def test_trailing_activity_by_day(spark):
    logs = [b.battle("#P", "20261103T101500.000Z", [b.side("#P", 1)], [b.side("#Q")])]
    info = _warehouse(spark, logs=logs).stg_battle_info
    days = activity.activity(info, "day", ("Ladder",), trailing=2, until=_day(4)).orderBy("day").collect()
    assert [(r.day.day, r.battles, r.players_ladder) for r in days] == [(2, 0, 0), (3, 1, 1), (4, 0, 0)]
    assert activity.activity(info.where(F.lit(False))).count() == 0
