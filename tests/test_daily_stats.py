"""Day-over-day measures of one player, and the one-roster-per-day rule."""

from __future__ import annotations

import datetime as dt

from arenalake.plans.warehouse import Warehouse
from tests import builders as b


def _docs(spark, player_rows, clan_rows):
    return {
        "players": b.players(spark, player_rows),
        "clans": b.clans(spark, clan_rows),
        "battle_logs": b.logs(spark, []),
        "catalog": b.catalog(spark, [(26000000, "card0", "common", 14, 3, None)]),
    }


def test_worked_deltas(spark):
    # day, trophies, weekly donations (None: not on a roster)
    days = [(1, 5000, 40), (2, 5030, 100), (5, 4990, 10), (6, None, None), (7, 5010, 25)]
    player_rows = [b.player("#P", (2026, 11, d), trophies=t) for d, t, _ in days]
    clan_rows = [b.clan("#C1", (2026, 11, d), [("#P", don)]) for d, _, don in days if don is not None]
    stats = Warehouse.from_documents(spark, _docs(spark, player_rows, clan_rows)).fct_player_daily_stats
    got = [
        (r.snapshot_date.day, r.daily_trophy_change, r.estimated_daily_donations)
        for r in stats.orderBy("snapshot_date").collect()
    ]
    assert got == [(1, 0, 40), (2, 30, 60), (5, -40, 10), (6, None, 0), (7, None, 25)]


def test_player_on_two_rosters_keeps_the_profile_clan(spark):
    day = (2026, 11, 2)
    player_rows = [b.player("#P", day, clan="#Z")]
    clan_rows = [b.clan("#A", day, [("#P", 5)]), b.clan("#Z", day, [("#P", 7)])]
    stats = Warehouse.from_documents(spark, _docs(spark, player_rows, clan_rows)).fct_player_daily_stats
    rows = stats.collect()
    assert len(rows) == 1 and rows[0].week_total_donations == 7
    assert rows[0].snapshot_date == dt.date(2026, 11, 2)


def test_without_profile_clan_the_lowest_clan_tag_wins(spark):
    day = (2026, 11, 2)
    player_rows = [b.player("#P", day, clan=None)]
    clan_rows = [b.clan("#B", day, [("#P", 5)]), b.clan("#A", day, [("#P", 7)])]
    stats = Warehouse.from_documents(spark, _docs(spark, player_rows, clan_rows)).fct_player_daily_stats
    assert [r.week_total_donations for r in stats.collect()] == [7]
