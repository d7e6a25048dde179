"""Win-rate breaks and field fill equal brute-force counts; sessions and schedules hold at their edges."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from arenalake.plans import battles, drift, jobs
from arenalake.sources.raw import read_table


def _cost(games: int, wins: int) -> float:
    return -sum(x * math.log(x / games) for x in (wins, games - wins) if x)


def test_stretches_match_all_divisions():
    rng = random.Random(3)
    for _ in range(60):
        days = rng.randint(1, 9)
        games = [rng.randint(1, 60) for _ in range(days)]
        wins = [min(g, round(g * rng.choice([0.1, 0.5, 0.9, rng.random()]))) for g in games]
        found = []
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, days), n) for n in range(days)):
            edges = [0, *cuts, days]
            cost = sum(_cost(sum(games[a:b]), sum(wins[a:b])) for a, b in itertools.pairwise(edges)) + 5 * len(cuts)
            found.append((round(cost, 9), len(cuts), edges[:-1]))
        assert battles.best_stretches(np.array(games), np.array(wins)) == min(found)[2]


def test_card_trend_breaks_covers_all_games(spark, data_dir):
    rows = jobs.card_trend_breaks(spark, f"{data_dir}/odd").collect()
    assert rows and all(r.from_date <= r.to_date and 0 <= r.wins <= r.games for r in rows)
    for _, own in itertools.groupby(sorted(rows), key=lambda r: r.card_id):
        own = list(own)
        assert all(a.to_date < b.from_date for a, b in itertools.pairwise(own))


def test_sessions_and_schedule_at_their_edges(spark):
    start = dt.datetime(2026, 11, 2, 23, 50)
    minutes = [0, 30, 30, 61, 62]  # a pause of just 30 minutes belongs to the session, 31 minutes end it
    rows = [("#P", start + dt.timedelta(minutes=m), f"b{i}", 0, c, -5) for i, (m, c) in enumerate(zip(minutes, [1, 1, None, 2, 0]))]
    rows += [("#Q", start + dt.timedelta(microseconds=i), f"q{i}", 1, 0, None) for i in range(25)] + [(None, start, "n", 1, 0, 1)]
    table = spark.createDataFrame(
        rows, "player_tag string, battle_time timestamp_ntz, battle_id string, player_crowns int, opp_crowns int, player_trophy_change int"
    )
    found = sorted(tuple(r) for r in battles.play_sessions(table).collect())
    at = [start + dt.timedelta(minutes=m) for m in minutes]
    assert found[:2] == [("#P", at[0], at[2], 3, 0, 2, 2, -15), ("#P", at[3], at[4], 2, 0, 1, 1, -10)]
    assert found[2][3:] == (25, 25, 0, 0, None)
    assert {tuple(r) for r in battles.fetch_schedule(table).collect()} == {("#P", 5, None, 1), ("#Q", 25, 1, 86400)}


def _fill(value, name, found):
    """Count fields in one value, as plain Python objects."""
    for item in value if isinstance(value, list) else [value]:
        if isinstance(item, list):
            _fill(item, name, found)
        elif isinstance(item, dict):
            found[name, None] = found.get((name, None), 0) + 1
            for key, inner in item.items():
                found[f"{name}.{key}", name] = found.get((f"{name}.{key}", name), 0) + (inner is not None)
                _fill(inner, f"{name}.{key}", found)


@pytest.mark.parametrize("table", ["battle_logs", "player_profiles", "clan_profiles"])
def test_field_fill_matches_plain_counts(spark, data_dir, table):
    documents = read_table(spark, f"{data_dir}/odd", table)
    days: dict = {}
    for row in documents.collect():
        values = row.asDict(recursive=True)
        day = dt.date(values["year"], values["month"], values["day"])
        rows, found = days.setdefault(day, ([0], {}))
        rows[0] += 1
        for name, value in values.items():
            if name not in drift.STORAGE_COLUMNS:
                found[name, ""] = found.get((name, ""), 0) + (value is not None)
                _fill(value, name, found)
    names = {key for _, found in days.values() for key in found if key[1] is not None}
    result = {(r.snapshot_date, r.field): (r.objects, r.filled) for r in drift.field_fill(documents).collect()}
    expected = {
        (day, name): (rows[0] if around == "" else found.get((around, None), 0), found.get((name, around), 0))
        for day, (rows, found) in days.items()
        for name, around in names
    }
    assert result == expected


def test_fields_that_vanish_and_appear(spark):
    rows = [(2026, 11, 2, {"old": "1"}), (2026, 11, 2, None), (2026, 11, 3, {"new": "1"}), (2026, 11, 4, {"new": None})]
    table = spark.createDataFrame(rows, "year int, month int, day int, clan map<string,string>")
    found = {(r.field, r.snapshot_date.day): (r.objects, r.filled, r.change) for r in drift.raw_field_drift({"player": table}).collect()}
    assert found["clan.old", 2] == (1, 1, None) and found["clan.old", 3] == (1, 0, "vanished") and found["clan.old", 4] == (1, 0, None)
    assert found["clan.new", 3] == (1, 1, "appeared") and found["clan.new", 4] == (1, 0, "vanished") and found["clan", 2] == (2, 1, None)
