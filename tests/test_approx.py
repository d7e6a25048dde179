"""Approximate and learned queries against brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from arenalake.plans import jobs
from arenalake.plans.warehouse import Warehouse


def test_distinct_opponents_within_bounds_of_exact(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = {r.player_tag: (r.rows_seen, r.approx_opponents) for r in jobs.approx_distinct_opponents(spark, folder).collect()}
    battles = Warehouse.from_payload_tables(spark, folder).fct_battles.where(F.col("player_tag").isNotNull())
    rows = battles.select("player_tag", "opp_tag").collect()
    exact: dict[str, set] = {}
    seen: dict[str, int] = {}
    for r in rows:
        seen[r.player_tag] = seen.get(r.player_tag, 0) + 1
        if r.opp_tag is not None:
            exact.setdefault(r.player_tag, set()).add(r.opp_tag)
    assert set(approx) == set(seen)
    for tag, (n, est) in approx.items():
        truth = len(exact.get(tag, ()))
        assert n == seen[tag]
        if truth <= 100:
            assert est == truth
        else:
            assert abs(est - truth) <= 0.05 * truth


def test_trophy_quantiles_rank_within_one_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = jobs.approx_trophy_quantiles(spark, folder).collect()
    players = Warehouse.from_payload_tables(spark, folder).stg_players.where(F.col("player_trophies").isNotNull())
    by_day: dict = {}
    for r in players.select("snapshot_date", "player_trophies").collect():
        by_day.setdefault(r.snapshot_date, []).append(r.player_trophies)
    assert {r.snapshot_date for r in got} == set(by_day)
    for r in got:
        values = sorted(by_day[r.snapshot_date])
        n = len(values)
        assert r.n_players == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_outcome_model_scores_every_later_battle(spark, data_dir):
    out = jobs.battle_outcome_model(spark, f"{data_dir}/sf0.01").collect()
    assert out
    assert all(0.0 <= r.win_probability <= 1.0 for r in out)
    assert all(r.predicted_victory == (1 if r.win_probability > 0.5 else 0) for r in out)
