"""Battle measures, battle identity and card usage on hand-made battle logs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from arenalake.operators import flatten as fl
from arenalake.plans import analytics as an
from arenalake.plans.warehouse import Warehouse
from tests import builders as b

EMPTY_CATALOG_ITEMS = [(26000000 + i, f"card{i}", "common", 14, 3, None) for i in range(10)]


def _warehouse(spark, log_rows, items=EMPTY_CATALOG_ITEMS):
    docs = {
        "players": b.players(spark, [b.player("#A", (2026, 11, 2))]),
        "clans": b.clans(spark, [b.clan("#C1", (2026, 11, 2), [("#A", 1)])]),
        "battle_logs": b.logs(spark, log_rows),
        "catalog": b.catalog(spark, items),
    }
    return Warehouse.from_documents(spark, docs)


def test_battle_measures_worked_cases(spark):
    # crowns in, opponent king HP, opponent side towers -> expected outputs
    cases = [
        ((1, 0), 4000, [1500], (1, 0, 1, 0, 1, 5500)),
        ((3, 1), 0, None, (3, 1, 1, 1, 3, 0)),
        ((3, 0), None, None, (3, 0, 1, 1, 2, None)),
        ((4, 3), 0, [], (3, 3, 1, 0, 3, 0)),
        ((3, 3), 0, [], (3, 3, 0, 1, 3, 0)),
        ((1, None), 4000, [900, 800], (1, 0, 0, 0, 0, 5700)),
    ]
    rows = []
    for i, ((pc, oc), king, towers, _) in enumerate(cases):
        rows.append(
            b.battle(
                "#A",
                f"20261101T1200{i:02d}.000Z",
                [b.side("#A", crowns=pc)],
                [b.side(f"#O{i}", crowns=oc, king=king, towers=towers)],
            )
        )
    fb = _warehouse(spark, rows).fct_battles.orderBy("battle_time").collect()
    assert len(fb) == len(cases)
    for row, (_, _, _, expected) in zip(fb, cases):
        got = (
            row.player_crowns,
            row.opp_crowns,
            row.is_victory,
            row.is_three_crown_win,
            row.total_towers_destroyed,
            row.opp_total_remaining_hp,
        )
        assert got == expected


def test_battle_id_is_the_same_from_both_logs_and_usage_counts_both(spark):
    a_cards = [(26000000 + i, f"card{i}", 11) for i in range(8)]
    b_cards = [(26000000 + i, f"card{i}", 11) for i in range(1, 9)]
    t = "20261101T120000.000Z"
    rows = [
        b.battle("#A", t, [b.side("#A", 1, cards=a_cards)], [b.side("#B", 0, cards=b_cards)]),
        b.battle("#B", t, [b.side("#B", 0, cards=b_cards)], [b.side("#A", 1, cards=a_cards)]),
    ]
    w = _warehouse(spark, rows)
    ids = {r.battle_id for r in fl.identify_battles(b.logs(spark, rows)).collect()}
    assert len(ids) == 1
    assert w.fct_battles.count() == 2
    usage = w.fct_cards_usage.collect()
    assert len(usage) == 16 and {r.played_by for r in usage} == {"Player"}
    # card0 was only played by A: counted once per battle row on the battle id alone ...
    rate = an.card_win_rate(w.fct_cards_usage, w.fct_battles, w.dim_cards, more_than=0)
    card0 = rate.where(F.col("card_name") == "card0").first()
    assert card0.total_games == 2 and float(card0.win_rate_pct) == 50.0
    # ... and once, with A's own outcome, per side.
    per_side = an.card_win_rate_per_side(w.fct_cards_usage, w.fct_battles, w.dim_cards, more_than=0)
    card0 = per_side.where(F.col("card_name") == "card0").first()
    assert card0.total_games == 1 and float(card0.win_rate_pct) == 100.0


def test_log_fetched_on_two_days_keeps_the_first_day(spark):
    t = "20261101T120000.000Z"
    rows = [
        b.battle("#A", t, [b.side("#A", 1)], [b.side("#B", 0)], day=(2026, 11, 3)),
        b.battle("#A", t, [b.side("#A", 1)], [b.side("#B", 0)], day=(2026, 11, 2)),
    ]
    fb = _warehouse(spark, rows).fct_battles.collect()
    assert len(fb) == 1 and fb[0].snapshot_date == dt.date(2026, 11, 2)


def test_two_against_two_gives_one_battle_row_and_32_usage_rows(spark):
    def cards(base):
        return [(base + i, f"c{base + i}", 11) for i in range(8)]

    rows = [
        b.battle(
            "#A",
            "20261101T120000.000Z",
            [b.side("#A", 1, cards=cards(26000000)), b.side("#A2", 1, cards=cards(26000100))],
            [b.side("#B", 0, cards=cards(26000200)), b.side("#B2", 0, cards=cards(26000300))],
        )
    ]
    w = _warehouse(spark, rows)
    assert w.fct_battles.count() == 1
    assert w.fct_cards_usage.count() == 32


def test_elixir_rounds_half_to_even_and_empty_team_gives_nulls(spark):
    rows = [
        b.battle("#A", f"20261101T12000{i}.000Z", [b.side("#A", elixir=e)], [b.side("#B")])
        for i, e in enumerate([2.5, 2.7, 3.5])
    ]
    rows.append(b.battle("#A", "20261101T130000.000Z", [], [b.side("#B")]))
    stg = _warehouse(spark, rows).stg_battle_info
    leaked = [r.player_elixir_leaked for r in stg.where(F.col("player_tag").isNotNull()).orderBy("battle_time").collect()]
    assert leaked == [2, 3, 4]
    empty = stg.where(F.col("player_tag").isNull()).collect()
    assert len(empty) == 1 and empty[0].player_crowns is None and empty[0].player_left_tower_hp == 0


def test_battle_time_accepts_both_forms_and_nothing_else(spark):
    times = ["20261103T141522.000Z", "2026-11-03T14:15:22.000Z", "2026-11-03 14:15:22", "20261340T141522.000Z"]
    rows = [b.battle("#A", t, [b.side("#A")], [b.side(f"#B{i}")]) for i, t in enumerate(times)]
    got = {r.opp_tag: r.battle_time for r in _warehouse(spark, rows).stg_battle_info.collect()}
    assert got["#B0"] == got["#B1"] == dt.datetime(2026, 11, 3, 14, 15, 22)
    assert got["#B2"] is None and got["#B3"] is None


def test_usage_fact_from_landing_equals_the_staged_composition(spark, data_dir):
    from arenalake.plans import marts as mt

    w = Warehouse.from_payload_tables(spark, f"{data_dir}/odd")
    staged = mt.fct_cards_usage(w.stg_player_cards_battle_log, w.stg_opp_cards_battle_log)
    assert staged.exceptAll(w.fct_cards_usage).count() == 0
    assert w.fct_cards_usage.exceptAll(staged).count() == 0
    player_rows = w.fct_cards_usage.where(F.col("played_by") == "Player")
    assert player_rows.exceptAll(w.player_card_usage).count() == 0
    assert w.player_card_usage.exceptAll(player_rows).count() == 0


def test_cards_are_kept_per_hand_without_a_shuffle_of_single_cards(spark):
    # Made-up logs: a battle seen again next day with other levels, in the opponent's log, and with a card listed twice.
    cards = [(1, "a", 9), (1, "a", 7), (2, "b", None), (None, None, 3)]
    later = [(1, "a", 5), (3, "c", 4), (2, "b", 6)]
    time = "20261101T120000.000Z"
    wh = _warehouse(
        spark,
        [
            b.battle("#A", time, [b.side("#A", cards=later)], [b.side("#B", cards=cards)], day=(2026, 11, 3)),
            b.battle("#A", time, [b.side("#A", cards=cards)], [b.side("#B", cards=later)]),
            b.battle("#B", time, [b.side("#B", cards=later)], [b.side("#A", cards=later)], day=(2026, 11, 4)),
            b.battle("#C", None, [b.side(None, cards=cards)], [b.side(None, cards=[])]),
        ],
    )
    split = Warehouse(spark, wh.landing)
    for table in ("fct_cards_usage", "stg_player_cards_battle_log", "stg_opp_cards_battle_log"):
        rows = [Counter(map(tuple, w.table(table).collect())) for w in (wh, split)]
        assert rows[0] == rows[1] and rows[0]
    usage = {(r.player_tag, r.card_id): (r.card_level, r.played_by, r.snapshot_date.day) for r in wh.fct_cards_usage.collect()}
    assert usage["#A", 1] == (7, "Player", 2) and usage["#A", 3] == (4, "Player", 3) and usage["#B", None] == (3, "Opponent", 3)
    per_battle = wh.fct_cards_usage.groupBy("battle_id").count()
    plan = per_battle._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate explode")]


def _shuffles(df):
    return df.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_repeated_logs_are_merged_before_they_are_shuffled_by_battle(spark):
    # Made-up logs: one battle logged on two days, and once more with other crowns.
    time, team, opponent = "20261101T120000.000Z", [b.side("#A", cards=[(1, "a", 9)])], [b.side("#B", cards=[(2, "b", 9)])]
    rows = [b.battle("#A", time, team, opponent, day=(2026, 11, d)) for d in (3, 2)]
    rows.append(b.battle("#A", time, [b.side("#A", crowns=1, cards=[(1, "a", 9)])], opponent, day=(2026, 11, 4)))
    logs = b.logs(spark, rows)
    kept = fl.battles_once(logs)
    assert sorted((r.player_crowns, r.snapshot_date.day) for r in kept.collect()) == [(0, 2), (1, 4)]
    assert {r.battle_id for r in kept.collect()} == {r.battle_id for r in fl.flatten_battles(logs).collect()}
    hands = fl.hands_once(logs, "team", "opponent").collect()
    assert sorted((r.side, r.player_tag, r.snapshot_date.day) for r in hands) == [(0, "#A", 2), (1, "#B", 2)]
    assert _shuffles(kept.groupBy("battle_id").count()) == _shuffles(kept)


def test_counts_per_battle_are_compared_without_more_shuffles(spark):
    from arenalake.operators import quality as qc

    rows = [b.battle("#A", "20261101T120000.000Z", [b.side("#A", cards=[(1, "a", 9)])], [b.side("#B", cards=[(2, "b", 9)])])]
    wh = _warehouse(spark, rows)
    facts = _shuffles(wh.fct_battles) + _shuffles(wh.fct_cards_usage)
    assert _shuffles(qc.check_cardinality_equality(wh.fct_battles, "battle_id", wh.fct_cards_usage, "battle_id")) == facts


def test_facts_join_within_battles_without_more_shuffles(spark):
    from arenalake.operators.joins import join_in_group

    rows = [b.battle("#A", "20261101T120000.000Z", [b.side("#A", cards=[(1, "a", 9)])], [b.side("#B", cards=[(2, "b", 9)])])]
    wh = _warehouse(spark, rows)
    facts = _shuffles(wh.fct_battles) + _shuffles(wh.fct_cards_usage)
    own = wh.fct_cards_usage.select("battle_id", "player_tag", "card_id")
    assert _shuffles(join_in_group(wh.fct_battles, own, "battle_id", "player_tag")) == facts


def test_join_in_group_equals_a_plain_join(spark):
    from arenalake.operators.joins import join_in_group

    left = spark.createDataFrame([("x", "p", 1), ("x", "p", 2), ("x", None, 3), ("y", "q", 4), (None, "p", 5)], "g string, k string, v int")
    right = spark.createDataFrame([("x", "p", 7), ("x", "p", None), ("x", None, 8), ("y", "p", 9), (None, "p", 6)], "g string, o string, w int")
    plain = left.join(right.withColumnRenamed("o", "k"), ["g", "k"]).select("g", "k", "v", "w")
    joined = join_in_group(left, right, "g", "k", "o")
    assert joined.columns == plain.columns and Counter(joined.collect()) == Counter(plain.collect()) != Counter()


def test_hands_stay_whole_and_are_sorted_once(spark):
    # Made-up logs: a battle on two days with other levels, one card twice, and a teammate without known cards.
    time, opponent = "20261101T120000.000Z", [b.side("#B", cards=[(2, "b", 9)])]
    mate = b.side("#M") | {"cards": None}
    rows = [
        b.battle("#A", time, [b.side("#A", cards=[(1, "a", 9), (3, "c", 9), (3, "c", 8)]), mate], opponent, day=(2026, 11, 3)),
        b.battle("#A", time, [b.side("#A", cards=[(1, "a", 7)]), mate], opponent, day=(2026, 11, 2)),
        b.battle("#A", time, [b.side("#A") | {"cards": None}], opponent, day=(2026, 11, 4)),
    ]
    wh = _warehouse(spark, rows)
    cards = {(r.player_tag, r.card_id, r.card_level, r.snapshot_date.day) for r in wh.player_card_usage.collect()}
    assert cards == {("#A", 1, 7, 2), ("#A", 3, 8, 3)}
    hands = {r.player_tag: [c.card_id for c in r.cards] for r in wh.player_hands.collect()}
    assert {tag: held for tag, held in hands.items() if held} == {"#A": [1, 3]}
    by_mode = [an.card_win_rate_by_mode(usage, wh.fct_battles) for usage in (wh.player_hands, wh.player_card_usage)]
    assert Counter(by_mode[0].collect()) == Counter(by_mode[1].collect()) != Counter()
    plan = by_mode[0]._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan and plan.count("- Sort ") <= 4  # two for the facts, two for their join
