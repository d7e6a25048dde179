"""Plan properties: day filters prune landing folders, batch jobs stay on the JVM, dimensions are broadcast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from arenalake.plans import jobs, runs
from arenalake.sources import landing
from arenalake.sources.raw import read_table, scan_players
from arenalake.sources.storage import new_folder


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_day_filter_prunes_landing_folders(spark, data_dir, capsys):
    folder = f"{data_dir}/odd"
    docs = runs.declared_documents(
        {
            "players": read_table(spark, folder, "player_profiles"),
            "clans": read_table(spark, folder, "clan_profiles"),
            "battle_logs": read_table(spark, folder, "battle_logs"),
            "catalog": read_table(spark, folder, "card_catalog"),
        }
    )
    root = new_folder(spark, "test-plans")
    landing.land_raw_documents(spark, root, {"player": docs["players"]})
    day = docs["players"].select(F.min(F.make_date("year", "month", "day"))).first()[0]
    scanned = scan_players(spark, root, [day])
    plan = _plan(scanned, capsys)
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert scanned.select(F.make_date("year", "month", "day")).distinct().collect() == [(day,)]


def test_batch_queries_use_no_python_udfs(spark, data_dir, capsys):
    folder = f"{data_dir}/sf0.001"
    for name in ["card_win_rate", "fct_player_daily_stats", "normalize_timestamps", "card_matchups", "url_parts"]:
        plan = _plan(getattr(jobs, name)(spark, folder), capsys)
        assert "Python" not in plan, name


def test_card_dimension_is_broadcast_and_scans_are_pruned(spark, data_dir, capsys):
    plan = _plan(jobs.card_win_rate(spark, f"{data_dir}/sf0.001"), capsys)
    assert "BroadcastHashJoin" in plan
    read_schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert read_schemas and all("currentDeck" not in s and "memberList" not in s for s in read_schemas)


def test_parquet_targets_append_and_replace(spark, data_dir):
    target = new_folder(spark, "test-targets")
    df = spark.createDataFrame([(1, dt.date(2026, 11, 2)), (2, dt.date(2026, 11, 3))], "v int, snapshot_date date")
    landing.append_table(df, target, "t")
    landing.append_table(df.where("v = 2"), target, "t")
    assert sorted(r.v for r in landing.scan_landing(spark, target, "t").collect()) == [1, 2]
    landing.replace_table(df.where("v = 1"), target, "u")
    landing.replace_table(df.where("v = 2"), target, "u")
    assert [r.v for r in landing.scan_landing(spark, target, "u").collect()] == [2]
