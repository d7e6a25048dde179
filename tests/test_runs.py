"""Landing, loading and mart builds are repeatable; a stopped daily run resumes to the same end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from arenalake.plans import runs
from arenalake.sources import landing
from arenalake.sources.raw import read_table
from arenalake.sources.storage import new_folder
from tests import builders as b


def _payloads(spark, folder):
    return {
        "players": read_table(spark, folder, "player_profiles"),
        "clans": read_table(spark, folder, "clan_profiles"),
        "battle_logs": read_table(spark, folder, "battle_logs"),
        "catalog": read_table(spark, folder, "card_catalog"),
    }


def _days(spark, folder):
    players = read_table(spark, folder, "player_profiles")
    return sorted(r.d for r in players.select(F.make_date("year", "month", "day").alias("d")).distinct().collect())


def _snapshot(spark, root, table):
    return sorted(map(repr, spark.read.parquet(f"{root}/landing/{table}").collect()))


def test_loading_a_day_again_changes_nothing(spark, data_dir):
    folder = f"{data_dir}/odd"
    days = _days(spark, folder)[:3]
    docs = runs.declared_documents(_payloads(spark, folder))
    root = new_folder(spark, "test-warehouse")
    runs.load_landing_tables(spark, root, docs, days[:2])
    before = _snapshot(spark, root, "landing_battle_info")
    first_marts = {r.table_name: r.row_count for r in runs.build_marts(spark, root).collect()}
    runs.load_landing_tables(spark, root, docs, [days[1]])
    assert _snapshot(spark, root, "landing_battle_info") == before
    again = {r.table_name: r.row_count for r in runs.build_marts(spark, root).collect()}
    assert again == first_marts
    # one day at a time gives the same tables as one call, in any order
    other = new_folder(spark, "test-warehouse")
    runs.backfill_days(spark, other, docs, [days[1], days[0], days[1]])
    assert _snapshot(spark, other, "landing_battle_info") == before


def test_a_reloaded_day_without_rows_is_emptied(spark, data_dir):
    docs = runs.declared_documents(_payloads(spark, f"{data_dir}/odd"))
    days = _days(spark, f"{data_dir}/odd")[:2]
    root = new_folder(spark, "test-warehouse")
    runs.load_landing_tables(spark, root, docs, days)
    stored = landing.read_landing(spark, f"{root}/landing/landing_battle_info").groupBy("snapshot_date").count()
    before = {r.snapshot_date: r["count"] for r in stored.collect()}
    runs.load_landing_tables(spark, root, docs | {"battle_logs": docs["battle_logs"].limit(0)}, [days[1]])
    stored = landing.read_landing(spark, f"{root}/landing/landing_battle_info").groupBy("snapshot_date").count()
    assert {r.snapshot_date: r["count"] for r in stored.collect()} == {days[0]: before[days[0]]}


def test_landing_zone_round_trip_keeps_every_document(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = runs.declared_documents(_payloads(spark, folder))
    root = new_folder(spark, "test-landing")
    kinds = {"player": docs["players"], "battle_log": docs["battle_logs"], "clan": docs["clans"]}
    landing.land_raw_documents(spark, root, kinds, catalog=docs["catalog"])
    listed = landing.landed_documents(spark, root)
    assert listed.groupBy("storage_key").count().where("count > 1").count() == 0
    first = sorted(map(repr, listed.collect()))
    # landing again replaces each document: the listing is unchanged
    landing.land_raw_documents(spark, root, kinds, catalog=docs["catalog"])
    assert sorted(map(repr, landing.landed_documents(spark, root).collect())) == first
    # every readable battle row comes back from the JSON zone
    back = runs.landed_zone_documents(spark, root)["battle_logs"]
    expected = docs["battle_logs"].where(F.col("file_tag").isNotNull()).dropDuplicates(["file_tag", "battleTime", "year", "month", "day"])
    assert back.select("file_tag", "battleTime", "year", "month", "day").distinct().count() == expected.count()


def test_daily_run_resumes_after_a_stop_and_reruns_as_a_no_op(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    payloads = _payloads(spark, folder)
    as_of = _days(spark, folder)[-1]
    rankings = read_table(spark, folder, "clan_rankings")
    watch = read_table(spark, folder, "watch_list")
    stopped = new_folder(spark, "test-run")
    assert runs.daily_run(spark, stopped, as_of, payloads, rankings, watch, stop_after="land") is None
    resumed = runs.daily_run(spark, stopped, as_of, payloads, rankings, watch)
    straight = runs.daily_run(spark, new_folder(spark, "test-run"), as_of, payloads, rankings, watch)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, straight.collect()))
    builds = spark.read.parquet(f"{stopped}/marts/_published").count()
    again = runs.daily_run(spark, stopped, as_of, payloads, rankings, watch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, straight.collect()))
    assert spark.read.parquet(f"{stopped}/marts/_published").count() == builds
    assert len(resumed.collect()) == 29
    assert isinstance(as_of, dt.date)


def test_refreshed_marts_equal_a_rebuild(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = runs.declared_documents(_payloads(spark, folder))
    days = _days(spark, folder)[:4]
    refreshed, rebuilt = new_folder(spark, "test-warehouse"), new_folder(spark, "test-warehouse")
    runs.backfill_days(spark, refreshed, docs, days[:3])
    before = runs.published_marts(spark, refreshed)
    report = {r.table_name: r for r in runs.refresh_marts(spark, refreshed, docs, days[3]).collect()}
    runs.backfill_days(spark, rebuilt, docs, days)
    after, expected = runs.published_marts(spark, refreshed), runs.published_marts(spark, rebuilt)
    for table in runs.MART_TABLES:
        new, full, old = getattr(after, table), getattr(expected, table), getattr(before, table)
        assert new.exceptAll(full).isEmpty() and full.exceptAll(new).isEmpty(), table
        counts = (new.exceptAll(old).count(), old.exceptAll(new).count(), full.count())
        assert tuple(report[table])[1:] == counts, table
    assert report["fct_cards_usage"].rows_removed > 0
    again = runs.refresh_marts(spark, refreshed, docs, days[3]).collect()
    assert {(r.rows_added, r.rows_removed) for r in again} == {(0, 0)}
    assert spark.read.parquet(f"{refreshed}/marts/_published").count() == 2


def test_landed_documents_are_stored_once_and_compressed(spark, tmp_path):
    # Made-up logs: one battle twice, and one more; the first landing needs no staging copy.
    one = b.battle("#A", "20261101T120000.000Z", [b.side("#A")], [b.side("#B")])
    two = b.battle("#A", "20261101T130000.000Z", [b.side("#A")], [b.side("#B")])
    for rows in ([one, one, two], [one, two, two]):
        landing.land_raw_documents(spark, str(tmp_path), {"battle_log": b.logs(spark, rows)})
        assert [r.elements for r in landing.landed_documents(spark, str(tmp_path)).collect()] == [2]
        files = [f.name for f in tmp_path.rglob("part-*")]
        assert files and all(name.endswith(".gz") for name in files)


def test_marts_and_landing_tables_are_stored_with_the_stronger_codec(spark, tmp_path):
    import datetime as dt

    from arenalake.sources.landing import write_dated_landing

    rows = spark.createDataFrame([("a", dt.date(2026, 11, 2))], "key string, snapshot_date date")
    runs.write_whole(rows, f"{tmp_path}/whole")
    runs.write_days(rows, f"{tmp_path}/days")
    write_dated_landing(rows, f"{tmp_path}/landing")
    for table in ("whole", "days", "landing"):
        files = list((tmp_path / table).rglob("part-*.parquet"))
        assert files and all(f.name.endswith(".zstd.parquet") for f in files)
