"""The daily batch: discover, land, load, rebuild the marts, check.

Storage under a warehouse root::

    <root>/raw/...                         landing zone of raw JSON documents
    <root>/archive/raw/...                 the same documents, merged into few large files
    <root>/landing/<table>/snapshot_date=  the ten landing tables
    <root>/marts/builds/<build>/<table>    one folder per mart build; facts hold one folder a landing day
    <root>/marts/_published                append-only log of finished builds and the folders of their tables
    <root>/runs/<as_of>/<stage>            markers of finished daily-run stages

A mart build writes every table into a fresh build folder and only then
appends its folders to ``_published``; readers take the newest published build. A
build that fails half-way is never published, so no reader sees partial state.
A refresh writes only the tables and days that changed and publishes them beside
the folders of the build before.
Every write is a replace of a day, a table or a fresh folder, so a stage that is
run again after a failure (or on a lost executor's retry) writes the same
result.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.functions.columns import surrogate_key
from arenalake.plans.checks import quality_report
from arenalake.plans.discovery import fetch_manifest, tracked_entities
from arenalake.plans.marts import dim_game_modes, fct_battles
from arenalake.plans.warehouse import (
    CATALOG_LANDING,
    DIMENSIONS,
    FACTS,
    LANDING_TABLES,
    STAGING_VIEWS,
    StoredMarts,
    Warehouse,
)
from arenalake.sources.archive import archive_root
from arenalake.sources.landing import (
    conform,
    land_raw_documents,
    read_landing,
    write_dated_landing,
    write_whole_landing,
)
from arenalake.sources.raw import (
    BATTLE_SCHEMA,
    CATALOG_SCHEMA,
    CLAN_SCHEMA,
    PLAYER_SCHEMA,
    day_filter,
    scan_battle_logs,
    scan_card_catalog,
    scan_clans,
    scan_players,
)
from arenalake.sources.storage import COMPRESSION, read_parquet_or_none

DATE_PARTS = ["year", "month", "day"]
MART_TABLES = DIMENSIONS + FACTS


def declared_documents(payloads: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Payload tables reduced to their declared fields and types, keyed by warehouse kind."""
    return {
        "players": conform(payloads["players"], PLAYER_SCHEMA, keep=DATE_PARTS),
        "clans": conform(payloads["clans"], CLAN_SCHEMA, keep=DATE_PARTS),
        "battle_logs": conform(payloads["battle_logs"], BATTLE_SCHEMA, keep=["file_tag", *DATE_PARTS]),
        "catalog": conform(payloads["catalog"], CATALOG_SCHEMA),
    }


def landed_zone_documents(
    spark: SparkSession, root: str, days=None, archived: bool = False
) -> dict[str, DataFrame]:
    """Raw documents read back from the landing zone, or its archive, with their declared schemas."""
    zone = archive_root(root) if archived else root
    return {
        "players": scan_players(spark, zone, days),
        "clans": scan_clans(spark, zone, days),
        "battle_logs": scan_battle_logs(spark, zone, days),
        "catalog": scan_card_catalog(spark, root),
    }


def load_landing_tables(
    spark: SparkSession, root: str, documents: dict[str, DataFrame], days: Iterable[dt.date] | None = None
) -> DataFrame:
    """Flatten the documents of ``days`` (all when None) and store the ten landing tables.

    The eight dated tables replace only the loaded days, which are emptied where
    they have no rows any more; the two catalog tables are replaced whole. Each
    table scans only the fields it needs. Returns the stored row counts per table
    and day.
    """
    days = sorted(set(days)) if days is not None else None
    dated = {k: (v.where(day_filter(days)) if k != "catalog" else v) for k, v in documents.items()}
    for name, df in Warehouse.from_documents(spark, dated).landing.items():
        path = f"{root}/landing/{name}"
        if name in CATALOG_LANDING:
            write_whole_landing(df, path)
        else:
            write_dated_landing(df, path, days)
    return landing_row_counts(spark, root)


def landing_row_counts(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for name in LANDING_TABLES:
        df = read_landing(spark, f"{root}/landing/{name}")
        if name in CATALOG_LANDING:
            part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(None).cast("date").alias("snapshot_date"), "row_count"
            )
        else:
            part = df.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "snapshot_date", "row_count"
            )
        out = part if out is None else out.unionByName(part)
    return out


def build_marts(spark: SparkSession, root: str, register_views: bool = True) -> DataFrame:
    """Rebuild staging views, five dimensions and four facts from the stored landing tables.

    Staging that several marts read is stored once. Each table is written to a
    fresh build folder; the build is published only after all nine are written.
    Returns (table_name, row_count) of the build.
    """
    wh = Warehouse.from_landing(spark, f"{root}/landing")
    build, base = _new_build(root)
    for view in ("stg_battle_info", "stg_players"):
        write_whole(wh.table(view), f"{base}/{view}")
        setattr(wh, view, spark.read.parquet(f"{base}/{view}"))
    if register_views:
        for view in STAGING_VIEWS:
            wh.table(view).createOrReplaceTempView(view)
    tables = {}
    for table in MART_TABLES:
        write = write_days if table in FACTS else write_whole
        tables[table] = write(wh.table(table), f"{base}/{table}")
    publish(spark, root, build, tables)
    return mart_row_counts(StoredMarts(spark, tables))


def _new_build(root: str) -> tuple[str, str]:
    build = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return build, f"{root}/marts/builds/{build}"


def write_whole(df: DataFrame, path: str) -> list[str]:
    """Write a table to a new folder; returns the folders that hold it."""
    df.write.option("compression", COMPRESSION).parquet(path)
    return [path]


def write_days(df: DataFrame, path: str) -> list[str]:
    """Write a fact with one folder per landing day, sized by the data; returns the folders."""
    df.withColumn("day", F.col("snapshot_date").cast("string")).hint("rebalance", F.col("day")).write.option(
        "compression", COMPRESSION
    ).partitionBy("day").parquet(path)
    written = df.sparkSession.read.schema("day string").parquet(path)
    days = sorted(r.day for r in written.distinct().collect())
    if not days:
        return write_whole(df.limit(0), f"{path}/empty")
    return [f"{path}/day={day}" for day in days]


def publish(spark: SparkSession, root: str, build: str, tables: dict[str, list[str]]) -> None:
    """Make a build the one that readers take; ``tables`` names the folders of each table."""
    spark.createDataFrame([(build, tables)], "build string, tables map<string,array<string>>").write.mode(
        "append"
    ).parquet(f"{root}/marts/_published")


def mart_row_counts(marts: StoredMarts) -> DataFrame:
    out = None
    for table in MART_TABLES:
        part = getattr(marts, table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def published_marts(spark: SparkSession, root: str) -> StoredMarts | None:
    """The newest published mart build, or None before the first build."""
    log = read_parquet_or_none(spark, f"{root}/marts/_published")
    if log is None:
        return None
    latest = log.agg(F.max_by("tables", "build").alias("tables")).first()
    return StoredMarts(spark, latest.tables) if latest.tables else None


def backfill_days(
    spark: SparkSession, root: str, documents: dict[str, DataFrame], days: Iterable[dt.date]
) -> DataFrame:
    """Load many landing days (any order, repeats allowed) in one pass, then rebuild the marts once.

    Repeated days collapse to one load; replacing whole days makes the order of
    the list irrelevant, and loading days one at a time gives the same tables.
    """
    load_landing_tables(spark, root, documents, sorted(set(days)))
    return build_marts(spark, root)


# Refresh with one new day --------------------------------------------------------


def _changes(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """How many whole rows ``after`` has more and fewer than ``before``; nulls are equal and repeats count."""
    both = before.withColumn("__n", F.lit(-1)).unionByName(after.withColumn("__n", F.lit(1)))
    moved = both.groupBy(*before.columns).agg(F.sum("__n").alias("n"))
    row = moved.agg(F.sum(F.greatest("n", F.lit(0))), F.sum(F.greatest(-F.col("n"), F.lit(0)))).first()
    return row[0] or 0, row[1] or 0


def _latest_known(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The rows of ``new``, and those of ``old`` whose key it lacks (null is a key)."""
    keys = new.select(F.col(key).alias("__key"))
    return old.join(keys, F.col(key).eqNullSafe(F.col("__key")), "left_anti").unionByName(new)


def _last_two_snapshots(wh: Warehouse, as_of: dt.date) -> Warehouse:
    """Player and roster rows of ``as_of`` and of each player's snapshot before it: all that daily changes need."""
    players, members = wh.landing["landing_players"], wh.landing["landing_members"]
    today = players.where(F.col("snapshot_date") == as_of).select(F.col("tag").alias("__tag")).distinct()
    earlier = players.where(F.col("snapshot_date") < as_of).groupBy(F.col("tag").alias("__tag")).agg(
        F.max("snapshot_date").alias("__day")
    )
    wanted = earlier.unionByName(today.withColumn("__day", F.lit(as_of)))

    def only(df: DataFrame, tag: str) -> DataFrame:
        same = F.col(tag).eqNullSafe(F.col("__tag")) & (F.col("snapshot_date") == F.col("__day"))
        return df.join(wanted, same, "left_semi")

    return Warehouse(
        wh.spark, {"landing_players": only(players, "tag"), "landing_members": only(members, "member_tag")}
    )


def refresh_marts(spark: SparkSession, root: str, documents: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Load one new landing day and bring the published marts up to date with it.

    The marts must hold all earlier days and no later ones; the result equals a
    full rebuild. Only the new day is staged. Facts get its folder, and card
    usage also new folders for days of which the new logs replace 'Opponent'
    rows by the player's own. Nothing is published before all is written, so a
    stopped run can start again, and a second run changes nothing.

    Returns ``table_name``, ``rows_added``, ``rows_removed`` and ``row_count``.
    """
    marts = published_marts(spark, root)
    if marts is None:
        raise ValueError("no marts are published yet: build them first")
    folders = {t: dict(_day_folders(marts.folders(t))) for t in FACTS}
    if any(day > as_of.isoformat() for days in folders.values() for day in days if day != "empty"):
        raise ValueError(f"the marts hold days after {as_of}: rebuild them")
    load_landing_tables(spark, root, documents, [as_of])
    wh = Warehouse.from_landing(spark, f"{root}/landing")
    day = Warehouse(
        spark,
        {n: df if n in CATALOG_LANDING else df.where(F.col("snapshot_date") == as_of) for n, df in wh.landing.items()},
    )
    build, base = _new_build(root)

    def stored(table: str, new: DataFrame) -> DataFrame:
        write_whole(new, f"{base}/new/{table}")
        return spark.read.parquet(f"{base}/new/{table}")

    before = {t: getattr(marts, t).where(F.col("snapshot_date") < as_of) for t in FACTS}

    info = day.stg_battle_info.withColumn("battle_key", surrogate_key("battle_id", "player_tag"))
    info = stored("stg_battle_info", info.join(before["fct_battles"].select("battle_key"), "battle_key", "left_anti"))

    usage = stored("usage", day.fct_cards_usage)
    known = before["fct_cards_usage"].join(usage.select("usage_key", F.col("played_by").alias("now")), "usage_key")
    known = stored("known_usage", known.select("usage_key", "snapshot_date", "played_by", "now"))
    replaced = known.where((F.col("played_by") == "Opponent") & (F.col("now") == "Player"))
    kept = known.join(replaced.select("usage_key"), "usage_key", "left_anti").select("usage_key")
    touched = [r.snapshot_date for r in replaced.select("snapshot_date").distinct().collect()]
    touched_usage = before["fct_cards_usage"].where(F.col("snapshot_date").isin(touched))

    after = {
        "dim_cards": wh.dim_cards,
        "dim_players": _latest_known(marts.dim_players, day.dim_players, "player_tag"),
        "dim_clans": _latest_known(marts.dim_clans, day.dim_clans, "clan_tag"),
        "dim_game_modes": marts.dim_game_modes.unionByName(dim_game_modes(info)).distinct(),
        "fct_battles": fct_battles(info),
        "fct_cards_usage": usage.join(kept, "usage_key", "left_anti").unionByName(
            touched_usage.join(replaced.select("usage_key"), "usage_key", "left_anti")
        ),
        "fct_player_card_holdings": day.fct_player_card_holdings,
        "fct_player_daily_stats": _last_two_snapshots(wh, as_of).fct_player_daily_stats.where(
            F.col("snapshot_date") == as_of
        ),
    }
    tables = {t: marts.folders(t) for t in MART_TABLES}
    changed = {t: (0, 0) for t in MART_TABLES}
    for table, rows in after.items():
        old = getattr(marts, table)
        if table in FACTS:
            days = [as_of, *(touched if table == "fct_cards_usage" else [])]
            new_folders = write_days(rows, f"{base}/{table}")
            old = old.where(F.col("snapshot_date").isin(days))
        else:
            new_folders = write_whole(rows, f"{base}/{table}")
        changed[table] = _changes(old, spark.read.parquet(*new_folders))
        if any(changed[table]):
            if table in FACTS:
                stay = {d: f for d, f in folders[table].items() if d not in {str(x) for x in days}}
                new_folders = list((stay | dict(_day_folders(new_folders))).values())
            tables[table] = new_folders
    if any(map(any, changed.values())):
        publish(spark, root, build, tables)
    report = spark.createDataFrame(
        [(t, *counts) for t, counts in changed.items()], "table_name string, rows_added long, rows_removed long"
    )
    return report.join(mart_row_counts(StoredMarts(spark, tables)), "table_name")


def _day_folders(folders: list[str]) -> list[tuple[str, str]]:
    """The landing day (or 'empty') that each folder of a fact holds."""
    return [(f.rsplit("/", 1)[1].removeprefix("day="), f) for f in folders]


# Daily run -------------------------------------------------------------------

STAGES = ["discover", "land", "load", "build", "check"]


def _marker_path(root: str, as_of: dt.date, stage: str) -> str:
    return f"{root}/runs/{as_of.isoformat()}/{stage}"


def _stage_done(spark: SparkSession, root: str, as_of: dt.date, stage: str) -> bool:
    return read_parquet_or_none(spark, _marker_path(root, as_of, stage)) is not None


def _mark_done(spark: SparkSession, root: str, as_of: dt.date, stage: str) -> None:
    spark.createDataFrame([(stage, as_of)], "stage string, as_of date").write.mode(
        "overwrite"
    ).parquet(_marker_path(root, as_of, stage))


def landed_days(spark: SparkSession, root: str) -> set[dt.date]:
    """The landing days that any stored landing table has rows of."""
    found: set[dt.date] = set()
    for name in LANDING_TABLES:
        stored = None if name in CATALOG_LANDING else read_parquet_or_none(spark, f"{root}/landing/{name}")
        if stored is not None:
            found |= {r[0] for r in stored.select(F.col("snapshot_date").cast("date")).distinct().collect()}
    return found


def daily_run(
    spark: SparkSession,
    root: str,
    as_of: dt.date,
    payloads: dict[str, DataFrame],
    rankings: DataFrame,
    watch_list: DataFrame | None,
    top_n: int = 1,
    stop_after: str | None = None,
) -> DataFrame:
    """One landing day end to end; returns the quality report of the published marts.

    ``payloads`` are the documents fetched for the day, keyed 'players',
    'clans', 'battle_logs', 'catalog'. Stages run in order (discover, land,
    load, build, check); every payload of the day is landed, whether the manifest
    asks for it or not. Each stage writes its output and then a marker, and a stage
    with a marker is skipped, so a run stopped anywhere and started again
    finishes the remaining stages, and a finished day runs as a no-op.
    ``stop_after`` ends the run after the named stage (used to resume in parts).
    """
    for stage in STAGES:
        if _stage_done(spark, root, as_of, stage):
            if stage == stop_after:
                break
            continue
        if stage == "discover":
            entities = tracked_entities(rankings, payloads["clans"], watch_list, as_of, top_n)
            manifest = fetch_manifest(entities, as_of)
            manifest.write.mode("overwrite").parquet(f"{root}/runs/{as_of.isoformat()}/manifest")
        elif stage == "land":
            docs = declared_documents(payloads)
            land_raw_documents(
                spark,
                root,
                {
                    "player": docs["players"],
                    "battle_log": docs["battle_logs"],
                    "clan": docs["clans"],
                },
                catalog=docs["catalog"],
                days=[as_of],
            )
        elif stage == "load":
            load_landing_tables(spark, root, landed_zone_documents(spark, root, [as_of]), [as_of])
        elif stage == "build":
            build_marts(spark, root)
        elif stage == "check":
            report = quality_report(published_marts(spark, root))
            report.write.mode("overwrite").parquet(f"{root}/runs/{as_of.isoformat()}/report")
        _mark_done(spark, root, as_of, stage)
        if stage == stop_after:
            break
    return read_parquet_or_none(spark, f"{root}/runs/{as_of.isoformat()}/report")
