"""The raw landing zone and the landing tables.

Raw documents are stored as JSON Lines partitioned by landing day::

    <root>/raw/players/players_info/year=YYYY/month=MM/day=DD/part-*.json
    <root>/raw/players/battle_log/year=YYYY/month=MM/day=DD/part-*.json   (one battle per line)
    <root>/raw/clans/year=YYYY/month=MM/day=DD/part-*.json
    <root>/raw/latest_cards.json/part-*.json                              (undated, replaced)

A document is identified by its storage key, ``<kind folder>/year=YYYY/month=MM/
day=DD/<tag>.json``: one player or clan profile, or all battles of one player's
log. Instead of one object per document (a listing cost that grows with the
number of entities), many documents share a file and the key is derived.

Landing tables are Parquet, the eight dated ones partitioned by
``snapshot_date`` and replaced one day at a time (dynamic partition overwrite),
the two catalog tables replaced whole.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arenalake.functions.columns import snapshot_date_of
from arenalake.sources.raw import (
    BATTLE_SCHEMA,
    CATALOG_SCHEMA,
    CLAN_SCHEMA,
    PLAYER_SCHEMA,
)
from arenalake.sources.storage import COMPRESSION, read_parquet_or_none, stored_for_now

# Kind -> (folder under the root, column holding the document's tag, payload schema).
RAW_KINDS = {
    "player": ("raw/players/players_info", "tag", PLAYER_SCHEMA),
    "battle_log": ("raw/players/battle_log", "file_tag", BATTLE_SCHEMA),
    "clan": ("raw/clans", "tag", CLAN_SCHEMA),
}
CATALOG_KEY = "raw/latest_cards.json"
DATE_PARTS = ["year", "month", "day"]


def conform(df: DataFrame, schema: StructType, keep: list[str] = ()) -> DataFrame:
    """Only the declared fields, cast to their declared types (absent fields become null)."""
    present = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*[F.col(k) for k in keep], *cols)


def storage_key(kind: str, tag, day_cols=("year", "month", "day")):
    """Storage key of a dated document: kind folder, zero-padded day folders, tag as given."""
    folder = RAW_KINDS[kind][0]
    y, m, d = (F.col(c) for c in day_cols)
    return F.concat(
        F.lit(f"{folder}/year="),
        F.lpad(y.cast("string"), 4, "0"),
        F.lit("/month="),
        F.lpad(m.cast("string"), 2, "0"),
        F.lit("/day="),
        F.lpad(d.cast("string"), 2, "0"),
        F.lit("/"),
        tag,
        F.lit(".json"),
    )


def documents_of(kind: str, payloads: DataFrame) -> DataFrame:
    """The payloads that hold a document (a tag and any field), conformed, with the tag in ``_tag``."""
    _, tag_col, schema = RAW_KINDS[kind]
    extra = ["file_tag"] if kind == "battle_log" else []
    body = conform(payloads, schema, keep=extra + DATE_PARTS)
    not_empty = F.lit(False)
    for f in schema.fields:
        not_empty = not_empty | F.col(f.name).isNotNull()
    return body.where(F.col(tag_col).isNotNull() & not_empty).withColumn("_tag", F.col(tag_col))


def _document_lines(kind: str, payloads: DataFrame) -> DataFrame:
    """JSON lines, with repeats, of the non-empty documents of one kind, with their tag and day."""
    documents = documents_of(kind, payloads)
    line_fields = [c for c in documents.columns if c not in ("_tag", *DATE_PARTS)]
    return documents.select("_tag", *DATE_PARTS, F.to_json(F.struct(*line_fields)).alias("value"))


def _read_lines(spark: SparkSession, folder: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.text(folder)
    except AnalysisException:
        return None


def document_tag(kind: str) -> Column:
    """The tag of the document that a stored JSON line belongs to."""
    return F.get_json_object("value", f"$.{RAW_KINDS[kind][1]}")


def land_raw_documents(
    spark: SparkSession,
    root: str,
    payloads: dict[str, DataFrame],
    catalog: DataFrame | None = None,
    days=None,
    files_per_day: int | None = None,
) -> None:
    """Write raw payloads into the landing zone under ``root``.

    ``payloads`` maps a kind ('player', 'battle_log', 'clan') to its payload
    rows (with ``year``/``month``/``day``). Payloads with a null tag or no
    fields are skipped. A document landed twice is written once, and landing a
    day again replaces each landed entity's document while the day's other
    entities stay: the day's previous lines of untouched entities are kept with
    a ``left_anti`` join. The new day is written to a fresh staging folder
    first, then swapped in with a dynamic partition overwrite, so the day is
    never read and overwritten by the same job. Each day is spread over at
    most ``files_per_day`` files (default: the session's shuffle partitions) by
    a hash of the document text, so a day is written by many tasks and the
    number of files follows the days, not the number of input splits.
    """
    from arenalake.sources.raw import day_filter

    spread_over = files_per_day or _shuffle_partitions(spark)

    for kind, df in payloads.items():
        folder = f"{root}/{RAW_KINDS[kind][0]}"
        new = _document_lines(kind, df.where(day_filter(days)))
        old = _read_lines(spark, folder)
        if old is not None:
            touched = new.select("_tag", *DATE_PARTS).distinct()
            kept = (
                old.join(new.select(*DATE_PARTS).distinct(), DATE_PARTS, "left_semi")
                .select(document_tag(kind).alias("_tag"), *DATE_PARTS, "value")
                .join(touched, ["_tag", *DATE_PARTS], "left_anti")
            )
            new = new.unionByName(kept)
        with stored_for_now(new.select("value", *DATE_PARTS)) if old is not None else nullcontext(new) as lines:
            replace_days(lines, folder, spread_over, distinct=True, compression="gzip")
    if catalog is not None:
        cat = conform(catalog, CATALOG_SCHEMA).where(
            F.col("items").isNotNull() | F.col("supportItems").isNotNull()
        )
        lines = cat.select(F.to_json(F.struct("items", "supportItems")).alias("value")).distinct()
        with stored_for_now(lines) as kept:
            kept.coalesce(1).write.mode("overwrite").text(f"{root}/{CATALOG_KEY}")


def replace_days(
    lines: DataFrame, folder: str, files_per_day: int | Column, distinct: bool = False, compression: str = "none"
) -> None:
    """Store JSON lines in place of those of their landing days, in at most ``files_per_day`` files each.

    With ``distinct``, equal lines of a day are stored once; they meet in the
    same file anyway, so this takes no shuffle of its own.
    """
    file = F.pmod(F.xxhash64("value"), F.lit(files_per_day)).alias("file")
    spread = lines.select("value", *DATE_PARTS, file).repartition(*DATE_PARTS, "file")
    (
        (spread.distinct() if distinct else spread)
        .drop("file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*DATE_PARTS)
        .text(folder)
    )


def raw_lines(spark: SparkSession, root: str, kind: str) -> DataFrame | None:
    """The stored JSON lines of a kind with their landing day, or None when none ever landed."""
    return _read_lines(spark, f"{root}/{RAW_KINDS[kind][0]}")


def rewrite_raw_lines(spark: SparkSession, root: str, kind: str, touched: Column, value: Column) -> None:
    """Replace each line for which ``touched`` holds by ``value``, or drop it where that is null.

    Only days with such lines are written again; one that keeps no line is emptied.
    """
    stored = raw_lines(spark, root, kind)
    if stored is None:
        return
    folder = f"{root}/{RAW_KINDS[kind][0]}"
    days = stored.where(touched).select(*DATE_PARTS).distinct()
    rewritten = stored.join(F.broadcast(days), DATE_PARTS, "left_semi").select(
        F.when(touched, value).otherwise(F.col("value")).alias("value"), *DATE_PARTS
    )
    with stored_for_now(rewritten.where(F.col("value").isNotNull()).distinct()) as lines:
        emptied = days.join(lines, DATE_PARTS, "left_anti").collect()
        replace_days(lines, folder, _shuffle_partitions(spark))
    for day in emptied:
        nothing = spark.createDataFrame([], "value string")
        nothing.write.mode("overwrite").text(f"{folder}/year={day.year}/month={day.month}/day={day.day}")


def landed_documents(spark: SparkSession, root: str) -> DataFrame | None:
    """One row per document in the landing zone: kind, snapshot_date, storage_key, elements."""
    out = None
    for kind in RAW_KINDS:
        lines = _read_lines(spark, f"{root}/{RAW_KINDS[kind][0]}")
        if lines is None:
            continue
        per_doc = lines.groupBy(document_tag(kind).alias("_tag"), *DATE_PARTS).agg(
            F.count(F.lit(1)).alias("elements")
        )
        part = per_doc.select(
            F.lit(kind).alias("kind"),
            snapshot_date_of().alias("snapshot_date"),
            storage_key(kind, F.col("_tag")).alias("storage_key"),
            "elements",
        )
        out = part if out is None else out.unionByName(part)
    cat = _read_lines(spark, f"{root}/{CATALOG_KEY}")
    if cat is not None:
        part = cat.agg(F.count(F.lit(1)).alias("elements")).where(F.col("elements") > 0).select(
            F.lit("catalog").alias("kind"),
            F.lit(None).cast("date").alias("snapshot_date"),
            F.lit(CATALOG_KEY).alias("storage_key"),
            F.col("elements").cast("bigint"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# Landing tables --------------------------------------------------------------


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def write_dated_landing(df: DataFrame, path: str, days=()) -> None:
    """Replace the landing days present in ``df``; other days stay (dynamic partition overwrite).

    ``days`` are the days that ``df`` was loaded for (all when None): one of
    them that has no rows in ``df`` is emptied. Spark sizes the files by the data, so a large day
    is written by many tasks and a small one gives one file.
    """
    spark = df.sparkSession
    stored = read_parquet_or_none(spark, path) if days is None or days else None
    if stored is not None:
        old = stored.select(F.col("snapshot_date").cast("date")).distinct()
        if days is not None:
            old = old.where(F.col("snapshot_date").isin(list(days)))
        emptied = old.join(df.select("snapshot_date").distinct(), "snapshot_date", "left_anti").collect()
        nothing = spark.createDataFrame([], df.drop("snapshot_date").schema)
        for row in emptied:
            nothing.write.mode("overwrite").parquet(f"{path}/snapshot_date={row.snapshot_date}")
    (
        df.hint("rebalance", F.col("snapshot_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy("snapshot_date")
        .parquet(path)
    )


def write_whole_landing(df: DataFrame, path: str) -> None:
    """Replace a whole landing table (the two catalog tables)."""
    df.write.mode("overwrite").parquet(path)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """A stored landing table, with ``snapshot_date`` typed as a date when present."""
    df = spark.read.parquet(path)
    if "snapshot_date" in df.columns:
        df = df.withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    return df


# Landing tables in a database -----------------------------------------------------
# The same tables can live in any database with a JDBC driver on the classpath;
# ``target`` is then a ``jdbc:`` URL and ``properties`` carries the credentials.


def append_table(df: DataFrame, target: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a history table: a dated Parquet landing table, or a database table."""
    if target.startswith("jdbc:"):
        df.write.mode("append").jdbc(target, table, properties=properties or {})
    else:
        write_dated_landing(df, f"{target}/{table}")


def replace_table(df: DataFrame, target: str, table: str, properties: dict | None = None) -> None:
    """Replace a lookup table whole; in a database the table is truncated, keeping its definition."""
    if target.startswith("jdbc:"):
        df.write.mode("overwrite").option("truncate", True).jdbc(target, table, properties=properties or {})
    else:
        write_whole_landing(df, f"{target}/{table}")


def scan_landing(
    spark: SparkSession,
    target: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a landing table by name; a database table is read in parallel slices of a numeric column."""
    if not target.startswith("jdbc:"):
        return read_landing(spark, f"{target}/{table}")
    if partition_column is None:
        return spark.read.jdbc(target, table, properties=properties or {})
    return spark.read.jdbc(
        target,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
