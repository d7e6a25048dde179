"""Mix document sources to target shares of the training text.

A source's target is spread over its documents, more of it over preferred ones:
by default longer documents are taken more often than short ones. What a document
can expect is a number of copies that are certain and a chance of one more. Pareto
order sampling decides who gets that one: every document draws a random number;
its odds, divided by the odds of the chance, give its rank, and documents are
taken in that order until the source's target is met.

Ranks are cut into many slices first, so only the slice in which the target falls
is put in exact order, whatever a source's size. The rank at which each source
ends then decides every row where it stands, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from arenalake.sources.storage import new_folder

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
SLICES = 1 << 14
# Preferences are rounded to so many steps, so that their sums are exact and reruns agree.
STEPS = 1 << 10

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """For ``(source, source_size)``: each source's ``target``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes. No target exceeds ``max_copies`` times its source's
    size; the excess goes to the others by weight. The shares rise together, so
    a source is full once ``size / weight`` falls below a common level, and that
    level follows from running sums in the order of ``size / weight``.
    """
    number = F.row_number().over(W.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1
    weight = F.get(F.array(*map(F.lit, weights)), (number % len(weights)).cast("int")).cast("double")
    weighed = sizes.withColumn("weight", weight).withColumn("full_at", max_copies * F.col("source_size") / F.col("weight"))
    everything = W.partitionBy()
    earlier = W.orderBy("full_at", "number").rowsBetween(W.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("source_size") * max_copies).over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - before) / weight_left
    levels = weighed.withColumn("number", number).withColumn("level", level)
    common = F.max(F.when(F.col("full_at") >= F.col("level"), F.col("level"))).over(everything)
    return levels.withColumn("common", common).select(
        "source",
        "source_size",
        F.least(F.col("weight") * F.col("common"), (max_copies * F.col("source_size")).cast("double")).alias("target"),
    )


def _random(*columns: Column) -> Column:
    """A number between 0 and 1 that depends on the columns alone."""
    return (F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _measures(id_column: str, text: str, source: str, preference: Column | None, seed: int) -> list[Column]:
    size = F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")
    return [
        F.col(id_column).alias("doc_id"),
        F.col(source).alias("source"),
        size.alias("size"),
        (size if preference is None else F.greatest(F.coalesce(preference, F.lit(0)), F.lit(0))).cast("decimal(28,6)").alias("preference"),
        _random(F.col(id_column), F.col(text), F.lit(seed)).alias("draw"),
        _random(F.monotonically_increasing_id()).alias("place"),
    ]


def _step(preference: Column, mean: Column) -> Column:
    """How strongly a document is preferred in its source, from 0 to STEPS; half of it for an average one."""
    whole = preference + mean
    return F.when(whole > 0, F.floor(preference.cast("double") / whole * STEPS)).otherwise(STEPS // 2).cast("long")


def _expected() -> Column:
    """Copies a document can expect: around the source's ratio, between the whole numbers on either side of it.

    So a source that needs all its words keeps all its documents, and only the
    copies beyond that are dealt unequally. The source's average step leaves the
    average, weighed by size, at the ratio.
    """
    ratio = F.col("target") / F.greatest("source_size", F.lit(1))
    part = ratio - F.floor(ratio)
    reach = F.least(part, 1 - part)
    return ratio + reach * (_step(F.col("preference"), F.col("mean")) - F.col("centre")) / STEPS


def _ranked(rows: DataFrame) -> DataFrame:
    """Add what each document can ``expect``, its certain ``copies`` and its ``rank`` for one more."""

    def odds(chance: Column) -> Column:
        held = F.least(F.greatest(chance, F.lit(1e-9)), F.lit(1 - 1e-9))
        return held / (1 - held)

    expected = rows.withColumn("expected", _expected()).withColumn("copies", F.floor("expected"))
    return expected.withColumn("rank", odds(F.col("draw")) / odds(F.col("expected") - F.col("copies")))


def _of_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table with one row for each source; Spark broadcasts it if it is small."""
    return rows.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), how).drop("of")


def _plan(measured: DataFrame, folder: str, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """For each source: its target, what :func:`_expected` needs, and the rank at which one more copy ends.

    Of the rows that stand at that rank, ``share`` are taken.
    """
    spark = measured.sparkSession
    totals = measured.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("preference").cast("double").alias("mean"))
    steps = _of_source(measured, totals).groupBy("source").agg(
        F.first("mean").alias("mean"),
        (F.sum(F.col("size") * _step(F.col("preference"), F.col("mean"))) / F.greatest(F.sum("size"), F.lit(1))).alias("centre"),
    )
    _of_source(source_targets(totals.drop("mean"), weights, max_copies), steps).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")

    ranked = _ranked(_of_source(measured, targets))
    ranked = ranked.withColumn("slice", F.floor(F.col("rank") / (1 + F.col("rank")) * SLICES))
    # Words still wanted once the certain copies are taken and all earlier slices are in.
    by_slice = ranked.groupBy("source", "slice").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("copies")).alias("certain"), F.first("target").alias("target")
    )
    own = W.partitionBy("source")
    earlier = own.orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    left = F.col("target") - F.sum("certain").over(own) - F.coalesce(F.sum("words").over(earlier), F.lit(0))
    edges = by_slice.withColumn("left", left).where("left > 0").groupBy("source").agg(
        F.max("slice").alias("edge"), F.min("left").alias("left")
    )
    # Rows with one rank, as repeated rows have, are one entry.
    at_edge = _of_source(ranked, edges).where("slice = edge").groupBy("source", "rank").agg(
        F.sum("size").alias("words"), F.count("*").alias("rows"), F.first("left").alias("left")
    )
    order = own.orderBy("rank").rowsBetween(W.unboundedPreceding, -1)
    last = at_edge.withColumn("room", F.col("left") - F.coalesce(F.sum("words").over(order), F.lit(0))).where("room > 0")
    # The one document at the edge is taken if that brings the source closer to its target.
    share = F.when(F.col("rows") == 1, (F.col("words") / 2 <= F.col("room")).cast("double")).otherwise(
        F.least(F.col("room") / F.greatest("words", F.lit(1)), F.lit(1.0))
    )
    cuts = last.groupBy("source").agg(F.max_by(F.struct(F.col("rank").alias("cut"), share.alias("share")), "rank").alias("last"))
    _of_source(targets, cuts, "left").select(*targets.columns, "last.*").write.parquet(f"{folder}/plan")
    return spark.read.parquet(f"{folder}/plan")


def _mixed(rows: DataFrame, plan: DataFrame, max_copies: int) -> DataFrame:
    more = (F.col("rank") < F.col("cut")) | ((F.col("rank") == F.col("cut")) & (F.col("place") < F.col("share")))
    copies = F.least(F.col("copies") + F.coalesce(more, F.lit(False)).cast("long"), F.lit(max_copies)).cast("long")
    return _ranked(_of_source(rows, plan)).withColumn("copies", copies)


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """One row per document: id, ``size``, ``source``, ``source_size``, ``target``, ``expected``, ``copies`` and ``taken``.

    A document's size is its number of words (runs without white space; null
    has none), and ``taken`` its size times the copies the mix takes; over many
    seeds copies average ``expected``. What a source's documents add up to
    differs from its target by less than the one document at the edge.
    ``preference``, a number from 0 up (null counts as 0), says which documents
    of a source are wanted more often; by default it is the size. The draw
    depends on id, text and seed alone, so reruns agree. Rows that repeat both
    draw alike; where the target falls among them, their place in the table
    decides.
    """
    folder = new_folder(documents.sparkSession, "mix")
    documents.select(_measures(id_column, text, source, preference, seed)).write.parquet(f"{folder}/measured")
    measured = documents.sparkSession.read.parquet(f"{folder}/measured")
    return _mixed(measured, _plan(measured, folder, weights, max_copies), max_copies).select(
        "doc_id", "size", "source", "source_size", "target", "expected", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """The documents as :func:`mix_sources` takes them: each row as often as its copies, with all its columns."""
    folder = new_folder(documents.sparkSession, "mix")
    measures = _measures(id_column, text, source, preference, seed)
    documents.select(measures).write.parquet(f"{folder}/measured")
    plan = _plan(documents.sparkSession.read.parquet(f"{folder}/measured"), folder, weights, max_copies)
    taken = _mixed(documents.select(F.struct(*documents.columns).alias("row"), *measures), plan, max_copies).where("copies > 0")
    return taken.select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")
