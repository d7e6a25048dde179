"""What each quality filter removes, for every order in which the filters can be applied.

A document is removed by the first filter of an order that it fails. The orders
that begin with the same filters stand together when all orders are listed
alphabetically, and the factorial number system gives the place of the first. So
the orders in which one filter removes a document at one step are a few ranges
of that list. Documents are counted by the set of filters they fail; each count
is added where its ranges begin and taken off where they end, and one running
sum over the list gives the counts of all orders.
"""

from __future__ import annotations

import functools
import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.sources.storage import new_folder

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = "#$%&*|"

_SPACE = r"[\x20\x09-\x0D]+"
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> Column:
    """Which of the filters A to D a text fails, as bits from the lowest up."""
    words = F.array_remove(F.split(text, _SPACE), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    failed = (
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)).cast("long") < MIN_DISTINCT_PERCENT * F.size(words).cast("long"),
        100 * capitals.cast("long") > MAX_CAPITALS_PERCENT * F.length(text).cast("long"),
        text.rlike(f"[{SYMBOLS}]"),
    )
    return sum(((1 << i) * f.cast("int") for i, f in enumerate(failed)), F.lit(0))


@functools.cache
def removal_ranges(mask: int, filters: int = len(FILTERS)) -> list[tuple[int, int, int]]:
    """For documents that fail the filters in ``mask``: step and range of orders in which that step removes them."""
    ranges = []
    for step in range(1, filters + 1):
        for prefix in itertools.permutations(range(filters), step):
            if mask >> prefix[-1] & 1 and not any(mask >> f & 1 for f in prefix[:-1]):
                # A filter's digit counts the smaller ones that have not come before it.
                digits = (f - sum(g < f for g in prefix[:i]) for i, f in enumerate(prefix))
                first = sum(d * math.factorial(filters - 1 - i) for i, d in enumerate(digits))
                ranges.append((step, first, first + math.factorial(filters - step)))
    return ranges


def audit_orders(failed: np.ndarray) -> pd.DataFrame:
    """The audit of one part, from how many documents, good ones and toxic ones fail each set of filters."""
    filters = len(failed).bit_length() - 1
    change = np.zeros((math.factorial(filters) + 1, filters, 3), np.int64)
    for mask in np.flatnonzero(failed.any(axis=1)).tolist():
        for step, begin, end in removal_ranges(mask, filters):
            change[begin, step - 1] += failed[mask]
            change[end, step - 1] -= failed[mask]
    removed = np.cumsum(change[:-1], axis=0)
    orders = np.array(list(itertools.permutations(range(filters))))
    masks = np.arange(len(failed))
    failing = np.array([failed[masks >> f & 1 == 1, 0].sum() for f in range(filters)])
    overall = np.array([removed[:, :, 0][orders == f].sum() for f in range(filters)])
    names = np.array(["".join(FILTERS[f] for f in order) for order in orders])
    return pd.DataFrame(
        {
            "filter_order": np.repeat(names, filters),
            "step": np.tile(np.arange(1, filters + 1, dtype=np.int32), len(orders)),
            "kept": (failed[:, 0].sum() - np.cumsum(removed[:, :, 0], axis=1)).ravel(),
            "removed": removed[:, :, 0].ravel(),
            "redundant": (failing[orders] - removed[:, :, 0]).ravel(),
            "unique_fails": failed[1 << orders, 0].ravel(),
            "good_lost": removed[:, :, 1].ravel(),
            "toxic_lost": removed[:, :, 2].ravel(),
            "shapley": overall[orders].ravel(),
        }
    )


def failure_counts(documents: DataFrame, labels: DataFrame, part: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents, good ones and toxic ones for each part and set of filters failed.

    Only ids, parts and a digest of each text are shuffled. Of equal texts all
    fail filter E but those with the smallest id, so a text that a third of the
    rows share is one row of each task.
    """
    spark = documents.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    folder = new_folder(spark, "failures")
    documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text_failures(whole).alias("mask"),
        F.unhex(F.sha2(whole, 256)).alias("digest"),
    ).write.parquet(folder)
    known = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = spark.read.parquet(folder).join(known, "id", "left").fillna(0, ["good", "toxic"])

    groups = ["part", "mask", "good", "toxic"]
    same = rows.groupBy("digest", "id", *groups).agg(F.count("*").alias("n"))
    entries = same.groupBy("digest", "id").agg(F.collect_list(F.struct(*groups, "n")).alias("entries"))
    first = entries.groupBy("digest").agg(F.min_by("entries", F.struct(F.col("id").isNull(), "id")).alias("entries"))
    unique = first.select(F.explode("entries").alias("e")).select("e.*")
    copies = rows.groupBy(*groups).agg(F.count("*").alias("n")).unionByName(unique.withColumn("n", -F.col("n")))
    counts = copies.withColumn("mask", F.col("mask") + 16).unionByName(unique)
    return counts.groupBy("part", "mask").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def audit_filters(
    documents: DataFrame, labels: DataFrame, part: str = "lang", id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per part, order of the filters and step: what the step keeps, removes and loses.

    The filters drop a text that A: has under 100 words, B: has under 80%
    distinct words, C: has over 10% capital letters, D: holds one of
    ``#$%&*|``, E: equals the text of a smaller id. A null text is an empty
    one, a null part an empty name, and a null id is greater than all others.
    A repeated row counts each time; rows that share both id and text don't
    count as copies of each other. Of several labels of one id any 1 counts.
    An empty table gives no rows.
    """
    counts = failure_counts(documents, labels, part, id_column, text)

    def audit(group: pd.DataFrame) -> pd.DataFrame:
        failed = np.zeros((1 << len(FILTERS), 3), np.int64)
        failed[group["mask"]] = group[["documents", "good", "toxic"]]
        result = audit_orders(failed)
        result.insert(0, "part", group["part"].iloc[0])
        return result

    # At most 32 rows of counts for each part.
    return counts.groupBy("part").applyInPandas(audit, AUDIT)
