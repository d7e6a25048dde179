"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.sources.storage import new_folder


def components(links: DataFrame) -> DataFrame:
    """For links ``(a long, b long)``: each linked node except the least of its component, with that least node as ``root``.

    Alternates two steps until every node points at its root: first a node's
    larger neighbours, then its smaller ones are linked to the least node known
    to it. Components of any shape shrink in few rounds, no node's neighbours
    are ever gathered, and the links of each round are written to the shared
    folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    folder = new_folder(spark, "components")
    current = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root")
    state = None
    for step in range(1000):
        current.distinct().write.parquet(f"{folder}/{step}")
        current = spark.read.parquet(f"{folder}/{step}")
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        both = current.union(current.select("root", "node")).toDF("center", "other")
        least = both.groupBy("center").agg(F.least(F.min("other"), F.col("center")).alias("least"))
        outward = both.where("other > center").join(least, "center").select(F.col("other").alias("node"), F.col("least").alias("root"))
        least = outward.groupBy("node").agg(F.min("root").alias("least"))
        inward = outward.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        current = inward.union(least)
    return current
