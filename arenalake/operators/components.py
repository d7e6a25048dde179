"""Connected components of clans linked by shared roster members.

Clans and members form a bipartite graph with one edge per (clan, member)
pair. Components are found by min-label propagation: every clan starts with
its own tag as label; each round a member takes the least label of its clans
and a clan the least label of its members. Each round is two joins and two
aggregates (partial before the shuffle, so a player seen on many rosters does
not pile up in one task). Labels are checkpointed each round to keep the
lineage short, and rounds stop when no label changes, which takes about half
the component diameter. No pairs of clans are ever enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.sources.storage import ensure_checkpoint_dir


def clan_components(memberships: DataFrame, clan_col: str = "clan_tag", member_col: str = "member_tag") -> DataFrame:
    """One row per clan: ``component`` (the least clan tag of its component) and ``component_size``."""
    spark = memberships.sparkSession
    ensure_checkpoint_dir(spark)
    edges = (
        memberships.where(F.col(clan_col).isNotNull() & F.col(member_col).isNotNull())
        .select(F.col(clan_col).alias("clan"), F.col(member_col).alias("member"))
        .distinct()
        .checkpoint()
    )
    labels = edges.select("clan").distinct().select("clan", F.col("clan").alias("label")).checkpoint()
    while True:
        member_labels = (
            edges.join(labels, "clan").groupBy("member").agg(F.min("label").alias("label"))
        )
        proposed = (
            edges.join(member_labels, "member").groupBy("clan").agg(F.min("label").alias("proposed"))
        )
        updated = (
            labels.join(proposed, "clan", "left")
            .select(
                "clan",
                F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("label"),
                (F.coalesce(F.col("proposed"), F.col("label")) < F.col("label")).alias("changed"),
            )
            .checkpoint()
        )
        changed = updated.where(F.col("changed")).limit(1).count()
        labels = updated.select("clan", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("clan").alias(clan_col), F.col("label").alias("component"), "component_size"
    )
