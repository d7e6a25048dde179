"""Join helpers: broadcasts behind a size check, and joins that stay within the groups of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension we ever ship to every executor: a card catalog or a
# calendar is a few thousand rows at most.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The count runs on ``df`` alone (a dimension, cheap to compute). Beyond the
    bound the frame is returned unhinted and Spark plans a shuffle join, which
    AQE may still turn into a broadcast from the measured size at runtime.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def gathered(df: DataFrame, keys: list[str], value: Column, name: str, order: str | None = None) -> DataFrame:
    """One row per key with the list ``name`` of its values, in the order of the keys.

    For many keys with few rows each. A grouping that collects lists sorts such rows
    twice, before and after it merges them; here they are sorted once, and what follows
    on the first key, a join or another list, needs no sort. ``order`` names the column
    that rows of a key are sorted by, where they already are.
    """
    group = Window.partitionBy(*keys).orderBy(order or keys[-1])
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lists = df.select(*keys, F.collect_list(value).over(whole).alias(name), F.row_number().over(group).alias("__row"))
    return lists.where(F.col("__row") == 1).drop("__row")


def join_in_group(df: DataFrame, other: DataFrame, group: str, key: str, other_key: str | None = None) -> DataFrame:
    """Inner join on ``group`` and ``key``, with the remaining columns of ``other``.

    The few rows that ``other`` has per group are gathered first, so tables that
    are partitioned by ``group`` alone, as those of battles and their cards, join
    without another shuffle. ``other_key`` names the key in ``other`` where it differs.
    """
    other_key = other_key or key
    added = [c for c in other.columns if c not in (group, other_key)]
    row = F.struct(F.col(other_key).alias("__key"), *added)
    rows = gathered(other, [group], row, "__rows", order=other_key)
    same = F.filter("__rows", lambda row: row["__key"] == F.col(key))
    return (
        df.join(rows, group)
        .select(*df.columns, F.explode(same).alias("__row"))
        .select(*df.columns, *[F.col("__row")[c].alias(c) for c in added])
    )
