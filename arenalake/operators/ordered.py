"""Neighbour rows in one global order, without gathering the table into one task.

A window with no partition key (``lag``/``lead`` over the whole table) runs in
a single task. Here the table is range-partitioned on the order instead: each
partition holds a contiguous slice of the order, neighbours inside a slice come
from a window partitioned by the slice, and the first row of a slice takes the
edge value carried over from the slices before it (a table with one row per
slice). The ranged table is checkpointed once so both uses see the same slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalake.sources.storage import ensure_checkpoint_dir

_SLICE = "__slice"


def with_global_neighbour(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    out: str,
    following: bool = False,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row (or the next, with ``following``) in ``order``.

    Rows are ordered ascending by the ``order`` columns (nulls last). The first
    row (last, with ``following``) gets null.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sort: list[Column] = [
        (F.col(c).desc_nulls_first() if following else F.col(c).asc_nulls_last()) for c in order
    ]
    ranged = (
        df.repartitionByRange(*sort)
        .withColumn(_SLICE, F.spark_partition_id())
        .checkpoint()
    )
    within = Window.partitionBy(_SLICE).orderBy(*sort)
    rank_in_slice = F.row_number().over(within)
    tagged = ranged.withColumn(out, F.lag(F.col(value), 1).over(within)).withColumn(
        "__pos", rank_in_slice
    )
    # The edge of each slice is its last row's value. Nulls stand at the upper end of the sort, but a
    # struct would compare them as smallest.
    edge_order = F.struct(*[part for c in order for part in (F.col(c).isNull(), F.col(c))])
    edges = ranged.groupBy(_SLICE).agg(
        (F.min_by(F.col(value), edge_order) if following else F.max_by(F.col(value), edge_order)).alias(
            "__edge"
        )
    )
    carried = edges.select(
        _SLICE,
        F.last("__edge", ignorenulls=False).over(
            Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
        ).alias("__carry"),
    )
    joined = tagged.join(F.broadcast(carried), _SLICE, "left")
    fixed = F.when(F.col("__pos") == 1, F.col("__carry")).otherwise(F.col(out))
    return joined.withColumn(out, fixed).drop(_SLICE, "__pos", "__carry")
