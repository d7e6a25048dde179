"""First whole row per key, and the day-over-day differences of daily snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__first_row_rank"


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
    rest_nulls_last: bool = True,
) -> DataFrame:
    """Keep one whole row per key: the first under ``order_by``.

    Null keys form one group. When ``rest_nulls_last`` is set, the remaining
    columns (in the frame's column order, nulls last) break any tie left by
    ``order_by``, so the survivor never depends on the input order.

    The plan is an exchange on the keys and a ``row_number() == 1`` window;
    Spark turns it into a partial ``WindowGroupLimit`` before the shuffle, so a
    key repeated many times is cut down map-side and a hot key does not pile up
    in one task.
    """
    order = list(order_by)
    if rest_nulls_last:
        orderable = {f.name for f in df.schema.fields if _orderable(f.dataType)}
        order += [
            F.col(c).asc_nulls_last() for c in df.columns if c not in keys and c in orderable
        ]
    if not order:
        order = [F.lit(1)]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def _orderable(data_type) -> bool:
    from pyspark.sql.types import ArrayType, MapType, StructType

    if isinstance(data_type, MapType):
        return False
    if isinstance(data_type, ArrayType):
        return _orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_orderable(f.dataType) for f in data_type.fields)
    return True


def snapshot_deltas(
    df: DataFrame, key: str, order: str, cols: dict[str, str]
) -> DataFrame:
    """Value minus the previous row's value per key, whatever the gap between rows.

    ``cols`` maps an output name to its input column. The first row of a key
    gives 0; a null on either side gives null (``lag`` with the value itself as
    default applies only when no earlier row exists).
    """
    w = Window.partitionBy(key).orderBy(order)
    is_first = F.lag(F.lit(1), 1).over(w).isNull()

    def delta(src: str) -> Column:
        prev = F.when(is_first, F.col(src)).otherwise(F.lag(F.col(src), 1).over(w))
        return (F.col(src) - prev).cast("int")

    return df.withColumns({out: delta(src) for out, src in cols.items()})


def resetting_counter_deltas(
    df: DataFrame, key: str, order: str, col: str, out: str
) -> DataFrame:
    """Daily increase of a counter that resets now and then (weekly donations).

    Null counts as 0. On the first row, and whenever the counter fell, the
    increase is the current value.
    """
    w = Window.partitionBy(key).orderBy(order)
    cur = F.coalesce(F.col(col), F.lit(0))
    prev = F.coalesce(F.lag(F.coalesce(F.col(col), F.lit(0)), 1).over(w), F.lit(0))
    return df.withColumn(out, F.when(cur < prev, cur).otherwise(cur - prev).cast("int"))


# Ordered fields that fit in one 63-bit key: (bits, encode, decode).
_DATE_OFFSET = 1 << 21
_INT_OFFSET = 1 << 31
_PACKED_KINDS = {
    # Days since 1970 shifted to be non-negative; nulls sort last.
    "date": (
        23,
        lambda c: F.coalesce(F.datediff(c, F.lit("1970-01-01")).cast("long") + _DATE_OFFSET, F.lit((1 << 22) + 0)),
        lambda v: F.when(v < (1 << 22), F.date_add(F.lit("1970-01-01").cast("date"), (v - _DATE_OFFSET).cast("int"))),
    ),
    # A 32-bit integer shifted to be non-negative; nulls sort last.
    "int": (
        33,
        lambda c: F.coalesce(c.cast("long") + _INT_OFFSET, F.lit(1 << 32)),
        lambda v: F.when(v < (1 << 32), (v - _INT_OFFSET).cast("int")),
    ),
    # A 0/1 priority.
    "flag": (1, lambda c: c.cast("long"), lambda v: v.cast("int")),
}


def packed_order(ordered: Sequence[tuple[str | Column, str]], after: Column | None = None) -> Column:
    """A few small fields as one long that sorts like them: ascending, nulls last, the first most significant.

    ``ordered`` lists (column, kind) with kind 'date', 'int' or 'flag'. ``after`` holds more significant
    fields that are packed already.
    """
    if sum(_PACKED_KINDS[k][0] for _, k in ordered) > 63:
        raise ValueError("ordered fields do not fit in 63 bits")
    packed = F.lit(0).cast("long") if after is None else after
    for field, kind in ordered:
        bits, encode, _ = _PACKED_KINDS[kind]
        packed = packed * F.lit(1 << bits) + encode(F.col(field) if isinstance(field, str) else field)
    return packed


def unpacked_order(packed: Column, ordered: Sequence[tuple[str, str]]) -> list[Column]:
    """The fields, by their names, that :func:`packed_order` made one long of."""
    out = []
    shift = 0
    for name, kind in reversed(ordered):
        bits, _, decode = _PACKED_KINDS[kind]
        part = F.shiftright(packed, shift).bitwiseAND(F.lit((1 << bits) - 1))
        out.insert(0, decode(part).alias(name))
        shift += bits
    return out


def first_by_packed_order(
    df: DataFrame, keys: Sequence[str], ordered: Sequence[tuple[str, str]]
) -> DataFrame:
    """One row per key holding the smallest (ascending, nulls last) values of a few small fields.

    ``ordered`` lists the fields as for :func:`packed_order`, and must be every
    column besides the keys. They are packed into one long and reduced with
    ``min`` in a hash aggregate, which combines map-side before the shuffle: far
    cheaper than sorting every row for a window, and a hot key costs one row per
    partition.
    """
    reduced = df.groupBy(*keys).agg(F.min(packed_order(ordered)).alias("__packed"))
    return reduced.select(*keys, *unpacked_order(F.col("__packed"), ordered))
