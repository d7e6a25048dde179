"""Data-quality checks. Each check returns the rows that violate it; empty means pass.

Checks are plain DataFrame transformations, so they compose with the marts and
run wherever the marts run. Grouped checks aggregate partially before the
shuffle; relationship checks are ``left_anti`` joins, and ordered checks use
windows partitioned by the caller's grouping columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from arenalake.operators.ordered import with_global_neighbour


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values seen more than once, with ``n_records``.

    Surrogate keys are as many as the rows and don't compress, so they are counted in half their room.
    """
    value = F.col(column)
    present = df.where(value.isNotNull())
    if not isinstance(df.schema[column].dataType, StringType):
        return (
            present.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)
        )
    is_key = value.rlike(r"\A[0-9a-f]{32}\z")
    counted = present.groupBy(F.when(is_key, F.unhex(value)).alias("key"), F.when(~is_key, value).alias("text"))
    return (
        counted.agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
        .select(F.coalesce("text", F.lower(F.hex("key"))).alias("value"), "n_records")
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is null."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-null values outside the list, with ``n_records``; comparison is exact."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct values found on a deny list, with ``n_records``; nulls pass."""
    return (
        df.where(F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationships(
    df: DataFrame, column: str, parent: DataFrame, field: str
) -> DataFrame:
    """Child rows whose non-null reference has no parent row (``left_anti``)."""
    parents = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return df.where(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def check_relationships_where(
    df: DataFrame,
    column: str,
    parent: DataFrame,
    field: str,
    from_condition: str | Column = "1=1",
    to_condition: str | Column = "1=1",
) -> DataFrame:
    """:func:`check_relationships` with a filter on each side."""
    return check_relationships(df.where(from_condition), column, parent.where(to_condition), field)


def check_expression(df: DataFrame, expression: str, column: str | None = None) -> DataFrame:
    """Rows where the predicate is false; a null result passes.

    With ``column`` the expression is applied to that column (``'>= 1'`` becomes
    ``column >= 1``).
    """
    text = f"`{column}` {expression}" if column else expression
    return df.where(~F.coalesce(F.expr(text), F.lit(True)))


def check_accepted_range(
    df: DataFrame,
    column: str,
    min_value=None,
    max_value=None,
    inclusive: bool = True,
) -> DataFrame:
    """Rows outside either optional bound; null passes."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < F.lit(min_value)) if inclusive else (c <= F.lit(min_value)))
    if max_value is not None:
        bad = bad | ((c > F.lit(max_value)) if inclusive else (c >= F.lit(max_value)))
    return df.where(F.coalesce(bad, F.lit(False)))


def check_at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups in which the column has no non-null value, with ``n_non_null`` = 0.

    Without grouping, an empty table fails with one row.
    """
    counted = (
        df.groupBy(*group_by).agg(F.count(F.col(column)).alias("n_non_null"))
        if group_by
        else df.agg(F.count(F.col(column)).alias("n_non_null"))
    )
    return counted.where(F.col("n_non_null") == 0)


def check_not_constant(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-null values are all equal (exactly one distinct), with that value."""
    grouped = df.groupBy(*group_by) if group_by else df.groupBy()
    return (
        grouped.agg(
            F.count_distinct(F.col(column)).alias("__n_distinct"),
            F.min(F.col(column)).alias(column),
        )
        .where(F.col("__n_distinct") == 1)
        .drop("__n_distinct")
    )


def check_not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose text is empty, after trimming spaces when asked; null passes."""
    c = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.where(c == F.lit(""))


def check_not_null_proportion(
    df: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1.0,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Groups whose share of non-null values is outside ``[at_least, at_most]``."""
    share = F.try_divide(F.count(F.col(column)).cast("double"), F.count(F.lit(1)).cast("double"))
    grouped = df.groupBy(*group_by) if group_by else df.groupBy()
    return grouped.agg(share.alias("not_null_proportion")).where(
        (F.col("not_null_proportion") < F.lit(at_least)) | (F.col("not_null_proportion") > F.lit(at_most))
    )


def check_recency(
    df: DataFrame,
    column: str,
    as_of,
    unit: str = "day",
    amount: int = 1,
    group_by: Sequence[str] = (),
    ignore_time_component: bool = False,
) -> DataFrame:
    """Groups whose newest value is older than ``amount`` units before ``as_of``, or null.

    ``as_of`` is a literal timestamp, or a one-row DataFrame with an ``as_of``
    column computed from the data; never the clock, so results are repeatable.
    An empty table has no groups and passes.
    """
    value = F.to_date(F.col(column)) if ignore_time_component else F.col(column)
    grouped = df.groupBy(*group_by) if group_by else df.groupBy()
    out = grouped.agg(F.max(value).alias("most_recent"))
    if isinstance(as_of, DataFrame):
        one = F.lit(1).alias("__one")
        clock = F.broadcast(as_of.select(F.col("as_of").alias("__as_of"), one))
        out = out.select("*", one).join(clock, "__one").drop("__one")
        anchor = F.col("__as_of")
    else:
        anchor = F.to_timestamp_ntz(F.lit(str(as_of)))
    threshold = F.timestamp_add(unit.upper(), F.lit(-int(amount)), anchor)
    if ignore_time_component:
        threshold = F.to_date(threshold)
    bad = out.where(F.col("most_recent").isNull() | (F.col("most_recent") < threshold))
    return bad.drop("__as_of") if isinstance(as_of, DataFrame) else bad


def check_sequential_values(
    df: DataFrame,
    column: str,
    interval: int = 1,
    datepart: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Rows whose value is not the previous row's value plus one step.

    The previous row is taken per group in value order; first rows pass. With
    ``datepart`` ('day', 'hour', ...) the step is a calendar interval. Without
    a grouping the previous row comes from a range-partitioned global order
    (:func:`arenalake.operators.ordered.with_global_neighbour`), never from a
    single-task window.
    """
    if group_by:
        w = Window.partitionBy(*group_by).orderBy(F.col(column))
        out = df.withColumn("previous_" + column, F.lag(F.col(column), 1).over(w))
    else:
        out = with_global_neighbour(df, [column], column, "previous_" + column)
    prev = F.col("previous_" + column)
    if datepart is None:
        expected = prev + F.lit(interval)
    elif datepart == "day":
        expected = F.date_add(prev, interval)
    else:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), prev)
    out = out.withColumn("__expected", expected)
    return out.where(F.col("__expected").isNotNull() & (F.col(column) != F.col("__expected"))).drop(
        "__expected"
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of the columns found in more than one row; nulls count as values."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records")).where(
        F.col("n_records") > 1
    )


def check_cardinality_equality(
    df: DataFrame, column: str, other: DataFrame, field: str
) -> DataFrame:
    """(value, count) pairs present on one side only, labelled side 'a' or 'b'.

    Nulls are counted as a value. Both sides are counted in one grouping.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = df.select(F.col(column).alias("value"), one.alias("a"), none.alias("b")).union(
        other.select(F.col(field).alias("value"), none.alias("a"), one.alias("b"))
    )
    counts = both.groupBy("value").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).where("a != b")
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("n_records")) for s in ("a", "b")])
    return (
        counts.select("value", F.inline(sides))
        .where("n_records > 0")
        .select("side", "value", "n_records")
    )


def _group_counts(df: DataFrame, group_by: Sequence[str], name: str) -> DataFrame:
    if group_by:
        return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count(F.lit(1)).alias(name))


def _paired_counts(
    df: DataFrame, other: DataFrame, group_by: Sequence[str], missing_as_zero: bool
) -> DataFrame:
    a = _group_counts(df, group_by, "count_a")
    b = _group_counts(other, group_by, "count_b")
    if not group_by:
        one = F.lit(1).alias("__one")
        return a.select("*", one).join(b.select("*", one), "__one").drop("__one")
    b = b.select(*[F.col(g).alias(f"__b_{g}") for g in group_by], "count_b")
    cond = [F.col(g).eqNullSafe(F.col(f"__b_{g}")) for g in group_by]
    j = a.join(b, cond, "full" if missing_as_zero else "inner")
    keys = [F.coalesce(F.col(g), F.col(f"__b_{g}")).alias(g) for g in group_by]
    out = j.select(*keys, "count_a", "count_b")
    if missing_as_zero:
        out = out.fillna(0, subset=["count_a", "count_b"])
    return out


def check_equal_rowcount(
    df: DataFrame, other: DataFrame, group_by: Sequence[str] = (), missing_as_zero: bool = False
) -> DataFrame:
    """Groups whose row counts differ, with ``difference`` = |count_a - count_b|.

    A group missing on one side passes unless ``missing_as_zero`` is set.
    """
    counts = _paired_counts(df, other, group_by, missing_as_zero)
    return counts.withColumn("difference", F.abs(F.col("count_a") - F.col("count_b"))).where(
        F.col("difference") != 0
    )


def check_fewer_rows_than(
    df: DataFrame, other: DataFrame, group_by: Sequence[str] = (), missing_as_zero: bool = False
) -> DataFrame:
    """Groups where the first table is not strictly smaller; failures = excess, or 1 on a tie."""
    counts = _paired_counts(df, other, group_by, missing_as_zero)
    return counts.where(F.col("count_a") >= F.col("count_b")).withColumn(
        "failures",
        F.when(F.col("count_a") == F.col("count_b"), F.lit(1)).otherwise(
            F.col("count_a") - F.col("count_b")
        ),
    )


def check_equality(
    df: DataFrame,
    other: DataFrame,
    compare_columns: Sequence[str] | None = None,
    exclude_columns: Sequence[str] | None = None,
    precision: int = 0,
) -> DataFrame:
    """Two-way set difference labelled ``a_minus_b`` / ``b_minus_a`` in column ``which``.

    Repeats do not matter and nulls equal each other (``subtract``, not
    ``exceptAll``). With ``precision`` > 0 floating columns are rounded to that
    many decimals first.
    """
    if compare_columns and exclude_columns:
        raise ValueError("compare_columns and exclude_columns cannot be combined")
    cols = list(compare_columns or df.columns)
    if exclude_columns:
        drop = {c.lower() for c in exclude_columns}
        cols = [c for c in cols if c.lower() not in drop]

    def prepared(frame: DataFrame) -> DataFrame:
        types = dict(frame.dtypes)
        out = []
        for c in cols:
            if precision and types.get(c) in ("float", "double") or (
                precision and str(types.get(c, "")).startswith("decimal")
            ):
                out.append(F.round(F.col(c).cast("decimal(38,18)"), precision).alias(c))
            else:
                out.append(F.col(c))
        return frame.select(*out)

    a, b = prepared(df), prepared(other)
    return a.subtract(b).select(F.lit("a_minus_b").alias("which"), *cols).unionByName(
        b.subtract(a).select(F.lit("b_minus_a").alias("which"), *cols)
    )


def check_exclusive_ranges(
    df: DataFrame,
    lower: str,
    upper: str,
    partition_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
) -> DataFrame:
    """Ranges that lack a bound, are inverted, or overlap the next range of their partition.

    Ranges are ordered by lower then upper bound. ``gaps`` is 'allowed' (upper
    <= next lower), 'not_allowed' (upper = next lower) or 'required' (upper <
    next lower). ``reason`` names the first failure of 'null_bound',
    'inverted', 'overlap' (or 'gap' when gaps are not allowed).
    """
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(
            F.col(lower).asc_nulls_last(), F.col(upper).asc_nulls_last()
        )
        df = df.withColumn("__next_lower", F.lead(F.col(lower), 1).over(w))
    else:
        df = with_global_neighbour(df, [lower, upper], lower, "__next_lower", following=True)
    nxt = F.col("__next_lower")
    lo, hi = F.col(lower), F.col(upper)
    inverted = (lo > hi) if zero_length_range_allowed else (lo >= hi)
    if gaps == "allowed":
        overlap = hi > nxt
        gap = F.lit(False)
    elif gaps == "not_allowed":
        overlap = hi > nxt
        gap = hi < nxt
    elif gaps == "required":
        overlap = hi >= nxt
        gap = F.lit(False)
    else:
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    reason = (
        F.when(lo.isNull() | hi.isNull(), F.lit("null_bound"))
        .when(inverted, F.lit("inverted"))
        .when(F.coalesce(overlap, F.lit(False)), F.lit("overlap"))
        .when(F.coalesce(gap, F.lit(False)), F.lit("gap"))
    )
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("__next_lower")
