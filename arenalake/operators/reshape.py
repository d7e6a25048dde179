"""Reshaping and row generation: pivot, unpivot, unions, column selection, spines."""

from __future__ import annotations

import calendar
import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def slugify(value: str) -> str:
    """Lower case; each run of characters other than letters, digits and '_' becomes '_'.

    A name that would start with a digit gets a leading '_'.
    """
    s = re.sub(r"[^a-z0-9_]+", "_", value.lower())
    return "_" + s if s[:1].isdigit() else s


def pivot(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    values: Sequence,
    agg: str = "sum",
    cmp: str = "=",
    then_value=1,
    else_value=0,
    prefix: str = "",
    suffix: str = "",
    quote_identifiers: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """One conditional aggregate per value: ``agg(case when column cmp value then 1 else 0)``.

    Unlike the built-in ``pivot`` (equality only, and a null for an absent
    value) this keeps the comparison and the else value, so an absent value
    gives 0. It is a single partial-then-final aggregate on ``by``. With
    ``distinct`` a "count" or "sum" takes each value of a group once.
    """
    fn = {"count": F.count_distinct, "sum": F.sum_distinct}[agg] if distinct else getattr(F, agg)
    aggs = []
    for v in values:
        cond = _compare(F.col(column), cmp, F.lit(v))
        term = F.when(cond, F.lit(then_value))
        if else_value is not None:
            term = term.otherwise(F.lit(else_value))
        name = f"{prefix}{v}{suffix}" if quote_identifiers else slugify(f"{prefix}{v}{suffix}")
        aggs.append(fn(term).alias(name))
    return df.groupBy(*by).agg(*aggs)


def _compare(c: Column, cmp: str, v: Column) -> Column:
    ops = {
        "=": c == v,
        "!=": c != v,
        "<>": c != v,
        "<": c < v,
        "<=": c <= v,
        ">": c > v,
        ">=": c >= v,
    }
    return ops[cmp]


def unpivot(
    df: DataFrame,
    keep: Sequence[str],
    columns: Sequence[str],
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Columns to (name, value) rows under one type; nulls are kept.

    All other columns are dropped. Planned as one ``Expand``, not one scan per column.
    """
    casted = df.select(*keep, *[F.col(c).cast(cast_to).alias(c) for c in columns])
    return casted.unpivot(list(keep), list(columns), field_name, value_name)


def union_relations(
    relations: Sequence[DataFrame],
    names: Sequence[str],
    column_override: dict[str, str] | None = None,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] | None = None,
    source_column_name: str = "_source_relation",
    where: str | None = None,
) -> DataFrame:
    """Union over the superset of the relations' columns, labelled with their source.

    Columns are matched case-insensitively and kept in first-seen order; a
    relation missing a column gives null. The first type seen for a column wins
    unless ``column_override`` names one.
    """
    if include and exclude:
        raise ValueError("include and exclude cannot be combined")
    inc = {c.lower() for c in include} if include else None
    exc = {c.lower() for c in (exclude or [])}
    order: list[str] = []
    types: dict[str, object] = {}
    for rel in relations:
        for f in rel.schema.fields:
            key = f.name.lower()
            if (inc is not None and key not in inc) or key in exc:
                continue
            if key not in types:
                order.append(f.name)
                types[key] = f.dataType
    overrides = {k.lower(): v for k, v in (column_override or {}).items()}
    out = None
    for rel, name in zip(relations, names):
        present = {f.name.lower(): f.name for f in rel.schema.fields}
        cols = [F.lit(name).alias(source_column_name)]
        for c in order:
            target = overrides.get(c.lower(), types[c.lower()])
            src = present.get(c.lower())
            value = F.col(src) if src is not None else F.lit(None)
            cols.append(value.cast(target).alias(c))
        part = rel.select(*cols)
        if where:
            part = part.where(where)
        out = part if out is None else out.unionByName(part)
    return out


def like_pattern(pattern: str, literal_underscore: bool = False) -> re.Pattern:
    """A case-insensitive matcher for a SQL LIKE pattern ('%' any run, '_' any one character or itself)."""
    one = "_" if literal_underscore else "."
    body = "".join(".*" if ch == "%" else one if ch == "_" else re.escape(ch) for ch in pattern)
    return re.compile(f"^{body}$", re.IGNORECASE)


def union_by_pattern(
    spark: SparkSession,
    table_like: str,
    exclude: str = "",
    include: Sequence[str] | None = None,
    literal_underscore: bool = True,
    schema_like: str | None = None,
) -> DataFrame:
    """Read every table or view in the session catalog whose name matches a pattern, as one relation.

    The pattern is SQL LIKE matched without regard to case. With
    ``literal_underscore`` an '_' matches only itself, which is how sharded
    table names are usually written. The source label is the table name in lower case.
    With ``schema_like`` the tables of all schemas that match this pattern are read,
    and labels begin with the schema.
    """
    rx = like_pattern(table_like, literal_underscore)
    ex = like_pattern(exclude) if exclude else None
    schemas = [None]
    if schema_like is not None:
        schema_rx = like_pattern(schema_like, literal_underscore)
        schemas = [d.name for d in spark.catalog.listDatabases() if schema_rx.match(d.name)]
    names = sorted(
        t.name.lower() if schema is None else f"{schema}.{t.name}".lower()
        for schema in schemas
        for t in spark.catalog.listTables(schema)
        if rx.match(t.name) and not (ex and ex.match(t.name)) and (schema is None or not t.isTemporary)
    )
    if not names:
        raise ValueError(f"no table matches {table_like!r}")
    return union_relations([spark.table(n) for n in names], names, include=include)


def select_except(
    df: DataFrame, exclude: Sequence[str], prefix: str = "", suffix: str = ""
) -> DataFrame:
    """All columns but the excluded ones (matched without regard to case), optionally renamed."""
    drop = {c.lower() for c in exclude}
    return df.select(
        *[F.col(c).alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in drop]
    )


def blank_to_null(df: DataFrame) -> DataFrame:
    """Empty strings become null in every string column; everything else is unchanged."""
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def top_column_values(
    df: DataFrame,
    column: str,
    limit: int | None = None,
    order_by: str = "count",
    where: str | None = None,
) -> DataFrame:
    """Distinct non-null values of a column with their counts, most frequent first.

    Ties are broken by the value, so the first ``limit`` rows are well defined.
    The count is a partial-then-final aggregate, and the limit a top-k that
    keeps only ``limit`` rows per partition before the final merge.
    """
    src = df.where(where) if where else df
    counts = src.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    order = (
        [F.col("n_records").desc(), F.col("value").asc()]
        if order_by == "count"
        else [F.col("value").asc()]
    )
    ordered = counts.orderBy(*order)
    return ordered.limit(limit) if limit is not None else ordered


def number_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """The integers 1 to ``upper_bound`` in column ``generated_number``."""
    if upper_bound < 1:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).withColumnRenamed("id", "generated_number")


_UNIT_MONTHS = {"month": 1, "quarter": 3, "year": 12}
_UNIT_DAYS = {"day": 1, "week": 7}
_UNIT_MINUTES = {"hour": 60, "minute": 1}


def date_spine(spark: SparkSession, unit: str, start: dt.date, end: dt.date) -> DataFrame:
    """One row per ``unit`` from ``start`` up to but excluding ``end``, in ``date_period``.

    Rows come from ``spark.range``, so the spine is generated in parallel with
    no cross join and no driver-side list. Hours and minutes take and give times
    without a zone.
    """
    if unit in _UNIT_MINUTES:
        step = _UNIT_MINUTES[unit]
        base = spark.range(0, max(-(-(end - start) // dt.timedelta(minutes=step)), 0))
        start, end = (F.lit(str(t)).cast("timestamp_ntz") for t in (start, end))
        period = start + F.make_dt_interval(mins=(F.col("id") * step).cast("int"))
    elif unit in _UNIT_DAYS:
        step = _UNIT_DAYS[unit]
        n = -(-((end - start).days) // step)
        base = spark.range(0, max(n, 0))
        period = F.date_add(F.lit(start), (F.col("id") * step).cast("int"))
    elif unit in _UNIT_MONTHS:
        step = _UNIT_MONTHS[unit]
        months = (end.year - start.year) * 12 + end.month - start.month + 1
        base = spark.range(0, max(-(-months // step), 0))
        period = F.add_months(F.lit(start), (F.col("id") * step).cast("int"))
    else:
        raise ValueError(f"unsupported unit {unit!r}")
    return base.select(period.alias("date_period")).where(F.col("date_period") < F.lit(end))


def trailing_spine(spark: SparkSession, unit: str, periods: int, end: dt.date) -> DataFrame:
    """The last ``periods`` units before ``end``, as :func:`date_spine` gives them."""
    if unit in _UNIT_MONTHS:
        months = end.year * 12 + end.month - 1 - periods * _UNIT_MONTHS[unit]
        last_day = calendar.monthrange(months // 12, months % 12 + 1)[1]
        start = end.replace(year=months // 12, month=months % 12 + 1, day=min(end.day, last_day))
    else:
        minutes = _UNIT_MINUTES.get(unit) or 1440 * _UNIT_DAYS[unit]
        start = end - dt.timedelta(minutes=minutes * periods)
    return date_spine(spark, unit, start, end)
