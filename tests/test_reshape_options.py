"""Options of spines, pivots and unions by name."""

from __future__ import annotations

import datetime as dt

from arenalake.operators import reshape


def _periods(df):
    return [r[0] for r in df.orderBy("date_period").collect()]


def test_spines_of_hours_and_minutes(spark):
    start = dt.datetime(2026, 1, 31, 22, 30)
    hours = _periods(reshape.date_spine(spark, "hour", start, dt.datetime(2026, 2, 1, 1, 0)))
    assert hours == [start + dt.timedelta(hours=i) for i in range(3)]
    assert len(_periods(reshape.date_spine(spark, "minute", start, start + dt.timedelta(hours=2)))) == 120
    assert _periods(reshape.date_spine(spark, "hour", start, start)) == []


def test_trailing_periods(spark):
    assert _periods(reshape.trailing_spine(spark, "day", 2, dt.date(2026, 3, 1))) == [dt.date(2026, 2, 27), dt.date(2026, 2, 28)]
    assert _periods(reshape.trailing_spine(spark, "month", 2, dt.date(2026, 1, 1))) == [dt.date(2025, 11, 1), dt.date(2025, 12, 1)]
    assert len(_periods(reshape.trailing_spine(spark, "hour", 5, dt.datetime(2026, 1, 1)))) == 5


def test_pivot_of_distinct_values(spark):
    rows = spark.createDataFrame([("a", "x", 5), ("a", "x", 5), ("a", "x", 6), ("a", "y", 1)], "k string, c string, v int")
    found = reshape.pivot(rows, ["k"], "c", ["x", "y"], "count", then_value=rows.v, else_value=None, distinct=True)
    assert tuple(found.first()) == ("a", 2, 1)


def test_union_over_schemas(spark, tmp_path):
    for schema in ("season_one", "season_two"):
        spark.sql(f"CREATE DATABASE {schema} LOCATION '{tmp_path}/{schema}'")
        spark.range(2).write.mode("overwrite").saveAsTable(f"{schema}.played_2026")
    found = reshape.union_by_pattern(spark, "played_%", schema_like="season_%")
    assert found.count() == 4
    assert any({r[0] for r in found.select(c).collect()} == {"season_one.played_2026", "season_two.played_2026"} for c in found.columns)
