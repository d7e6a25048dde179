"""Golden values for keys, deduplication, reshaping, calendars and enrichment."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arenalake.functions.columns import surrogate_key
from arenalake.operators import calendars as cl
from arenalake.operators import reshape as rs
from arenalake.operators.dedup import deduplicate, first_by_packed_order


def test_surrogate_key_golden_hashes(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "x string, y string, z string")
    got = [r.k for r in df.select(surrogate_key("x", "y", "z").alias("k")).collect()]
    assert got == ["7b193b3d33184464106f41ddf733783b", "4f32a73dc87b7bbb7a654d8898d58c7e"]


def test_deduplicate_keeps_first_row_per_key_and_one_null_group(spark):
    df = spark.createDataFrame(
        [(1, "click", 1), (1, "click", 2), (2, "view", 1), (None, "a", 1), (None, "b", 2)],
        "user_id int, event string, version int",
    )
    out = deduplicate(df, ["user_id"], [F.col("version").desc()]).collect()
    got = {r.user_id: r.version for r in out}
    assert got == {1: 2, 2: 1, None: 2}


def test_packed_order_matches_window_order(spark):
    rows = [
        ("k", dt.date(2026, 11, 3), 5), ("k", dt.date(2026, 11, 2), 9), ("k", dt.date(2026, 11, 2), None),
        ("j", None, 3), ("j", None, None), ("m", dt.date(2026, 11, 2), -4), (None, dt.date(1960, 1, 1), 1),
    ]
    df = spark.createDataFrame(rows, "key string, d date, lvl int")
    packed = first_by_packed_order(df, ["key"], [("d", "date"), ("lvl", "int")])
    window = deduplicate(df, ["key"], [F.col("d").asc_nulls_last(), F.col("lvl").asc_nulls_last()])
    assert sorted(map(tuple, packed.collect()), key=repr) == sorted(map(tuple, window.collect()), key=repr)


def test_pivot_absent_value_gives_zero(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("M", "red")], "size string, color string")
    out = {r["size"]: (r.red, r.blue) for r in rs.pivot(df, ["size"], "color", ["red", "blue"]).collect()}
    assert out == {"S": (1, 1), "M": (1, 0)}
    assert rs.slugify("Ranked Ascent") == "ranked_ascent" and rs.slugify("n_Training-Match!") == "n_training_match_"


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2017, 1, 1), "active", "tier1", "x"), (2, dt.date(2017, 3, 1), None, "tier3", "y"),
         (3, dt.date(2017, 1, 1), "churned", "tier2", "z")],
        "customer_id int, created_at date, status string, segment string, name string",
    )
    out = rs.unpivot(df, ["customer_id", "created_at"], ["status", "segment"], field_name="prop")
    assert out.count() == 6 and out.where(F.col("value").isNull()).count() == 1


def test_union_relations_superset_and_first_type(spark):
    a = spark.createDataFrame([(1, "a", "1"), (2, "b", "2"), (3, "c", "3")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(4, "red", 4), (5, "blue", 5)], "id int, favorite_color string, favorite_number int")
    out = rs.union_relations([a, b], ["a", "b"])
    assert out.count() == 5
    assert out.columns == ["_source_relation", "id", "name", "favorite_number", "favorite_color"]
    assert dict(out.dtypes)["favorite_number"] == "string"


def test_date_spine_excludes_end_and_number_series(spark):
    assert rs.date_spine(spark, "day", dt.date(2018, 1, 1), dt.date(2018, 1, 10)).count() == 9
    assert rs.date_spine(spark, "month", dt.date(2018, 1, 1), dt.date(2018, 6, 1)).count() == 5
    assert [r.generated_number for r in rs.number_series(spark, 3).collect()] == [1, 2, 3]


def test_calendar_attributes_golden_date(spark):
    df = spark.createDataFrame([(dt.date(2020, 12, 1),)], "date_day date")
    r = cl.calendar_attributes(df).first()
    assert (r.day_of_week, r.iso_day_of_week, r.week_of_year, r.iso_week_of_year) == (3, 2, 48, 49)
    assert r.week_start_date == dt.date(2020, 11, 29) and r.iso_week_start_date == dt.date(2020, 11, 30)
    assert (r.day_of_week_name, r.month_name_short) == ("Tuesday", "Dec")


def test_dim_date_has_5417_days_and_35_columns(spark):
    from arenalake.plans import marts as mt

    d = mt.dim_date(spark, mt.DIM_DATE_START, mt.DIM_DATE_END)
    assert d.count() == 5417 and len(d.columns) == 35
    assert d.agg(F.max("date_day")).first()[0] == dt.date(2030, 12, 30)


def test_every_date_has_a_fiscal_year_of_52_or_53_weeks(spark):
    days = rs.date_spine(spark, "day", dt.date(2014, 1, 1), dt.date(2025, 1, 1)).withColumnRenamed("date_period", "date_day")
    for month, week_start in ((12, 1), (1, 7), (6, 3)):
        rows = cl.fiscal_year_dates(days, "date_day", month, week_start).orderBy("date_day").collect()
        assert [r.date_day for r in rows] == [r.date_day for r in days.orderBy("date_day").collect()]
        years = sorted({(r.fiscal_year_number, r.fiscal_year_start_date, r.fiscal_year_end_date) for r in rows})
        for (n, _, end), (following, start, _) in zip(years, years[1:]):
            assert (following, start) == (n + 1, end + dt.timedelta(days=1))
        assert {((end - start).days + 1) / 7 for _, start, end in years} == {52, 53}
        assert all(r.fiscal_year_start_date <= r.date_day <= r.fiscal_year_end_date for r in rows)
        assert all(r.week_start_date.isoweekday() == week_start for r in rows)


def test_early_january_belongs_to_the_year_before(spark):
    days = [dt.date(2021, 1, d) for d in range(1, 8)] + [None]
    rows = cl.fiscal_periods(spark.createDataFrame([(d,) for d in days], "date_day date")).orderBy("date_day").collect()
    # 2020 closes on Sunday, 3 January 2021, with a 53rd week
    assert [(r.fiscal_year_number, r.fiscal_week_of_year) for r in rows] == [(2019, 53)] * 3 + [(2020, 1)] * 4
    assert [(r.fiscal_period_number, r.fiscal_week_of_period) for r in rows] == [(12, 5)] * 3 + [(1, 1)] * 4


def test_periods_have_four_five_and_four_weeks(spark):
    days = rs.date_spine(spark, "week", dt.date(2022, 1, 3), dt.date(2023, 1, 2)).withColumnRenamed("date_period", "date_day")
    weeks = cl.fiscal_periods(days).groupBy("fiscal_period_number", "fiscal_quarter_number").count().collect()
    assert sorted(tuple(w) for w in weeks) == [(p, (p + 2) // 3, 5 if p % 3 == 2 else 4) for p in range(1, 13)]
