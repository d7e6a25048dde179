"""Every check on a clean input (no rows) and on an input with a planted fault."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arenalake.operators import quality as qc

D = dt.date


def test_unique_not_null_accepted_values(spark):
    df = spark.createDataFrame([(1, "common"), (2, "Common"), (2, "rare"), (None, None), (None, "epic")], "id int, r string")
    assert {tuple(r) for r in qc.check_unique(df, "id").collect()} == {(2, 2)}
    assert qc.check_not_null(df, "id").count() == 2
    assert {tuple(r) for r in qc.check_accepted_values(df, "r", ["common", "rare", "epic"]).collect()} == {("Common", 1)}
    assert {tuple(r) for r in qc.check_not_accepted_values(df, "r", ["epic"]).collect()} == {("epic", 1)}
    clean = df.where("id = 1")
    assert qc.check_unique(clean, "id").count() == 0 and qc.check_not_null(clean, "id").count() == 0


def test_relationships_and_where(spark):
    child = spark.createDataFrame([(1, "P"), (2, "P"), (None, "P"), (3, "O")], "k int, side string")
    parent = spark.createDataFrame([(1,), (None,)], "k int")
    assert sorted(r.k for r in qc.check_relationships(child, "k", parent, "k").collect()) == [2, 3]
    only_p = qc.check_relationships_where(child, "k", parent, "k", F.col("side") == "P")
    assert [r.k for r in only_p.collect()] == [2]


def test_expression_and_range(spark):
    df = spark.createDataFrame([(0,), (1,), (None,), (4,), (-1,)], "v int")
    assert sorted(r.v for r in qc.check_expression(df, ">= 0", "v").collect()) == [-1]
    assert sorted(r.v for r in qc.check_accepted_range(df, "v", 0, 3).collect()) == [-1, 4]
    assert sorted(r.v for r in qc.check_accepted_range(df, "v", 0, 3, inclusive=False).collect()) == [-1, 0, 4]


def test_at_least_one_and_not_constant(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1), ("c", 2), ("c", 2), ("d", 1), ("d", 2)], "g string, v int")
    assert [tuple(r) for r in qc.check_at_least_one(df, "v", ["g"]).collect()] == [("a", 0)]
    assert sorted(tuple(r) for r in qc.check_not_constant(df, "v", ["g"]).collect()) == [("b", 1), ("c", 2)]
    empty = df.where("false")
    assert qc.check_at_least_one(empty, "v").count() == 1


def test_cardinality_equality_and_equality(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "v string")
    b = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "w string")
    got = {tuple(r) for r in qc.check_cardinality_equality(a, "v", b, "w").collect()}
    assert got == {("a", "x", 2), ("a", "y", 1), ("b", "x", 1), ("b", "y", 2)}
    c = spark.createDataFrame([("x",), ("z",), (None,)], "v string")
    diff = {tuple(r) for r in qc.check_equality(a, c, ["v"]).collect()}
    assert diff == {("a_minus_b", "y"), ("b_minus_a", "z")}
    f1 = spark.createDataFrame([("1", 0.12345678)], "id string, x double")
    f2 = spark.createDataFrame([("1", 0.12345679)], "id string, x double")
    assert qc.check_equality(f1, f2, precision=4).count() == 0
    assert qc.check_equality(f1, f2, precision=8).count() == 2


def test_rowcount_checks(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (3,)], "g int")
    b = spark.createDataFrame([(1,), (2,), (2,), (4,)], "g int")
    eq = {tuple(r) for r in qc.check_equal_rowcount(a, b, ["g"]).collect()}
    assert eq == {(1, 2, 1, 1), (2, 1, 2, 1)}
    fewer = {tuple(r) for r in qc.check_fewer_rows_than(a, b, ["g"]).collect()}
    assert fewer == {(1, 2, 1, 1)}
    assert qc.check_equal_rowcount(a, b, ["g"], missing_as_zero=True).count() == 4
    same = spark.createDataFrame([(1,), (2,)], "g int")
    assert [tuple(r) for r in qc.check_fewer_rows_than(same, same).collect()] == [(2, 2, 1)]


def test_exclusive_ranges(spark):
    rows = [
        ("m", "A", D(2026, 11, 1), D(2026, 11, 5)),
        ("m", "B", D(2026, 11, 4), D(2026, 11, 8)),
        ("m", "C", D(2026, 11, 8), D(2026, 11, 9)),
        ("n", "A", D(2026, 11, 5), D(2026, 11, 1)),
        ("o", "A", None, D(2026, 11, 1)),
    ]
    df = spark.createDataFrame(rows, "who string, what string, lo date, hi date")
    bad = {(r.who, r.what, r.reason) for r in qc.check_exclusive_ranges(df, "lo", "hi", ["who"]).collect()}
    assert bad == {("m", "A", "overlap"), ("n", "A", "inverted"), ("o", "A", "null_bound")}
    not_allowed = qc.check_exclusive_ranges(df.where("who = 'm' and what <> 'A'"), "lo", "hi", ["who"], gaps="required")
    assert {r.what for r in not_allowed.collect()} == {"B"}


def test_empty_string_proportion_recency_sequence_combination(spark):
    df = spark.createDataFrame(
        [("a", " ", D(2026, 11, 1), 1), ("a", "x", D(2026, 11, 2), None), ("b", None, D(2026, 11, 4), 3)],
        "g string, s string, d date, v int",
    )
    assert qc.check_not_empty_string(df, "s").count() == 1
    assert qc.check_not_empty_string(df, "s", trim_whitespace=False).count() == 0
    prop = {r.g: r.not_null_proportion for r in qc.check_not_null_proportion(df, "v", 0.9, 1.0, ["g"]).collect()}
    assert prop == {"a": 0.5}
    times = df.select("g", F.to_timestamp_ntz(F.col("d").cast("string")).alias("t"))
    stale = {r.g for r in qc.check_recency(times, "t", "2026-11-05 12:00:00", "day", 3, ["g"]).collect()}
    assert stale == {"a"}
    seq = spark.createDataFrame([("a", 1), ("a", 3), ("a", 5), ("b", 2), ("b", 3)], "g string, v int")
    assert qc.check_sequential_values(seq, "v", 2, group_by=["g"]).count() == 1
    gaps = qc.check_sequential_values(df, "d", 1, "day", ["g"]).collect()
    assert [(r.g, r.previous_d) for r in gaps] == []
    combo = spark.createDataFrame([("x", None), ("x", None), ("x", 1)], "a string, b int")
    assert [tuple(r) for r in qc.check_unique_combination(combo, ["a", "b"]).collect()] == [("x", None, 2)]


def test_ungrouped_ordered_checks_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    values = [rnd.randrange(0, 400) for _ in range(3000)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(13)
    got = sorted((r.v, r.previous_v) for r in qc.check_sequential_values(df, "v", 1).collect())
    ordered = sorted(v for v in values if v is not None)
    expected = sorted((cur, prev) for prev, cur in zip(ordered, ordered[1:]) if cur != prev + 1)
    assert got == expected

    spans = []
    for i, lo in enumerate(rnd.sample(range(2000), 500)):
        spans.append((i, D(2020, 1, 1) + dt.timedelta(days=lo), D(2020, 1, 1) + dt.timedelta(days=lo + rnd.randrange(1, 9))))
    ranges = spark.createDataFrame(spans, "id int, lo date, hi date").repartition(7)
    got = {r.id for r in qc.check_exclusive_ranges(ranges, "lo", "hi").collect()}
    by_order = sorted(spans, key=lambda s: (s[1], s[2]))
    expected = {a[0] for a, b in zip(by_order, by_order[1:]) if a[2] > b[1]}
    assert got == expected


@pytest.fixture
def many_slices(spark):
    """Small tables are cut into as many partitions as large ones."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_ungrouped_ranges_with_null_bounds(spark, many_slices):
    start = D(2020, 1, 1)
    chain = [(i, start + dt.timedelta(days=i), start + dt.timedelta(days=i + 2)) for i in range(400)]
    for missing in ([], [(900, None, start)], [(900, start, None), (901, None, None), (902, None, start), (903, start, start)]):
        ranges = spark.createDataFrame(chain + missing, "id int, lo date, hi date").repartition(7)
        rows = sorted(chain + missing, key=lambda r: (r[1] is None, r[1] or start, r[2] is None, r[2] or start))
        expected = {}
        for row, following in zip(rows, [*rows[1:], (None, None, None)]):
            if row[1] is None or row[2] is None:
                expected[row[0]] = "null_bound"
            elif row[1] >= row[2]:
                expected[row[0]] = "inverted"
            elif following[1] is not None and row[2] > following[1]:
                expected[row[0]] = "overlap"
        assert {r.id: r.reason for r in qc.check_exclusive_ranges(ranges, "lo", "hi").collect()} == expected


def test_clan_components_match_brute_force(spark):
    from arenalake.operators.components import clan_components

    # clans A-B share m1, B-C share m2, D alone, E-F share m3; a null member links nothing
    rows = [("A", "m1"), ("B", "m1"), ("B", "m2"), ("C", "m2"), ("D", "m4"), ("E", "m3"), ("F", "m3"), ("G", None)]
    df = spark.createDataFrame(rows, "clan_tag string, member_tag string")
    got = {r.clan_tag: (r.component, r.component_size) for r in clan_components(df).collect()}
    assert got == {
        "A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "E": ("E", 2), "F": ("E", 2),
    }


def test_unique_counts_keys_in_half_their_room(spark):
    key = "0123456789abcdef" * 2
    rows = [key, key, key.upper(), key + "\n", "", "", "a", None, None]
    found = qc.check_unique(spark.createDataFrame([(v,) for v in rows], "k string"), "k")
    assert {tuple(r) for r in found.collect()} == {(key, 2), ("", 2)}
    assert "unhex(" in found._jdf.queryExecution().optimizedPlan().toString()
