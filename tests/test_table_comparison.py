"""Unique column sets, store visits and differences between table versions against brute force."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest

from helpers import assert_same, duck, rows_of
from starloom.operators.differences import changed_ranges, differences
from starloom.plans import entrypoints as jobs
from starloom.plans import star_differences, store_visits, unique_columns
from starloom.sources.raw import RAW_TABLES


def brute_unique_columns(con, table):
    frame = con.sql(f"SELECT DISTINCT * FROM {table}").df()
    filled = [c for c in frame.columns if frame[c].notna().all()]
    found = []
    for size in (1, 2, 3):
        for columns in combinations(filled, size):
            if not any(set(f) <= set(columns) for f in found) and not frame.duplicated(list(columns)).any():
                found.append(columns)
    return [(table, ", ".join(c), len(c), len(frame)) for c in found] if len(frame) else []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_unique_columns(spark, folder, request):
    path = request.getfixturevalue(folder)
    con = duck(path)
    expected = [row for table in RAW_TABLES for row in brute_unique_columns(con, table)]
    assert sorted(tuple(r) for r in jobs.find_unique_columns(spark, path).collect()) == sorted(expected)


def test_unique_columns_of_odd_tables(spark):
    rows = [("a", "bc", None, 1), ("ab", "c", 1, 1), ("a", "c", 2, 1), ("a", "c", 2, 1)]
    tables = {"pairs": spark.createDataFrame(rows, "x string, `y.z` string, n int, one int"), "none": spark.createDataFrame([], "x int")}
    assert unique_columns.find_unique_columns(tables) == {"pairs": (3, [("x", "y.z")]), "none": (0, [])}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_store_visits(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(jobs.store_visits(spark, path), duck(path), store_visits.STORE_VISITS_SQL)


def test_visits_reach_over_midnight_and_end_after_the_gap(spark):
    def at(day, hour, second=0):
        return dt.datetime(2000, 1, day, hour, 0, second)

    times = [at(1, 20), at(1, 22), at(2, 0), at(2, 2, 1), at(2, 4, 1), at(2, 4, 1)]
    rentals = spark.createDataFrame([(1, 5, t) for t in times] + [(1, 6, at(1, 21))], "customer_id long, store_id long, rental_date timestamp_ntz")
    assert rows_of(store_visits.visits(rentals)) == [
        (1, 5, at(1, 20), at(2, 0), 3), (1, 5, at(2, 2, 1), at(2, 4, 1), 3), (1, 6, at(1, 21), at(1, 21), 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_star_differences(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(star_differences.star_differences(spark, path), duck(path), star_differences.STAR_DIFFERENCES_SQL)


def test_differences_compare_only_ranges_that_differ(spark):
    old = spark.createDataFrame([(i, i % 7, None if i % 3 else "x") for i in range(100)], "id long, a long, b string")
    new = spark.createDataFrame([(i, i % 7 + (i == 42), "y" if i == 43 else None if i % 3 else "x") for i in range(1, 101)], old.schema)
    assert rows_of(changed_ranges(old, new, "id", 10)) == [(0,), (4,), (10,)]
    assert {tuple(r) for r in differences(old, new, "id", 10).collect()} == {
        (0, "removed", None), (42, "changed", "a"), (43, "changed", "b"), (100, "added", None)}
    assert differences(old, old, "id").count() == 0


def test_repeats_refute_most_sets_before_all_values_are_counted(spark, monkeypatch):
    rows = [(i, i // 2, i // 2 % 500, i % 2) for i in range(4000)]
    table = spark.createDataFrame(rows, "id long, pair long, few long, side long")
    counted, count = [], unique_columns._count_values
    monkeypatch.setattr(unique_columns, "_count_values", lambda tables, sets: counted.append(sets) or count(tables, sets))
    assert unique_columns.find_unique_columns({"t": table}) == {"t": (4000, [("id",), ("pair", "side")])}
    assert ("pair",) not in counted[1]["t"] and ("pair", "few") not in counted[2]["t"]
