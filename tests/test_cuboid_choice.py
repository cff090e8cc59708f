"""The choice of stored groupings: the greedy rule on small numbers, and what is stored."""

from __future__ import annotations

from itertools import combinations

from helpers import duck
from starloom.plans import cuboid_choice
from starloom.plans.entrypoints import star
from starloom.sources.store import TableSet


def test_choice_lowers_the_cost_most():
    """Worked by hand: "a" saves 60 for itself and 60 for "", "b" 70 + 70; afterwards "a" saves 60 for itself, "" 29 more."""
    cells = {"a,b": 100, "a": 40, "b": 30, "": 1}
    assert cuboid_choice.choose(cells) == (["a,b", "b", "a", ""], {"a,b": "a,b", "a": "a", "b": "b", "": ""})
    assert cuboid_choice.choose(cells, most=1) == (["a,b", "b"], {"a,b": "a,b", "a": "a,b", "b": "b", "": "b"})


def test_nothing_is_stored_that_saves_nothing():
    assert cuboid_choice.choose({"a,b": 5, "a": 5, "b": 5, "": 5}) == (["a,b"], dict.fromkeys(["a,b", "a", "b", ""], "a,b"))


def test_cells_are_counted_without_making_them(spark, monkeypatch):
    rows = [(c, d, m, r, s, t, 100) for c, d, m, r, s, t in [
        ("A", 1, 1, "G", "X", "one"), ("A", 31, 1, "G", "X", "one"), ("A", 1, 2, "G", "Y", "one"), (None, 1, 12, None, "X", "two"), ("", 1, 12, "G", "X", None)]]
    cells = spark.createDataFrame(rows, "customer_city string, day short, month short, rating string, store_city string, title string, cents long")
    kept = []
    monkeypatch.setattr(cuboid_choice, "materialize", lambda df: kept.append(df.count()) or df)
    names = [c for n in range(7) for c in combinations(cuboid_choice.ATTRIBUTES, n)]
    assert cuboid_choice.count_cells(cells) == {",".join(c): len({tuple(r[cuboid_choice.ATTRIBUTES.index(a)] for a in c) for r in rows}) for c in names}
    assert sum(kept) <= len(rows)


def test_stored_groupings(spark, sf001, scratch):
    con = duck(sf001)
    expected = dict(con.sql(f"SELECT name, count(*) FROM ({cuboid_choice.GROUPING_CELLS_SQL}) GROUP BY name").fetchall())
    rows = cuboid_choice.store_cuboids(spark, star(spark, sf001), scratch).collect()
    assert {r.name: r.cells for r in rows} == expected and len(rows) == 64
    attributes = cuboid_choice.ATTRIBUTES
    assert {r.name for r in rows} == {",".join(c) for n in range(7) for c in combinations(attributes, n)}
    stored, answer = cuboid_choice.choose(expected)
    assert {r.name: r.answered_from for r in rows} == answer and all(r.cost == expected[r.answered_from] for r in rows)
    assert [r.name for r in sorted((r for r in rows if r.stored), key=lambda r: r.stored)] == stored
    tables = TableSet(spark, scratch).current()
    total = con.sql(f"SELECT sum(revenue) FROM ({cuboid_choice.GROUPING_CELLS_SQL}) WHERE name = ''").fetchall()[0][0]
    for name in stored:
        table = tables[name or "total"]
        assert table.count() == expected[name] and table.columns == [*filter(None, name.split(",")), "revenue"]
        assert table.agg({"revenue": "sum"}).first()[0] == total
