"""Find from the values alone which few columns together identify a table's rows.

Sets of columns are tried by size.  A set is not tried if it holds a smaller one that identifies the rows already.  Most others are
refuted by two rows that agree among a small class of their values; only sets that pass this are counted over all values.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.quality import union_all
from starloom.sources.raw import RAW_TABLES, Sources

Sets = dict[str, list[tuple[str, ...]]]


#: Values fall into so many classes; one of them is searched for repeats first.
CLASSES = 64


def _hashes(columns: tuple[str, ...]) -> list[Column]:
    """A row's values in some columns as a 128-bit hash; nulls differ from every value."""
    cells = [F.col(f"`{c}`") for c in columns]
    nulls = F.concat(*[c.isNull().cast("int").cast("string") for c in cells])
    return [F.xxhash64(F.lit(1), nulls, *cells).alias("a"), F.xxhash64(F.lit(2), nulls, *cells).alias("b")]


def _numbered(sets: Sets) -> list[tuple[str, tuple[str, ...]]]:
    return [(name, columns) for name, tried in sets.items() for columns in tried]


def _count_values(tables: dict[str, DataFrame], sets: Sets) -> dict[tuple[str, tuple[str, ...]], int]:
    """How many different values each set of columns has, from one pass over each table."""
    listed = _numbered(sets)
    if not listed:
        return {}
    frames = [tables[name].select(F.inline(F.array(*[F.struct(F.lit(listed.index((name, s))).alias("set"), *_hashes(s)) for s in tried])))
              for name, tried in sets.items() if tried]
    return {listed[r["set"]]: r["count"] for r in union_all(frames).distinct().groupBy("set").count().collect()}


def repeated(tables: dict[str, DataFrame], sets: Sets) -> set[tuple[str, tuple[str, ...]]]:
    """Sets of columns in which two different rows are seen to agree.

    All rows are read, but only values of one class are compared.  Whatever is found is certain; a set that is not found may still have
    repeats among the other values.
    """
    listed = _numbered(sets)
    if not listed:
        return set()
    frames = []
    for name, tried in sets.items():
        if tried:
            values = F.array(*[F.struct(F.lit(listed.index((name, s))).alias("set"), *_hashes(s)) for s in tried])
            row = _hashes(tuple(tables[name].columns))[0].alias("row")
            frames.append(tables[name].select(row, F.inline(F.filter(values, lambda v: F.pmod(v["a"], F.lit(CLASSES)) == 0))))
    agree = F.min("row") != F.max("row")
    found = union_all(frames).groupBy("set", "a", "b").agg(agree.alias("agree")).where("agree").select("set").distinct()
    return {listed[r["set"]] for r in found.collect()}


def find_unique_columns(tables: dict[str, DataFrame], most: int = 3) -> dict[str, tuple[int, list[tuple[str, ...]]]]:
    """For each table its number of different rows and the smallest sets of up to ``most`` columns that identify them.

    Columns with nulls are in no set.  Rows that repeat as a whole count once; an empty table has no sets.
    """
    whole = {name: [tuple(t.columns)] for name, t in tables.items()}
    rows = {name: n for (name, _), n in _count_values(tables, whole).items()}
    filled = {}
    for name in rows:
        nulls = tables[name].agg(*[F.count_if(F.col(f"`{c}`").isNull()) for c in tables[name].columns]).first()
        filled[name] = [c for c, n in zip(tables[name].columns, nulls, strict=True) if n == 0]
    found: Sets = {name: [] for name in tables}
    for size in range(1, most + 1):
        tried = {name: [s for s in combinations(filled[name], size) if not any(set(known) <= set(s) for known in found[name])] for name in rows}
        refuted = repeated(tables, tried)
        left = {name: [s for s in sets if (name, s) not in refuted] for name, sets in tried.items()}
        for (name, columns), n in _count_values(tables, left).items():
            if n == rows[name]:
                found[name].append(columns)
    return {name: (rows.get(name, 0), sorted(found[name])) for name in tables}


def raw_unique_columns(src: Sources) -> DataFrame:
    """The smallest sets of columns that identify the raw tables' rows, one row for each set."""
    found = find_unique_columns({name: src.table(name) for name in RAW_TABLES})
    return src.payments.sparkSession.createDataFrame(
        [(name, ", ".join(columns), len(columns), rows) for name, (rows, sets) in found.items() for columns in sets],
        "table_name string, columns string, n_columns int, different_rows long")
