"""Find from the values alone how tables refer to each other.

Columns of one type are compared by bringing equal values together, each with how often every column holds it.  This is done first for
a small class of values: a column that misses too many of a key's values there can't refer to it, whatever the other values are.  Only
columns that may still refer to each other are then compared over all values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.quality import union_all
from starloom.sources.raw import RAW_SCHEMAS, RAW_TABLES, Sources

#: Longer values are compared by their SHA-256.
LONG_VALUE = 64

#: Values fall into so many classes; one of them is compared first.
CLASSES = 16

#: Values of these types are compared as they are, others as text.
PLAIN_TYPES = (T.IntegralType, T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType)

Pair = tuple[str, str]


def _value(field: T.StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, PLAIN_TYPES):
        return value
    value = value.cast("string")
    return F.when(F.length(value) > LONG_VALUE, F.concat(F.lit("#"), F.sha2(value, 256))).otherwise(value)


def _fields(tables: dict[str, DataFrame]) -> dict[str, tuple[str, T.StructField]]:
    """Each column's table and field by its full name."""
    return {f"{name}.{field.name}": (name, field) for name, table in tables.items() for field in table.schema}


def _count_filled(tables: dict[str, DataFrame]) -> dict[str, tuple[int, int, int]]:
    """For each column with values: its table's rows, those it fills, and the hash of one of its values."""
    counts = []
    for name, table in tables.items():
        columns = []
        for field in table.schema:
            value = _value(field)
            columns.append(F.struct(F.lit(f"{name}.{field.name}").alias("column"), F.count("*").alias("rows"), F.count(value).alias("filled"),
                                    F.min(F.when(value.isNotNull(), F.xxhash64(value))).alias("example")))
        if columns:
            counts.append(table.agg(F.array(*columns).alias("columns")).select(F.inline("columns")))
    return {r["column"]: (r["rows"], r["filled"], r["example"]) for r in union_all(counts).where("filled > 0").collect()}


def _groups(pairs: set[Pair]) -> list[set[str]]:
    """The columns of ``pairs``, those together that pairs connect."""
    groups: list[set[str]] = []
    for pair in pairs:
        met = [g for g in groups if not g.isdisjoint(pair)]
        groups = [g for g in groups if g.isdisjoint(pair)] + [set(pair).union(*met)]
    return groups


def _compare(tables: dict[str, DataFrame], pairs: set[Pair], chosen: Column | None = None) -> tuple[dict[Pair, int], dict[str, int], set[str]]:
    """Compare the columns of ``pairs`` with their keys, in all values or those ``chosen`` by a condition on ``value``.

    Returns for each pair the rows of the column whose value the key holds, for each column its filled rows, and the columns that hold a
    value twice.
    """
    fields = _fields(tables)
    names = list(fields)
    frames = []
    for group in _groups(pairs):
        columns = sorted(names.index(c) for c in group)
        keys = sorted({names.index(key) for _, key in pairs if key in group})
        cells = []
        for name, table in tables.items():
            own = [F.struct(F.lit(i).alias("column"), _value(fields[names[i]][1]).alias("value")) for i in columns if fields[names[i]][0] == name]
            if own:
                cells.append(table.select(F.inline(F.array(*own))))
        filled = union_all(cells).where("value IS NOT NULL")
        held = (filled if chosen is None else filled.where(chosen)).groupBy("value").agg(
            *[F.count_if(F.col("column") == i).alias(f"n{i}") for i in columns])
        # Besides the keys, each value meets a "key" of -1 that holds everything: it counts the columns' own rows.
        holders = [F.struct(F.lit(-1).alias("key"), F.lit(1).cast("long").alias("held"))] + [
            F.struct(F.lit(i).alias("key"), F.col(f"n{i}").alias("held")) for i in keys]
        holding = F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"n{i}").alias("n")) for i in columns])
        frames.append(held.select("*", F.inline(F.array(*holders))).where("held > 0").select("key", F.inline(holding)).where("n > 0")
                      .groupBy("column", "key").agg(F.sum("n").alias("found"), F.max("n").alias("most")))
    rows = union_all(frames).collect() if frames else []
    alone = [r for r in rows if r["key"] < 0]
    return ({(names[r["column"]], names[r["key"]]): r["found"] for r in rows if r["key"] >= 0},
            {names[r["column"]]: r["found"] for r in alone}, {names[r["column"]] for r in alone if r["most"] > 1})


def possible_references(tables: dict[str, DataFrame], least_percent: int = 99) -> set[Pair]:
    """Pairs of columns that a few of their values don't refute; all references are among them."""
    fields = _fields(tables)
    counts = _count_filled(tables)
    keys = [c for c, (rows, filled, _) in counts.items() if filled == rows]
    pairs = {(c, key) for key in keys for c in counts if c != key and fields[c][1].dataType == fields[key][1].dataType}
    # A class may hold no value of a short column, so one value of each column is compared too.
    value_hash = F.xxhash64("value")
    chosen = (F.pmod(value_hash, F.lit(CLASSES)) == 0) | value_hash.isin([example for _, _, example in counts.values()])
    found, seen, repeated = _compare(tables, pairs, chosen)

    def may_refer(column: str, key: str) -> bool:
        filled = counts[column][1]
        missed = seen[column] - found.get((column, key), 0)
        return key not in repeated and (filled - missed) * 100 >= filled * least_percent

    return {pair for pair in pairs if may_refer(*pair)}


def find_references(tables: dict[str, DataFrame], least_percent: int = 99) -> DataFrame:
    """Pairs of columns of one type where ``least_percent`` of the first one's filled rows or more hold a value of the second, a key.

    A key has no null and no value twice.  ``filled`` counts the first column's filled rows, ``found`` those with a value of the key.
    """
    pairs = possible_references(tables, least_percent)
    found, filled, repeated = _compare(tables, pairs)
    references = [(c, key, filled[c], n) for (c, key), n in found.items()
                  if (c, key) in pairs and key not in repeated and n * 100 >= filled[c] * least_percent]
    return next(iter(tables.values())).sparkSession.createDataFrame(
        references, "column_name string, refers_to string, filled long, found long")


def raw_references(src: Sources) -> DataFrame:
    """The references among the raw tables."""
    return find_references({name: src.table(name) for name in RAW_TABLES})


def _references_sql() -> str:
    columns = [(f"{t}.{f.name}", f.dataType.simpleString(), t, f.name) for t in RAW_TABLES for f in RAW_SCHEMAS[t].fields]
    cells = " UNION ALL ".join(
        f"SELECT '{name}' AS col, '{kind}' AS type, CAST({column} AS VARCHAR) AS v FROM {table}" for name, kind, table, column in columns)
    return f"""
WITH cells AS ({cells}),
counted AS (SELECT col, type, v, count(*) AS n FROM cells GROUP BY ALL),
keys AS (SELECT col FROM counted GROUP BY col HAVING count(*) = sum(n) AND count(v) = count(*)),
filled AS (SELECT col, sum(n) AS filled FROM counted WHERE v IS NOT NULL GROUP BY col)
SELECT a.col AS column_name, b.col AS refers_to, CAST(any_value(filled) AS BIGINT) AS filled, CAST(sum(a.n) AS BIGINT) AS found
FROM counted a JOIN counted b ON a.v = b.v AND a.type = b.type AND a.col <> b.col JOIN filled f ON f.col = a.col
WHERE b.col IN (SELECT col FROM keys)
GROUP BY a.col, b.col HAVING sum(a.n) * 100 >= any_value(filled) * 99
"""


# DuckDB statement of the same result, used by the tests.
FIND_REFERENCES_SQL = _references_sql()
