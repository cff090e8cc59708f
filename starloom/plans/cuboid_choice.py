"""Choose which groupings of the revenue cube to store, so that all others are answered by reading few cells.

The choice needs only the number of cells of each grouping.  These are counted without making the groupings; revenue is summed for the
chosen ones alone.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import materialize
from starloom.plans.rental import STAR_SQL, Star, build_star_frames
from starloom.sources.raw import read_sources
from starloom.sources.store import TableSet, warehouse_root

ATTRIBUTES = ["customer_city", "day", "month", "rating", "store_city", "title"]
MONEY = "decimal(38,2)"
#: Two months of 31 days each, as bits.
DAYS = [f"days_{i}" for i in range(7)]


def revenue_cells(star: Star) -> DataFrame:
    """Revenue in cents by all attributes, the grouping from which all others follow."""
    per_customer = (
        star.facts.join(star.dates().select("date_key", "day", "month"), "date_key").join(star.movies("rating", "title"), "movie_key")
        .join(star.stores("city").withColumnRenamed("city", "store_city"), "store_key")
        .groupBy("customer_key", *ATTRIBUTES[1:]).agg(F.sum((F.col("sales_amount") * 100).cast("long")).alias("cents"))
    )
    return per_customer.join(star.customers("city").withColumnRenamed("city", "customer_city"), "customer_key").groupBy(*ATTRIBUTES).agg(
        F.sum("cents").alias("cents"))


def _unite_days(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.bit_or(w).alias(w) for w in DAYS])


def count_cells(cells: DataFrame) -> dict[str, int]:
    """The number of cells of every grouping, by its name.

    Months and days are held as the bits of a year's calendar, so that one row tells the cells of four groupings.  Groupings by title are
    counted where the title's rows lie; the others follow from the few combinations of the remaining attributes.
    """
    bit = F.expr("shiftleft(1L, CAST(month % 2 * 31 + day - 1 AS INT))")
    calendar = [F.when(F.floor(F.col("month") / 2) == i, bit).otherwise(F.lit(0).cast("long")).alias(w) for i, w in enumerate(DAYS)]
    others = ["customer_city", "rating", "store_city"]
    days = materialize(_unite_days(cells.select("title", *others, *calendar), "title", *others))
    subsets = [c for n in range(len(others) + 1) for c in combinations(others, n)]
    kept = F.inline(F.array(*[F.struct(F.lit(i).alias("subset"), *[(F.col(a) if a in c else F.lit(None).cast("string")).alias(f"{a}_") for a in others])
                              for i, c in enumerate(subsets)]))
    halves = [F.col(w).bitwiseAND((1 << 31) - 1) for w in DAYS] + [F.shiftright(w, 31) for w in DAYS]
    filled = [F.sum(F.expr(n).cast("long")).alias(name) for name, n in (
        ("day,month", "+".join(f"bit_count({w})" for w in DAYS)), ("day", "bit_count(" + "|".join(f"h{i}" for i in range(len(halves))) + ")"),
        ("month", "+".join(f"int(h{i} <> 0)" for i in range(len(halves)))), ("", "1"))]
    counted = {}
    for rows, title in ((days.repartition("title"), ["title"]), (_unite_days(days, *others), [])):
        groups = _unite_days(rows.select(*title, *DAYS, kept), *title, "subset", *[f"{a}_" for a in others])
        for r in groups.select("subset", *DAYS, *[h.alias(f"h{i}") for i, h in enumerate(halves)]).groupBy("subset").agg(*filled).collect():
            for dates in ("day,month", "day", "month", ""):
                counted[",".join(sorted([*subsets[r["subset"]], *title, *filter(None, dates.split(","))]))] = r[dates]
    return counted


def choose(cells: dict[str, int], most: int = 7) -> tuple[list[str], dict[str, str]]:
    """The groupings to store, in this order, and for each grouping the stored one that answers it.

    ``cells`` has the number of cells by name.  The finest is stored first; then, up to ``most`` times, the one that lowers the cells read for
    all groupings most.  Ties go to fewer attributes, then the smaller name.
    """
    parts = {name: frozenset(name.split(",")) - {""} for name in cells}

    def order(name: str) -> tuple[int, int, str]:
        return cells[name], len(parts[name]), name

    finest = max(cells, key=lambda name: len(parts[name]))
    stored, answer = [finest], dict.fromkeys(cells, finest)
    for _ in range(most):
        def saved(new: str) -> int:
            return sum(max(0, cells[answer[name]] - cells[new]) for name in cells if parts[name] <= parts[new])

        best = min((name for name in cells if name not in stored), key=lambda name: (-saved(name), len(parts[name]), name), default=None)
        if best is None or not saved(best):
            break
        stored.append(best)
        answer = {name: min((s for s in stored if parts[name] <= parts[s]), key=order) for name in cells}
    return stored, answer


def store_cuboids(spark: SparkSession, star: Star, root: str) -> DataFrame:
    """Store the chosen groupings with their revenue under ``root``; returns how each grouping is answered."""
    finest = materialize(revenue_cells(star))
    names = [",".join(c) for n in range(len(ATTRIBUTES) + 1) for c in combinations(ATTRIBUTES, n)]
    counted = count_cells(finest)
    cells = {name: counted.get(name, 0) for name in names}
    stored, answer = choose(cells)
    tables = {stored[0]: finest}
    for name in stored[1:]:  # each from the smallest one before it that has its attributes
        kept = [a for a in name.split(",") if a]
        finer = min((s for s in tables if set(kept) <= set(s.split(","))), key=lambda s: cells[s])
        tables[name] = materialize(tables[finer].groupBy(*kept).agg(F.sum("cents").alias("cents")))
    revenue = (F.col("cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("revenue")
    TableSet(spark, root).commit({name or "total": table.select(*table.columns[:-1], revenue) for name, table in tables.items()})
    rows = [(name, cells[name], stored.index(name) + 1 if name in stored else None, answer[name], cells[answer[name]]) for name in names]
    return spark.createDataFrame(rows, "name string, cells long, stored int, answered_from string, cost long")


def store_best_cuboids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the best groupings of the revenue cube of the star built from a folder of raw tables."""
    return store_cuboids(spark, build_star_frames(read_sources(spark, base_dir)), warehouse_root(spark, "cuboids", base_dir))


# DuckDB statement of the cells of each grouping, used by the tests.
GROUPING_CELLS_SQL = STAR_SQL + f"""
, cells AS (
  SELECT c.city AS customer_city, day, month, rating, s.city AS store_city, title, sum(sales_amount) AS revenue
  FROM facts JOIN dim_date USING (date_key) JOIN dim_movie USING (movie_key) JOIN dim_store s USING (store_key)
  JOIN dim_customer c USING (customer_key) GROUP BY ALL)
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({a}) = 0 THEN '{a}' END" for a in ATTRIBUTES)}) AS name, sum(revenue) AS revenue
FROM cells GROUP BY CUBE ({", ".join(ATTRIBUTES)})
"""
