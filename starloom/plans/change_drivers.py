"""What drove the change of revenue from month to month.

Groups of sales (one to three attributes fixed) are compared with what they would have sold had all sales changed alike.  Facts are
summed to one row per month and combination of attributes first, so the groups are searched on a small table.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import materialize
from starloom.plans.rental import STAR_SQL, Star

ATTRIBUTES = ["customer_country", "is_weekend", "language", "rating", "store_key"]
MONEY = "decimal(38,2)"


def monthly_profiles(star: Star) -> DataFrame:
    """Revenue of each month (its first day) and combination of attributes."""
    month = F.trunc("date", "month").alias("month")
    per_customer = (
        star.facts.join(star.dates().select("date_key", month, "is_weekend"), "date_key").join(star.movies("language", "rating"), "movie_key")
        .groupBy("month", "customer_key", *ATTRIBUTES[1:]).agg(F.sum("sales_amount").alias("revenue"))
    )
    return per_customer.join(star.stores(), "store_key").join(
        star.customers("country").withColumnRenamed("country", "customer_country"), "customer_key").groupBy(
        "month", *ATTRIBUTES).agg(F.sum("revenue").cast(MONEY).alias("revenue"))


def _in_groups(rows: DataFrame, attributes: list[str], most: int, always: str | None = None) -> DataFrame:
    """Each row once for every group it is in: ``fixed`` has a bit for each attribute that the group fixes, the others are null.

    All groups fix the attribute ``always``, if given; the rows stay where they lie.
    """
    types = dict(rows.dtypes)
    free = [a for a in attributes if a != always]
    chosen = [c for n in range(0 if always else 1, most + (0 if always else 1)) for c in combinations(free, n)]
    groups = F.array(*[F.struct(
        F.lit(sum(1 << attributes.index(a) for a in (*c, *([always] if always else [])))).alias("fixed"),
        *[(F.col(a) if a in c else F.lit(None).cast(types[a])).alias(f"{a}_") for a in free]) for c in chosen])
    others = [c for c in rows.columns if c not in free]
    return rows.select(*others, F.inline(groups)).withColumnsRenamed({f"{a}_": a for a in free})


def _with_key(groups: DataFrame, attributes: list[str]) -> DataFrame:
    """The groups with a 128-bit hash of what they fix, ``key_1`` and ``key_2``."""
    nulls = sum((F.col(a).isNull().cast("int") * (1 << i) for i, a in enumerate(attributes)), F.lit(0))
    return groups.withColumns({f"key_{i}": F.xxhash64(F.lit(i), "fixed", nulls, *attributes) for i in (1, 2)})


def _driver(attributes: list[str]) -> Column:
    """A group's name."""
    return F.concat_ws("; ", *[
        F.when(F.col("fixed").bitwiseAND(1 << i) != 0, F.concat(F.lit(f"{a}="), F.coalesce(F.col(a).cast("string"), F.lit("null"))))
        for i, a in enumerate(attributes)])


def change_drivers(profiles: DataFrame, attributes: list[str], most_fixed: int = 3, ranks: int = 5, least_score: float = 0.01) -> DataFrame:
    """For each month the groups whose revenue moved most out of line; no two of a month share a sale.

    ``profiles`` has ``month``, the attributes and ``revenue``.  A month is compared with the one before it if both have revenue above 0.
    Groups are taken in order of their score; of equal ones, that with fewer attributes, then the first by name.  The last attribute should
    be the one with most values: groups that fix it are summed where its rows lie.
    """
    profiles = materialize(profiles.select("month", *attributes, (F.col("revenue") * 100).cast("long").alias("cents")))
    totals = profiles.groupBy("month").agg(F.sum("cents").alias("total")).where("total > 0")
    compared = F.broadcast(materialize(totals.join(  # one row per month
        totals.select(F.add_months("month", 1).alias("month"), F.col("total").alias("total_before")), "month")))
    none = F.lit(0).cast("long")
    sides = F.array(*[F.struct(day.alias("month"), before.alias("previous"), now.alias("revenue")) for day, before, now in (
        (F.add_months("month", 1), F.col("cents"), none), (F.col("month"), none, F.col("cents")))])
    *others, last = attributes

    def both_months(rows: DataFrame) -> DataFrame:
        return rows.select(*[a for a in attributes if a in rows.columns], F.inline(sides)).join(compared.select("month"), "month")

    def summed(groups: DataFrame) -> DataFrame:
        return groups.groupBy("month", "fixed", *[a for a in attributes if a in groups.columns]).agg(
            F.sum("previous").alias("previous"), F.sum("revenue").alias("revenue"))

    without_last = profiles.groupBy("month", *others).agg(F.sum("cents").alias("cents"))
    sums = summed(_in_groups(both_months(profiles.repartition(last)), attributes, most_fixed, last)).unionByName(
        summed(_in_groups(both_months(without_last), others, most_fixed)), allowMissingColumns=True)
    before, now = F.col("previous") / 100, F.col("revenue") / 100
    size = F.abs(now) + F.abs("expected")
    left = materialize(_with_key(sums.join(compared, "month").withColumn("expected", before * (F.col("total") / 100) / (F.col("total_before") / 100)).withColumn(
        "score", F.when(size > 0, (now - F.col("expected")) ** 2 / size).otherwise(0.0)).where(F.col("score") >= least_score), attributes).drop("total", "total_before"))
    listed = None
    for rank in range(1, ranks + 1):
        highest = F.broadcast(left.groupBy("month").agg(F.max("score").alias("score")))
        first = F.min_by(F.struct(*left.columns[1:], _driver(attributes).alias("driver")), F.struct(F.bit_count("fixed"), _driver(attributes)))
        best = materialize(left.join(highest, ["month", "score"]).select(*left.columns).groupBy("month").agg(first.alias("first")).select("month", "first.*"))
        money = [(F.col(c).cast("decimal(20,0)") / 100).cast(MONEY).alias(c) for c in ("previous", "revenue")]
        ranked = best.select("month", F.lit(rank).alias("rank"), "driver", *money, "expected")
        listed = ranked if listed is None else listed.unionByName(ranked)
        if rank < ranks:
            # The sales of the chosen group, and every group that one of them is in.
            chosen = F.broadcast(best.select("month", F.col("fixed").alias("chosen"), *[F.col(a).alias(f"chosen_{a}") for a in attributes]))
            inside = [(F.col("chosen").bitwiseAND(1 << i) == 0) | F.col(a).eqNullSafe(F.col(f"chosen_{a}")) for i, a in enumerate(attributes)]
            taken = both_months(profiles).join(chosen, "month").where(reduce(and_, inside)).select("month", *attributes).distinct()
            keys = _with_key(_in_groups(taken, attributes, most_fixed), attributes).select("month", "key_1", "key_2").distinct()
            left = materialize(left.join(keys, ["month", "key_1", "key_2"], "left_anti").select(*left.columns))
    return listed


def revenue_change_drivers(star: Star) -> DataFrame:
    """The five groups of sales that drove each month's change in revenue."""
    return change_drivers(monthly_profiles(star), ATTRIBUTES)


# DuckDB statement of the monthly revenue by attributes, used by the tests.
MONTHLY_PROFILES_SQL = STAR_SQL + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, c.country AS customer_country, is_weekend, language, rating, store_key,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS revenue
FROM facts JOIN dim_date USING (date_key) JOIN dim_movie USING (movie_key) JOIN dim_store s USING (store_key)
JOIN dim_customer c USING (customer_key) GROUP BY ALL
"""
