"""Combinations of sale attributes that many sales share.

Attributes are decided one after the other: each is fixed to its value or left free.  After each one, combinations
with too few sales are dropped, so nothing that contains them is ever computed.  Among those left, the sales of one choice of fixed attributes
are divided, so there are at most ``1 / share`` per choice, whatever the number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import materialize
from starloom.plans.rental import STAR_SQL, Star

ATTRIBUTES = ["year", "quarter", "is_weekend", "store_country", "customer_country", "rating", "language", "rental_duration"]
MONEY = "decimal(38,2)"


def sale_profiles(star: Star) -> DataFrame:
    """Sales and revenue of each distinct combination of all attributes.

    Facts are summed per customer before they meet the customers, so a shared account is one row there for each combination.
    """
    per_customer = (
        star.facts.join(star.dates().select("date_key", "year", "quarter", "is_weekend"), "date_key")
        .join(star.movies("rating", "language", "rental_duration"), "movie_key")
        .join(star.stores("country").withColumnRenamed("country", "store_country"), "store_key")
        .groupBy("customer_key", *[a for a in ATTRIBUTES if a != "customer_country"])
        .agg(F.count("*").alias("sales"), F.sum("sales_amount").alias("revenue"))
    )
    return per_customer.join(star.customers("country").withColumnRenamed("country", "customer_country"), "customer_key").groupBy(
        *ATTRIBUTES).agg(F.sum("sales").alias("sales"), F.sum("revenue").cast(MONEY).alias("revenue"))


def frequent_combinations(profiles: DataFrame, attributes: list[str], least_percent: int = 1) -> DataFrame:
    """All combinations of values of any ``attributes`` that ``least_percent`` of the sales or more have; null where left free.

    ``profiles`` has the attributes, ``sales`` and ``revenue``.
    """
    rows = materialize(profiles.select(*attributes, F.lit(0).alias("fixed"), "sales", "revenue"))
    total = rows.agg(F.sum("sales")).first()[0] or 0
    for i, attribute in enumerate(attributes):
        value = F.col(attribute)
        choices = F.array(F.struct(value.alias("value"), F.lit(1 << i).alias("bit")),
                          F.struct(F.lit(None).cast(rows.schema[attribute].dataType).alias("value"), F.lit(0).alias("bit")))
        others = [a for a in attributes if a != attribute]
        chosen = materialize(
            rows.select(*others, "fixed", "sales", "revenue", F.inline(choices)).withColumnRenamed("value", attribute)
            .groupBy(*attributes, (F.col("fixed") + F.col("bit")).alias("fixed"))
            .agg(F.sum("sales").alias("sales"), F.sum("revenue").cast(MONEY).alias("revenue")))
        decided = F.struct("fixed", *attributes[:i + 1])
        frequent = chosen.groupBy(decided.alias("combination")).agg(F.sum("sales").alias("n")).where(F.col("n") * 100 >= total * least_percent)
        # At most 100 / least_percent combinations for each of the choices of fixed attributes.
        rows = chosen.join(F.broadcast(frequent), decided == F.col("combination"), "left_semi")
    return rows.select(*attributes, "sales", "revenue")


def frequent_sale_profiles(star: Star) -> DataFrame:
    """Combinations of eight attributes that at least one sale in a hundred has."""
    return frequent_combinations(sale_profiles(star), ATTRIBUTES)


# DuckDB statement of the same result, used by the tests.
FREQUENT_SALE_PROFILES_SQL = STAR_SQL + f"""
SELECT d.year, d.quarter, d.is_weekend, s.country AS store_country, c.country AS customer_country, m.rating, m.language, m.rental_duration,
       count(*) AS sales, CAST(sum(f.sales_amount) AS DECIMAL(38,2)) AS revenue
FROM facts f JOIN dim_date d USING (date_key) JOIN dim_store s USING (store_key) JOIN dim_movie m USING (movie_key)
JOIN dim_customer c USING (customer_key)
GROUP BY CUBE ({"d.year, d.quarter, d.is_weekend, s.country, c.country, m.rating, m.language, m.rental_duration"})
HAVING count(*) * 100 >= (SELECT count(*) FROM facts)
"""
