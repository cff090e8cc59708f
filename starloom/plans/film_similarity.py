"""Films alike by who rents them, for 'customers also rented' suggestions.

Counting the pairs of films within each customer's rentals works for people, but not for a shared account
that rents nearly the whole catalogue.  Such broad accounts are few, and films are alike to them: films rented by the
same broad accounts form a class.  Two films without another customer in common differ only in how many customers they have, so
only the smallest films of a class can be among another film's most similar ones, and the rest need no comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import broadcast_if_small, skew_safe_join
from starloom.operators.keys import materialize
from starloom.operators.ranking import top_k_per_group
from starloom.sources.raw import Sources, read_sources

#: A customer who rented more films than this is a broad account.
BROAD = 1000


def _pairs_in_common(rented: DataFrame) -> DataFrame:
    """Pairs of films in both directions with the number of customers who rented both."""
    other = rented.select("customer_id", F.col("film_id").alias("similar_film_id"))
    counted = (
        rented.join(other, "customer_id").where("film_id < similar_film_id")
        .groupBy("film_id", "similar_film_id").agg(F.count("*").alias("both"))
    )
    directions = [F.struct(F.col(a).alias("film_id"), F.col(b).alias("similar_film_id"), "both")
                  for a, b in (("film_id", "similar_film_id"), ("similar_film_id", "film_id"))]
    return counted.select(F.inline(F.array(*directions)))


def _pairs_by_account(films: DataFrame, k: int) -> DataFrame:
    """Each film with the ``k`` + 1 smallest films of every class that shares a broad account with it."""
    rented = films.where(F.size("accounts") > 0)
    smallest = top_k_per_group(rented, ["accounts"], ["customers", "film_id"], k + 1, salt_by="film_id").select(
        F.col("accounts").alias("others"), F.col("film_id").alias("similar_film_id"))
    classes = materialize(rented.select("accounts").distinct().select("accounts", F.explode("accounts").alias("account")))
    linked = classes.join(classes.select(F.col("accounts").alias("others"), "account"), "account").select("accounts", "others").distinct()
    near = broadcast_if_small(linked.join(smallest, "others").select("accounts", "similar_film_id"))
    return rented.join(near, "accounts").where("film_id != similar_film_id").select(
        "film_id", "similar_film_id", F.lit(0).cast("long").alias("both"))


def most_similar_films(src: Sources, k: int = 10, broad: int = BROAD) -> DataFrame:
    """For each film the ``k`` films with the largest share of common customers among all customers of the two.

    A customer counts once for a film, however often they rent it.  Ties go to the smaller film id.  ``broad`` changes
    how pairs are found, not the result.
    """
    copies = src.inventory.select("inventory_id", "film_id").join(src.films.select("film_id"), "film_id", "left_semi")
    seen = src.rentals.where("customer_id is not null").select("customer_id", "inventory_id").distinct()
    rented = materialize(
        skew_safe_join(seen, copies, "inventory_id", "inner", "customer_id", src.rentals).select("customer_id", "film_id").distinct())
    broad_accounts = rented.groupBy("customer_id").agg(F.count("*").alias("n")).where(F.col("n") > broad)
    flagged = materialize(rented.join(broad_accounts, "customer_id", "left"))
    films = materialize(flagged.groupBy("film_id").agg(
        F.count("*").alias("customers"),
        F.array_sort(F.collect_list(F.when(F.col("n").isNotNull(), F.col("customer_id")))).alias("accounts")))
    pairs = (
        _pairs_in_common(flagged.where("n is null").select("customer_id", "film_id"))
        .unionByName(_pairs_by_account(films, k))
        .groupBy("film_id", "similar_film_id").agg(F.sum("both").alias("both"))
    )
    others = films.select(F.col("film_id").alias("similar_film_id"), F.col("customers").alias("its_customers"), F.col("accounts").alias("its_accounts"))
    compared = (
        pairs.join(broadcast_if_small(films), "film_id").join(broadcast_if_small(others), "similar_film_id")
        .withColumn("both", F.col("both") + F.size(F.array_intersect("accounts", "its_accounts")))
        .withColumn("similarity", F.col("both") / (F.col("customers") + F.col("its_customers") - F.col("both")))
    )
    return top_k_per_group(compared, ["film_id"], [F.desc("similarity"), "similar_film_id"], k).select(
        "film_id", "rank", "similar_film_id", F.col("both").alias("customers"), "similarity")


def similar_films(spark: SparkSession, folder: str) -> DataFrame:
    """The ten films most like each film, from the raw tables in ``folder``."""
    return most_similar_films(read_sources(spark, folder))


SIMILAR_FILMS_SQL = """
WITH rented AS (
  SELECT DISTINCT r.customer_id, i.film_id
  FROM rentals r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN films f ON f.film_id = i.film_id
  WHERE r.customer_id IS NOT NULL),
sizes AS (SELECT film_id, count(*) AS n FROM rented GROUP BY film_id),
pairs AS (
  SELECT a.film_id, b.film_id AS similar_film_id, count(*) AS customers
  FROM rented a JOIN rented b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY ALL),
scored AS (
  SELECT p.*, p.customers / (x.n + y.n - p.customers) AS similarity
  FROM pairs p JOIN sizes x ON x.film_id = p.film_id JOIN sizes y ON y.film_id = p.similar_film_id)
SELECT film_id, CAST(row_number() OVER (PARTITION BY film_id ORDER BY similarity DESC, similar_film_id) AS INTEGER) AS rank,
       similar_film_id, customers, similarity
FROM scored QUALIFY rank <= 10
"""
