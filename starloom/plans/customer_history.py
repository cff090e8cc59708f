"""Customer dimension that keeps history: a new version for every change of address.

``apply_changes`` merges dated addresses into the stored dimension.  A change opens a version and closes
the one before it; applying it again alters nothing, and every version keeps the key it was given first.
Each sale then gets the key of the version valid on its day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.joins import skew_safe_join
from starloom.operators.keys import dense_sequence
from starloom.plans.rental import STAR_SQL, Star, build_star_frames
from starloom.sources.raw import Sources, read_sources
from starloom.sources.store import VersionedTable, warehouse_root

PLACE = ["district", "city", "country"]
OPEN_END = dt.date(9999, 12, 31)


def address_changes(src: Sources) -> tuple[DataFrame, DataFrame]:
    """First known addresses and later changes: ``customer_id``, ``start_date``, district, city and country.

    The raw tables hold one address per customer.  Until its last update a customer is taken to live at its home
    store's address; where that is unknown or nothing changed later, its own address holds from the start.
    """
    places = src.addresses.join(src.cities, "city_id").join(src.countries, "country_id").select("address_id", *PLACE)
    store_places = src.stores.select("store_id", "address_id").join(places, "address_id").select(
        "store_id", F.struct(*PLACE).alias("first_place"))
    created, updated = F.to_date("create_date"), F.to_date("last_update")
    moved = (updated > created) & F.col("first_place").isNotNull()
    known = (
        src.customers.select("customer_id", "store_id", "address_id", "create_date", "last_update")
        .join(places, "address_id").join(store_places, "store_id", "left")
        .select("customer_id", created.alias("created"), updated.alias("updated"), moved.alias("moved"), "first_place",
                F.struct(*PLACE).alias("own_place"))
    )

    def dated(rows: DataFrame, day: Column, place: Column) -> DataFrame:
        return rows.select("customer_id", day.alias("start_date"), place.alias("_place")).select("customer_id", "start_date", "_place.*")

    first = dated(known, F.col("created"), F.when(F.col("moved"), F.col("first_place")).otherwise(F.col("own_place")))
    return first, dated(known.where("moved"), F.col("updated"), F.col("own_place"))


def apply_changes(table: VersionedTable, changes: DataFrame) -> DataFrame:
    """Merge dated addresses into the stored dimension and return it.

    A change on a version's first day replaces that version's address.
    """
    stored, key = table.current(), ["customer_id", "start_date"]
    last = table.last_commit()
    last_key = last.last_key or 0 if last else 0
    fresh = changes if stored is None else changes.join(stored.select(*key), key, "left_anti")
    versions = dense_sequence(fresh, key, "version_key", start=last_key + 1).select("version_key", *key, *PLACE)
    last_key += versions.count()
    if stored is not None:
        news = changes.select(*key, F.struct(*PLACE).alias("_new"))
        kept = stored.join(news, key, "left").select(
            "version_key", *key, *[F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col("_new")[c]).alias(c) for c in PLACE])
        versions = kept.unionByName(versions)
    in_time = Window.partitionBy("customer_id").orderBy("start_date")
    following = F.lead("start_date").over(in_time)
    table.commit(versions.select(
        "version_key", "customer_id", F.row_number().over(in_time).alias("version"), *PLACE, "start_date",
        F.coalesce(following, F.lit(OPEN_END)).alias("end_date"), following.isNull().alias("is_current")), last_key=last_key)
    return table.current()


def facts_by_version(star: Star, versions: DataFrame) -> DataFrame:
    """The star's facts with the ``version_key`` valid on their day; earlier days count to the first version.

    A customer's versions travel as one row, so each fact is joined once, and a shared account's facts are spread.
    """
    history = versions.groupBy(F.col("customer_id").alias("customer_key")).agg(
        F.array_sort(F.collect_list(F.struct("start_date", "version_key"))).alias("_versions"))
    facts = star.facts.join(star.dates().select("date_key", "date"), "date_key")
    valid = F.filter("_versions", lambda v: v["start_date"] <= F.col("date"))
    chosen = F.when(F.size(valid) > 0, F.element_at(valid, -1)).otherwise(F.element_at("_versions", 1))
    joined = skew_safe_join(facts, history, "customer_key", "inner", "payment_id", star.facts.select("customer_key"))
    return joined.withColumn("version_key", chosen["version_key"]).drop("_versions", "date")


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the dimension with its history and the facts keyed by version; returns each version with its sales."""
    src = read_sources(spark, base_dir)
    root = warehouse_root(spark, "customer-history", base_dir)
    dimension, sales = VersionedTable(spark, f"{root}/customers"), VersionedTable(spark, f"{root}/sales")
    first, later = address_changes(src)
    if dimension.last_commit() is None:
        apply_changes(dimension, first)
    versions = apply_changes(dimension, later)
    sales.commit(facts_by_version(build_star_frames(src), versions))
    sums = sales.current().groupBy("version_key").agg(F.count("*").alias("sales"), F.sum("sales_amount").alias("revenue"))
    return versions.join(sums, "version_key", "left").select(
        "customer_id", "version", *PLACE, "start_date", "end_date", "is_current",
        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"))


# DuckDB statement of the same result, used by the tests.
CUSTOMER_HISTORY_SQL = STAR_SQL + """,
places AS (
  SELECT a.address_id, a.district, ci.city, co.country
  FROM addresses a JOIN cities ci USING (city_id) JOIN countries co USING (country_id)),
both_places AS (
  SELECT c.customer_id, CAST(c.create_date AS DATE) AS created, CAST(c.last_update AS DATE) AS updated, o AS own, h AS home
  FROM customers c JOIN places o ON o.address_id = c.address_id
  LEFT JOIN stores s ON s.store_id = c.store_id LEFT JOIN places h ON h.address_id = s.address_id),
versions AS (
  SELECT customer_id, 1 AS version, CASE WHEN updated > created AND home IS NOT NULL THEN home ELSE own END AS place,
         created AS start_date, CASE WHEN updated > created AND home IS NOT NULL THEN updated ELSE DATE '9999-12-31' END AS end_date
  FROM both_places
  UNION ALL SELECT customer_id, 2, own, updated, DATE '9999-12-31' FROM both_places WHERE updated > created AND home IS NOT NULL)
SELECT v.customer_id, v.version, v.place.district AS district, v.place.city AS city, v.place.country AS country,
       v.start_date, v.end_date, v.end_date = DATE '9999-12-31' AS is_current, count(f.payment_id) AS sales,
       CAST(coalesce(sum(f.sales_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM versions v LEFT JOIN (SELECT * FROM facts JOIN dim_date USING (date_key)) f
  ON f.customer_key = v.customer_id AND (f.date >= v.start_date OR v.version = 1) AND f.date < v.end_date
GROUP BY ALL
"""
