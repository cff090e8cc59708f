"""What a load changed: the rows that differ between two stars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.differences import differences
from starloom.operators.keys import materialize
from starloom.operators.quality import union_all
from starloom.plans.rental import STAR_SQL, Star, build_star_frames
from starloom.sources.raw import read_sources

#: Facts are compared by payment, as their sales numbers shift when earlier sales are added.
KEYS = {"dim_date": "date_key", "dim_customer": "customer_key", "dim_movie": "movie_key", "dim_store": "store_key", "facts": "payment_id"}


def compare_stars(old: Star, new: Star) -> DataFrame:
    """Rows of the five tables that were added, removed or changed, with the names of the changed columns."""
    return union_all([
        differences(getattr(old, table), getattr(new, table), key).select(
            F.lit(table).alias("table_name"), F.col("key").cast("long").alias("key"), "change", "columns")
        for table, key in KEYS.items()])


def star_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """How payments that arrived since 2001 changed the star."""
    src = read_sources(spark, base_dir)
    early = src.payments.where(F.col("last_update") < F.lit(dt.datetime(2001, 1, 1)).cast("timestamp_ntz"))
    return compare_stars(build_star_frames(src.replace(payments=early), stage=materialize), build_star_frames(src, stage=materialize))


# DuckDB statement of the same result, used by the tests.
_EARLY_STAR = STAR_SQL.replace("FROM payments)", "FROM payments WHERE last_update < TIMESTAMP '2001-01-01')")
_FACT_COLUMNS = ("date_key", "customer_key", "movie_key", "store_key", "sales_amount")
_CHANGED = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _FACT_COLUMNS)
STAR_DIFFERENCES_SQL = f"""
WITH a AS ({_EARLY_STAR} SELECT * FROM facts), b AS ({STAR_SQL} SELECT * FROM facts),
c AS ({_EARLY_STAR} SELECT date_key FROM dim_date), d AS ({STAR_SQL} SELECT date_key FROM dim_date),
compared AS (
  SELECT 'facts' AS table_name, payment_id AS key,
         CASE WHEN a.date_key IS NULL THEN 'added' WHEN b.date_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
         concat_ws(', ', {_CHANGED}) AS columns
  FROM a FULL JOIN b USING (payment_id))
SELECT table_name, key, change, CASE WHEN change = 'changed' THEN columns END AS columns FROM compared WHERE columns <> ''
UNION ALL SELECT 'dim_date', date_key, 'added', NULL FROM d WHERE date_key NOT IN (SELECT date_key FROM c)
UNION ALL SELECT 'dim_date', date_key, 'removed', NULL FROM c WHERE date_key NOT IN (SELECT date_key FROM d)
"""
