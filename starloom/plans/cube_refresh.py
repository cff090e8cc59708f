"""A stored revenue cube kept current by the sales that changed.

Each refresh reads the payments that arrived since the last one, takes the old values of these payments out of
their cells and puts the new ones in.  Facts lie in parts of payment ids, of which only those with such payments are read and
written.  Cube and progress are committed together, and the progress names the version of the facts that the cube was made from, so a
refresh that stopped part-way is simply run again, and one without new payments changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import materialize
from starloom.plans.rental import (
    STAR_SQL,
    Star,
    build_star_frames,
    current_payments,
)
from starloom.sources.raw import Sources, read_sources
from starloom.sources.store import PartedTable, TableSet, warehouse_root

CELL = ["title", "month", "city"]
MONEY = "decimal(38,2)"


def cell_changes(star: Star, changes: DataFrame) -> DataFrame:
    """Revenue and sales to add to each cell; ``changes`` are facts with ``sign`` 1 (added) or -1 (taken out)."""
    month = (F.floor(F.col("date_key") / 100) % 100).cast("smallint")
    per_customer = changes.groupBy("customer_key", "movie_key", month.alias("month")).agg(
        F.sum(F.col("sales_amount") * F.col("sign")).alias("revenue"), F.sum("sign").alias("sales"))
    return (
        per_customer.join(star.movies("title"), "movie_key").join(star.customers("city"), "customer_key")
        .groupBy(*CELL).agg(F.sum("revenue").alias("revenue"), F.sum("sales").alias("sales"))
    )


def refresh(spark: SparkSession, src: Sources, root: str, arrived_before: dt.datetime | None = None,
            part_width: int = PartedTable.width) -> DataFrame:
    """Apply payments that arrived since the last refresh; returns the stored cube.

    Beside its revenue and number of sales, a cell shows its revenue before the refresh and whether that changed it.
    """
    tables, facts = TableSet(spark, root), PartedTable(spark, f"{root}/facts", "payment_id", part_width)
    stored = tables.current()
    batch = src.payments
    if stored is not None:
        done = stored["progress"].first()
        batch = batch.where(F.col("last_update") > F.lit(done["last_update"]).cast("timestamp_ntz"))
    if arrived_before is not None:
        batch = batch.where(F.col("last_update") < F.lit(arrived_before).cast("timestamp_ntz"))
    progress = batch.agg(F.max("last_update").alias("last_update"))
    if stored is not None and progress.first()[0] is None:
        return stored["cube"]
    star = build_star_frames(src.replace(payments=batch), stage=materialize)
    arrived = current_payments(batch).select("payment_id")
    parts = facts.parts(arrived)
    new = star.facts
    changes = new.withColumn("sign", F.lit(1))
    if stored is not None:
        old = facts.current(parts, done["facts_version"])
        changes = changes.unionByName(old.join(arrived, "payment_id", "left_semi").withColumn("sign", F.lit(-1)))
        new = old.join(arrived, "payment_id", "left_anti").unionByName(new)
    cells = cell_changes(star, changes).withColumns({"old_revenue": F.lit(None).cast(MONEY), "old_sales": F.lit(None).cast("long")})
    if stored is not None:
        cells = cells.unionByName(stored["cube"].select(
            *CELL, F.col("total_rev").alias("revenue"), "sales", F.col("total_rev").alias("old_revenue"), F.col("sales").alias("old_sales")))
    same = (F.col("total_rev") == F.col("previous_rev")) & (F.col("sales") == F.col("old_sales"))
    cube = (
        cells.groupBy(*CELL)
        .agg(F.sum("revenue").cast(MONEY).alias("total_rev"), F.sum("sales").cast("long").alias("sales"),
             F.max("old_revenue").alias("previous_rev"), F.max("old_sales").alias("old_sales"))
        .where("sales > 0")
        .withColumn("change", F.when(F.col("old_sales").isNull(), "new").when(same, "same").otherwise("changed"))
        .drop("old_sales")
    )
    version = facts.replace(parts, new, after=done["facts_version"] if stored is not None else 0)
    tables.commit({"cube": cube, "progress": progress.withColumn("facts_version", F.lit(version))})
    return tables.current()["cube"]


def refresh_revenue_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the cube of payments that arrived before 2001, then refresh it with the others."""
    src = read_sources(spark, base_dir)
    root = warehouse_root(spark, "revenue-cube", base_dir)
    if TableSet(spark, root).current() is None:
        refresh(spark, src, root, dt.datetime(2001, 1, 1))
    return refresh(spark, src, root)


# DuckDB statement of the same result, used by the tests.
_CELLS = "count(*) AS sales, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_rev"
_JOINED = "JOIN dim_date USING (date_key) JOIN dim_movie USING (movie_key) JOIN dim_customer USING (customer_key)"
_EARLY_STAR = STAR_SQL.replace("FROM payments)", "FROM payments WHERE last_update < TIMESTAMP '2001-01-01')")
REFRESH_REVENUE_CUBE_SQL = f"""
WITH early AS ({_EARLY_STAR} SELECT title, month, city, {_CELLS} FROM facts {_JOINED} GROUP BY ALL),
late AS ({STAR_SQL} SELECT title, month, city, {_CELLS} FROM facts {_JOINED} GROUP BY ALL)
SELECT late.title, late.month, late.city, late.total_rev, late.sales, early.total_rev AS previous_rev,
       CASE WHEN early.sales IS NULL THEN 'new'
            WHEN early.sales = late.sales AND early.total_rev = late.total_rev THEN 'same' ELSE 'changed' END AS change
FROM late LEFT JOIN early USING (title, month, city)
"""
