"""starloom: dimensional modelling and OLAP on Spark DataFrames.

The library profiles and validates normalised source tables, reshapes them
into a star schema (date, customer, movie and store dimensions plus a sales
fact with a dense surrogate key), and answers revenue questions over the star:
top-k reports, slice, dice, roll-up, drill-down, subtotals, grouping sets,
cubes, windows and sketches.  Every job is a lazy Spark plan built from the
DataFrame API, so Catalyst prunes columns, pushes filters into the Parquet
scans and picks join strategies; shuffles happen only on the keys the
question needs.

Layout:

* ``starloom.sources``   -- declared schemas of the raw tables, star table
  specs, readers and writers.
* ``starloom.functions`` -- column expressions (calendar keys, week numbers,
  labels).
* ``starloom.operators`` -- generic DataFrame operators: latest-version
  deduplication, constraint checks, dense keys, top-k, cube operations,
  exact and approximate statistics, skew-aware joins.
* ``starloom.plans``     -- the rental warehouse built from those operators:
  dimensions, fact, quarantine, reports and the load jobs.
* ``starloom.streaming`` -- Structured Streaming versions of the fact load
  and of the daily revenue report.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
