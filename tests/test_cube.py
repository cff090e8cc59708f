"""The cube API on a tiny star built by the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators.cube import Cube, Dimension, Measure, change_level


@pytest.fixture()
def cube(spark):
    fact = spark.createDataFrame(
        [(1, 10, 5.0), (1, 11, 7.0), (2, 10, 1.0), (3, 12, 2.0), (3, 12, 4.0)],
        "store_key long, customer_key long, amount double",
    )
    stores = spark.createDataFrame(
        [(1, "Riverton", "Aland", "North"), (2, "Riverton", "Borduria", "North"), (3, "Hillview", "Aland", "East")],
        "store_key long, city string, country string, district string",
    )
    customers = spark.createDataFrame(
        [(10, "Riverton"), (11, "Hillview"), (12, "Hillview")], "customer_key long, city string"
    )
    return Cube(
        fact=fact,
        dimensions=(
            Dimension("store", stores, "store_key", "store_key"),
            Dimension("customer", customers, "customer_key", "customer_key"),
        ),
        measures=(
            Measure("revenue", "sum", "amount"),
            Measure("facts", "count", cast="bigint"),
            Measure("buyers", "count_distinct", "customer_key", cast="bigint"),
        ),
    )


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


def test_qualified_attributes_keep_same_named_columns_apart(cube):
    by_store = _rows(cube.query(["store.city"], ["revenue"]))
    by_customer = _rows(cube.query(["customer.city"], ["revenue"]))
    assert by_store == [("Hillview", 6.0), ("Riverton", 13.0)]
    assert by_customer == [("Hillview", 13.0), ("Riverton", 6.0)]
    with pytest.raises(ValueError):
        cube.query(["city"], ["revenue"])


def test_slice_dice_and_levels(cube):
    assert _rows(cube.slice("store.country", "Aland").query(["store.city"], ["facts"])) == [
        ("Hillview", 2),
        ("Riverton", 2),
    ]
    diced = cube.dice({"store.country": ["Aland", "Borduria"], "customer.city": ["Riverton"]})
    assert _rows(diced.query(["store.country"], ["revenue"])) == [("Aland", 5.0), ("Borduria", 1.0)]
    up = change_level(["store.city"], "store.city", "store.country")
    assert _rows(cube.query(up, ["revenue"])) == [("Aland", 18.0), ("Borduria", 1.0)]
    down = change_level(["store.city"], "store.city", "store.district")
    assert _rows(cube.query(down, ["revenue"])) == [("East", 6.0), ("North", 13.0)]


def test_subtotals_match_plain_rollup(cube, spark):
    got = cube.query(["store.country", "store.city"], ["revenue", "facts"], subtotals="rollup")
    joined = cube.fact.join(cube.dimensions[0].table, "store_key")
    want = joined.rollup("country", "city").agg(F.sum("amount").alias("revenue"), F.count("*").alias("facts"))
    assert _rows(got) == _rows(want)
    sets = cube.query(
        ["store.country", "store.city"], ["buyers"], subtotals=[[], ["store.country"]], grouping_id="gid"
    )
    assert _rows(sets) == [(None, None, 3, 3), ("Aland", None, 3, 1), ("Borduria", None, 1, 1)]
