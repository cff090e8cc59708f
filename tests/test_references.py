"""References between columns, found from their values."""

from __future__ import annotations

from helpers import rows_of
from starloom.plans.references import find_references, possible_references


def test_every_value_counts(spark):
    """One value more or less decides, wherever it stands."""
    n = 1000
    tables = {
        "keys": spark.range(n).selectExpr("id", "CAST(id AS INT) AS number", "repeat(CAST(id + 100 AS STRING), 30) AS text"),
        "repeated": spark.range(n).selectExpr("IF(id = 0, 1, id) AS id"),
        "gaps": spark.range(n).selectExpr("nullif(id, 0) AS id"),
        "enough": spark.range(n).selectExpr("IF(id < 10, -5, id % 500) AS id", "IF(id % 2 = 0, repeat(CAST(id + 100 AS STRING), 30), NULL) AS text"),
        "few": spark.range(n).selectExpr("IF(id < 11, -5, id % 500) AS id"),
        "none": spark.range(0),
    }
    assert rows_of(find_references(tables)) == [
        ("enough.id", "keys.id", n, n - 10), ("enough.text", "keys.text", n // 2, n // 2), ("gaps.id", "keys.id", n - 1, n - 1),
        ("repeated.id", "keys.id", n, n)]


def test_unlike_columns_are_refuted_by_few_values(spark):
    """Columns that share too few values are left out before all values are compared, the shortest included."""
    tables = {
        "sales": spark.range(3000).selectExpr("id AS sale", "id % 40 + 10000 AS shop", "timestamp_micros(id * 1000) AS made"),
        "shops": spark.range(40).selectExpr("id + 10000 AS shop", "timestamp_micros(id * 1000 + 1) AS opened"),
        "owner": spark.range(1).selectExpr("timestamp_micros(7) AS born"),
    }
    assert possible_references(tables) == {("sales.shop", "shops.shop")}
    assert rows_of(find_references(tables)) == [("sales.shop", "shops.shop", 3000, 3000)]
