"""Constraint checks and column profiles as distributed jobs.

Spark's Parquet tables do not enforce keys, ``NOT NULL`` or text lengths, so
each rule becomes a query that returns its violations: an empty result (or
zero counts) means the rule holds.  Every check aggregates before it joins,
so a key that occurs in a third of all rows becomes one row early on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.specs import TableSpec, domain_violation


def _unpivot_counts(one_row: DataFrame, labels: list[tuple[str, str]], label_col: str, value_col: str) -> DataFrame:
    """Turn a one-row aggregate with columns ``alias`` into rows (label, value)."""
    return one_row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(label).alias(label_col), F.col(alias).cast("bigint").alias(value_col))
                    for label, alias in labels
                ]
            )
        ).alias("_r")
    ).select("_r.*")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are null or occur in more than one row: table_name, key_value, n."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col(key).isNull() | (F.col("n") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("bigint").alias("key_value"),
        F.col("n").cast("bigint").alias("n"),
    )


def null_counts(df: DataFrame, columns: list[str], prefix: str, label_col: str = "source") -> DataFrame:
    """Nulls per column in one pass: (prefix.column, violations), zero counts included."""
    aliases = [(f"{prefix}.{c}", f"_nulls_{i}") for i, c in enumerate(columns)]
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(a) for c, (_, a) in zip(columns, aliases)])
    return _unpivot_counts(one, aliases, label_col, "violations")


def orphan_references(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str, label: str
) -> DataFrame:
    """Non-null ``child.column`` values with no ``parent.parent_key``: column_name, value, n."""
    values = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keys = parent.select(F.col(parent_key).alias("value")).where(F.col("value").isNotNull())
    return values.join(keys, "value", "left_anti").select(
        F.lit(label).alias("column_name"),
        F.col("value").cast("bigint").alias("value"),
        F.col("n").cast("bigint").alias("n"),
    )


def domain_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per checked column of ``spec``: non-null values breaking its length or range rule."""
    checked = [(c, domain_violation(c)) for c in spec.columns]
    checked = [(c, v) for c, v in checked if v is not None and c.name in df.columns]
    aliases = [(f"{spec.name}.{c.name}", f"_bad_{i}") for i, (c, _) in enumerate(checked)]
    if not checked:
        return df.sparkSession.createDataFrame([], "column_name string, violations bigint")
    one = df.agg(
        *[
            F.count_if(F.col(c.name).isNotNull() & v).alias(a)
            for (c, v), (_, a) in zip(checked, aliases)
        ]
    )
    return _unpivot_counts(one, aliases, "column_name", "violations")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls, distinct non-null values, empty and padded strings per column.

    One aggregation per table; ``empty`` and ``padded`` are null for
    non-string columns.  Distinct counts are exact.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"_null_{i}"))
        aggs.append(F.count_distinct(c).alias(f"_dist_{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c == F.lit("")).alias(f"_empty_{i}"))
            aggs.append(F.count_if(c != F.trim(c)).alias(f"_pad_{i}"))
    one = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        is_text = isinstance(f.dataType, T.StringType)
        rows.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.col("_rows").cast("bigint").alias("rows"),
                F.col(f"_null_{i}").cast("bigint").alias("nulls"),
                F.col(f"_dist_{i}").cast("bigint").alias("distinct_values"),
                (F.col(f"_empty_{i}") if is_text else F.lit(None)).cast("bigint").alias("empty"),
                (F.col(f"_pad_{i}") if is_text else F.lit(None)).cast("bigint").alias("padded"),
            )
        )
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
