"""Declarative dimensional modelling: build a star from table specs.

A star is described, not coded:

* ``JoinStep``: one many-to-one step along a key path (inner join by
  default), bringing selected columns of the next table.
* ``Lookup``: a code-to-name lookup (left join on a key that must be unique
  in the lookup table; a repeated key stops the job instead of multiplying
  rows).
* ``DimensionSpec``: a base table, its key, a join path, lookups and output
  columns (renames or Column expressions).
* ``FactSpec``: a base table with row filters, a join path to the grain,
  foreign keys into the dimensions, measures, and a key rule: a dense
  surrogate key in a stated total order, or the natural key.

``build_star_from_spec`` turns the specs into DataFrames.  All joins are
plain DataFrame joins, so Catalyst prunes and pushes down as usual; facts
whose dimension rows are missing are dropped when ``enforce_keys`` is set,
so the result always satisfies its foreign keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import broadcast_if_small, skew_safe_join
from starloom.operators.keys import dense_sequence


@dataclass(frozen=True)
class JoinStep:
    table: str
    left_key: str
    right_key: str
    columns: dict[str, str]
    how: str = "inner"
    #: A column that tells the left rows apart: rows of a very frequent key are then spread over several tasks.
    spread_by: str | None = None


@dataclass(frozen=True)
class Lookup:
    table: str
    key: str
    value: str
    on: str
    output: str
    trim_trailing: bool = False


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    base: str
    key: str
    output_key: str
    path: tuple[JoinStep, ...] = ()
    lookups: tuple[Lookup, ...] = ()
    columns: dict[str, str | Column] = field(default_factory=dict)


@dataclass(frozen=True)
class FactSpec:
    name: str
    base: str
    path: tuple[JoinStep, ...] = ()
    filters: tuple[Column, ...] = ()
    #: fact column -> (dimension name, column of the joined rows holding its key)
    foreign_keys: dict[str, tuple[str, str | Column]] = field(default_factory=dict)
    measures: dict[str, str | Column] = field(default_factory=dict)
    #: Name of the dense surrogate key and its total order; None keeps no surrogate key.
    surrogate_key: str | None = None
    key_order: tuple[str, ...] = ()


def _expr(e: str | Column) -> Column:
    return F.col(e) if isinstance(e, str) else e


def follow_path(df: DataFrame, tables: dict[str, DataFrame], path: tuple[JoinStep, ...]) -> DataFrame:
    """Join ``df`` along ``path``; each step adds the named columns of the next table."""
    for step in path:
        right = tables[step.table].select(
            F.col(step.right_key).alias(f"__k_{step.table}"),
            *[F.col(src).alias(out) for out, src in step.columns.items()],
        )
        if step.spread_by:
            keyed = right.withColumnRenamed(f"__k_{step.table}", step.left_key)
            df = skew_safe_join(df, keyed, step.left_key, step.how, step.spread_by, df)
            continue
        df = df.join(right, df[step.left_key] == right[f"__k_{step.table}"], step.how).drop(
            f"__k_{step.table}"
        )
    return df


def apply_lookup(df: DataFrame, tables: dict[str, DataFrame], lookup: Lookup) -> DataFrame:
    """Left join a unique-keyed lookup; a repeated lookup key raises at run time."""
    value = F.rtrim(lookup.value) if lookup.trim_trailing else F.col(lookup.value)
    grouped = tables[lookup.table].groupBy(lookup.key).agg(
        F.count(F.lit(1)).alias("__n"), F.first(value).alias("__v")
    )
    checked = grouped.select(
        F.col(lookup.key).alias(f"__lk_{lookup.output}"),
        F.when(
            F.col("__n") > 1,
            F.raise_error(F.lit(f"lookup key repeated in {lookup.table}.{lookup.key}")),
        )
        .otherwise(F.col("__v"))
        .alias(lookup.output),
    )
    return df.join(checked, df[lookup.on] == checked[f"__lk_{lookup.output}"], "left").drop(
        f"__lk_{lookup.output}"
    )


def build_dimension(tables: dict[str, DataFrame], spec: DimensionSpec) -> DataFrame:
    df = follow_path(tables[spec.base], tables, spec.path)
    for lk in spec.lookups:
        df = apply_lookup(df, tables, lk)
    return df.select(
        F.col(spec.key).alias(spec.output_key),
        *[_expr(e).alias(out) for out, e in spec.columns.items()],
    )


def build_fact(
    tables: dict[str, DataFrame],
    spec: FactSpec,
    dims: dict[str, tuple[DataFrame, str]],
    enforce_keys: bool = True,
) -> DataFrame:
    """The fact at its grain; ``dims`` maps dimension name -> (table, key column)."""
    df = tables[spec.base]
    for cond in spec.filters:
        df = df.where(cond)
    df = follow_path(df, tables, spec.path)
    keyed = df.select(
        *[_expr(src).alias(col) for col, (_, src) in spec.foreign_keys.items()],
        *[_expr(e).alias(m) for m, e in spec.measures.items()],
        *[F.col(c) for c in spec.key_order if c not in spec.foreign_keys and c not in spec.measures],
    )
    if enforce_keys:
        for col, (dim, _) in spec.foreign_keys.items():
            table, key = dims[dim]
            keyed = keyed.join(broadcast_if_small(table.select(F.col(key).alias(col))), col, "left_semi")
    if spec.surrogate_key:
        keyed = dense_sequence(keyed, list(spec.key_order), spec.surrogate_key)
        front = [spec.surrogate_key]
    else:
        front = []
    cols = front + list(spec.foreign_keys) + list(spec.measures)
    return keyed.select(*cols)


def build_star_from_spec(
    tables: dict[str, DataFrame], dimensions: list[DimensionSpec], fact: FactSpec
) -> dict[str, DataFrame]:
    """All dimensions and the fact of a declared star, as DataFrames keyed by name."""
    out = {d.name: build_dimension(tables, d) for d in dimensions}
    keys = {d.name: (out[d.name], d.output_key) for d in dimensions}
    out[fact.name] = build_fact(tables, fact, keys)
    return out
