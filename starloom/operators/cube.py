"""A small OLAP cube API over a fact table and its dimensions.

A ``Cube`` names the fact, its dimensions and its measures.  Queries are
stated in qualified attribute names (``"store.city"``, ``"customer.city"``),
so attributes with the same column name in two dimensions never collide.
Slicing, dicing, roll-up, drill-down, subtotals (rollup, cube, grouping
sets) are chosen per call.  Each query:

* joins only the dimensions that its attributes, filters and measures use;
* applies filters on dimension columns, which Catalyst pushes into the
  dimension scans;
* sums additive measures per dimension key before the join, where a dimension asks for it;
* for rollups, cubes and grouping sets with additive measures, aggregates to
  the finest grouping first and expands only that result, so the fact is
  read and shuffled once instead of once per grouping set.

Changing level (roll-up from city to country, drill-down from city to
district) always recomputes from the facts, because levels need not nest.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class Dimension:
    """A dimension table joined to the fact on ``fact_key = key``."""

    name: str
    table: DataFrame
    key: str
    fact_key: str
    #: Why the table's size is bounded, when it may be broadcast regardless of statistics.
    size_bound: str | None = None
    #: Count the (pruned, filtered) table's rows and broadcast it when few enough.
    broadcast_when_small: bool = False
    #: A table with at least as many rows as ``table``, counted instead of it.
    row_bound: DataFrame | None = None
    #: Sum the facts per key before the join, for a dimension where one member may have a large share of the facts.
    sum_first: bool = False


@dataclass(frozen=True)
class Measure:
    """An aggregate over a fact or dimension column.

    ``kind`` is one of ``sum``, ``count``, ``count_distinct``,
    ``approx_count_distinct``, ``min``, ``max``.  ``column`` is a fact column
    or a qualified dimension attribute; ``count`` ignores it.
    """

    name: str
    kind: str
    column: str | None = None
    cast: str | None = None

    @property
    def additive(self) -> bool:
        return self.kind in ("sum", "count", "min", "max")


_REAGGREGATE = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def _aggregate(m: Measure, col: Column | None) -> Column:
    if m.kind == "sum":
        out = F.sum(col)
    elif m.kind == "count":
        out = F.count(F.lit(1))
    elif m.kind == "count_distinct":
        out = F.count_distinct(col)
    elif m.kind == "approx_count_distinct":
        out = F.approx_count_distinct(col, 0.01)
    elif m.kind == "min":
        out = F.min(col)
    elif m.kind == "max":
        out = F.max(col)
    else:
        raise ValueError(f"unknown measure kind {m.kind}")
    return out


@dataclass(frozen=True)
class Cube:
    fact: DataFrame
    dimensions: tuple[Dimension, ...]
    measures: tuple[Measure, ...]
    #: (qualified attribute, allowed values) pairs, all of which must hold.
    filters: tuple[tuple[str, tuple], ...] = field(default_factory=tuple)

    # ------------------------------------------------------------------ naming
    def _dimension(self, name: str) -> Dimension:
        for d in self.dimensions:
            if d.name == name:
                return d
        raise KeyError(f"cube has no dimension {name}")

    def _split(self, attr: str) -> tuple[str | None, str]:
        if "." in attr:
            dim, col = attr.split(".", 1)
            self._dimension(dim)
            return dim, col
        if attr in self.fact.columns:
            return None, attr
        owners = [d.name for d in self.dimensions if attr in d.table.columns]
        if len(owners) != 1:
            raise ValueError(f"attribute {attr!r} is ambiguous or unknown; qualify it as dim.column")
        return owners[0], attr

    @staticmethod
    def _internal(dim: str | None, col: str) -> str:
        return col if dim is None else f"{dim}__{col}"

    # ------------------------------------------------------------------ operations
    def slice(self, attr: str, value) -> "Cube":
        """Fix one attribute to one value; the attribute stays available."""
        return self.dice({attr: [value]})

    def dice(self, selections: dict[str, list]) -> "Cube":
        """Restrict several attributes to sets of values."""
        extra = tuple((a, tuple(v)) for a, v in selections.items())
        return replace(self, filters=self.filters + extra)

    # ------------------------------------------------------------------ execution
    def _summed_facts(self, attrs: list[str], measures: list[Measure]) -> DataFrame:
        """The facts with ``measures`` aggregated per combination of the dimension keys and fact columns in ``attrs``."""
        owners = dict.fromkeys(self._split(a) for a in attrs)
        keys = dict.fromkeys(col if dim is None else self._dimension(dim).fact_key for dim, col in owners)
        return self.fact.groupBy(*keys).agg(
            *[_aggregate(m, None if m.kind == "count" else F.col(m.column)).alias(f"_{m.name}") for m in measures])

    def _joined(self, attrs: list[str]) -> DataFrame:
        used: dict[str, set[str]] = {}
        for a in attrs:
            dim, col = self._split(a)
            if dim is not None:
                used.setdefault(dim, set()).add(col)
        df = self.fact
        for dim_name, cols in used.items():
            d = self._dimension(dim_name)
            table = d.table.select(
                F.col(d.key).alias(f"__{dim_name}_key"),
                *[F.col(c).alias(self._internal(dim_name, c)) for c in sorted(cols)],
            )
            for attr, values in self.filters:
                fdim, fcol = self._split(attr)
                if fdim == dim_name:
                    dtype = d.table.schema[fcol].dataType
                    table = table.where(
                        F.col(self._internal(fdim, fcol)).isin(*[F.lit(v).cast(dtype) for v in values])
                    )
            if d.size_bound:
                table = F.broadcast(table)
            elif d.broadcast_when_small:
                table = broadcast_if_small(table, bound=d.row_bound)
            df = df.join(table, df[d.fact_key] == table[f"__{dim_name}_key"]).drop(
                f"__{dim_name}_key"
            )
        for attr, values in self.filters:
            fdim, fcol = self._split(attr)
            if fdim is None:
                dtype = self.fact.schema[fcol].dataType
                df = df.where(F.col(fcol).isin(*[F.lit(v).cast(dtype) for v in values]))
        return df

    def query(
        self,
        by: list[str],
        measures: list[str] | None = None,
        subtotals: str | list[list[str]] | None = None,
        names: dict[str, str] | None = None,
        grouping_id: str | None = None,
    ) -> DataFrame:
        """Aggregate ``measures`` by the attributes ``by``.

        ``subtotals`` is ``None`` (plain group by), ``"rollup"``, ``"cube"``,
        or a list of grouping sets (lists of attributes from ``by``).
        ``names`` renames output columns (default: the unqualified column
        name).  ``grouping_id`` adds Spark's grouping id under that name.
        """
        chosen = [m for m in self.measures if measures is None or m.name in measures]
        names = names or {}
        inputs = [m.column for m in chosen if m.column is not None and m.kind != "count"]
        attrs = list(by) + [a for a, _ in self.filters]
        used = {self._split(a)[0] for a in attrs}
        sum_first = (
            any(d.sum_first for d in self.dimensions if d.name in used)
            and all(m.additive for m in chosen) and all(self._split(a)[0] is None for a in inputs)
        )
        if sum_first:
            summed = replace(self, fact=self._summed_facts(attrs, chosen))
            df = summed._joined(attrs)
        else:
            df = self._joined(attrs + inputs)
        keys = [self._internal(*self._split(a)) for a in by]
        out_names = {k: names.get(a, self._split(a)[1]) for a, k in zip(by, keys)}

        def measure_input(m: Measure) -> Column | None:
            if m.column is None or m.kind == "count":
                return None
            return F.col(self._internal(*self._split(m.column)))

        def aggregate(m: Measure) -> Column:
            if sum_first:
                return _REAGGREGATE[m.kind](F.col(f"_{m.name}")).alias(m.name)
            return _aggregate(m, measure_input(m)).alias(m.name)

        def finish(aggs: DataFrame) -> DataFrame:
            cols = [F.col(k).alias(out_names[k]) for k in keys]
            for m in chosen:
                c = F.col(m.name)
                cols.append(c.cast(m.cast).alias(m.name) if m.cast else c)
            if grouping_id:
                cols.append(F.col(grouping_id))
            return aggs.select(*cols)

        if subtotals is None:
            aggs = df.groupBy(*keys).agg(*[aggregate(m) for m in chosen])
            return finish(aggs)

        if all(m.additive for m in chosen):
            # Aggregate to the finest cells first; the expansion then copies
            # one row per cell instead of one row per fact.
            base = df.groupBy(*keys).agg(*[aggregate(m) for m in chosen])
            aggs_exprs = [_REAGGREGATE[m.kind](F.col(m.name)).alias(m.name) for m in chosen]
        else:
            base = df
            aggs_exprs = [_aggregate(m, measure_input(m)).alias(m.name) for m in chosen]
        if grouping_id:
            aggs_exprs.append(F.grouping_id(*keys).cast("int").alias(grouping_id))

        if subtotals == "rollup":
            grouped = base.rollup(*keys)
        elif subtotals == "cube":
            grouped = base.cube(*keys)
        else:
            sets = [[self._internal(*self._split(a)) for a in s] for s in subtotals]
            grouped = base.groupingSets(sets, *keys)
        return finish(grouped.agg(*aggs_exprs))


def change_level(by: list[str], old: str, new: str) -> list[str]:
    """Replace one attribute of a grouping by another level (roll-up or drill-down)."""
    if old not in by:
        raise ValueError(f"{old} is not grouped")
    return [new if a == old else a for a in by]
