"""Load jobs: build the star, reload a table, and incremental merges.

``build_star`` validates everything before it writes anything: the star is
first materialised, all constraint checks run on that copy,
and only when every check passes are the five tables and the quarantine
committed, all together as one ``TableSet`` version, so rerunning a load,
or rerunning it after a stop part-way, leaves the same tables and never
duplicates rows.

``incremental_fact_load`` and ``merge_dimension`` update stored tables from
new or changed source rows only, keyed by payment_id or customer_key, with
a stored high-water mark deciding which rows are new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import dense_sequence, materialize
from starloom.operators.quality import orphan_references, primary_key_violations, union_all
from starloom.operators.versions import latest_version
from starloom.plans.rental import (
    DEFAULT_AS_OF,
    SALES_KEY_ORDER,
    Star,
    build_star_frames,
    dim_customer,
    dim_date,
    fact_rows,
    resolve_payments,
)
from starloom.sources.raw import Sources
from starloom.sources.specs import STAR_SPECS, TableSpec, domain_violation, star_spec
from starloom.sources.store import PartedTable, TableSet, VersionedTable

QUARANTINE = "payment_quarantine"


class ConstraintViolation(RuntimeError):
    """Raised when a star fails its checks; nothing has been written."""


def _column_rule_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Nulls in required columns and length or range breaks, in one aggregation."""
    rules = []
    for c in spec.columns:
        if not c.nullable:
            rules.append(("not_null", f"{spec.name}.{c.name}", F.col(c.name).isNull()))
        bad = domain_violation(c)
        if bad is not None:
            rules.append(("domain", f"{spec.name}.{c.name}", F.col(c.name).isNotNull() & bad))
    one = df.agg(*[F.count_if(cond).alias(f"_r{i}") for i, (_, _, cond) in enumerate(rules)])
    return one.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(check).alias("check"),
                        F.lit(subject).alias("subject"),
                        F.col(f"_r{i}").cast("bigint").alias("n"),
                    )
                    for i, (check, subject, _) in enumerate(rules)
                ]
            )
        ).alias("_v")
    ).select("_v.*")


def star_violations(tables: dict[str, DataFrame], numbered_keys: tuple[str, ...] = ("fact_sales",)) -> DataFrame:
    """All constraint violations of the five star tables: (check, subject, n).

    Checks primary keys, required columns, declared text lengths and
    ranges, and the fact's foreign keys.  Tables named in ``numbered_keys``
    carry a key made by ``dense_sequence``, which is unique by construction,
    so their key is not re-checked with a full shuffle.  An empty result
    means the star is valid.
    """
    frames = []
    for spec in STAR_SPECS:
        df = tables[spec.name]
        if spec.name not in numbered_keys:
            pk = primary_key_violations(df, spec.key, spec.name)
            frames.append(
                pk.select(
                    F.lit("primary_key").alias("check"),
                    F.concat_ws("=", "table_name", F.col("key_value").cast("string")).alias("subject"),
                    "n",
                )
            )
        frames.append(_column_rule_violations(df, spec))
        for col, (parent, key) in spec.foreign_keys.items():
            orphans = orphan_references(df, col, tables[parent], key, f"{spec.name}.{col}")
            frames.append(
                orphans.select(
                    F.lit("foreign_key").alias("check"),
                    F.concat_ws("=", "column_name", F.col("value").cast("string")).alias("subject"),
                    "n",
                )
            )
    return union_all(frames).where(F.col("n") > 0)


def _raise_if_any(violations: DataFrame, named: int = 20) -> None:
    found = violations.limit(named).collect()
    if found:
        detail = "; ".join(f"{r['check']} {r['subject']}: {r['n']}" for r in found)
        total = len(found) if len(found) < named else violations.count()
        raise ConstraintViolation(f"star failed its checks ({total} violations, {len(found)} named): {detail}")


def read_star(spark: SparkSession, root: str) -> Star:
    """The committed star under ``root`` as a ``Star`` for the report functions."""
    cur = TableSet(spark, root).current()
    if cur is None or any(s.name not in cur for s in STAR_SPECS):
        raise FileNotFoundError(f"no complete star under {root}")
    return Star(
        dim_date=cur["dim_date"],
        dim_customer=cur["dim_customer"],
        dim_movie=cur["dim_movie"],
        dim_store=cur["dim_store"],
        facts=cur["fact_sales"],
        quarantine=cur.get(QUARANTINE),
    )


def build_star(
    spark: SparkSession,
    src: Sources,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    fact_partition_by: list[str] | None = None,
) -> DataFrame:
    """Validate and write the star under ``root``; returns (table_name, rows) read back.

    Raises ``ConstraintViolation`` before any write when a check fails.  The
    five tables and the quarantine are committed together, so readers never
    see a new fact beside old dimensions.  At full size pass
    ``fact_partition_by=["date_key"]``: joins with a filtered date dimension
    then prune fact folders at run time (dynamic partition pruning).
    """
    frames = build_star_frames(src, as_of, stage=materialize)
    staged = {
        "dim_date": frames.dim_date,
        "dim_customer": frames.dim_customer,
        "dim_movie": frames.dim_movie,
        "dim_store": frames.dim_store,
        "fact_sales": frames.fact_sales(),
    }
    _raise_if_any(star_violations(staged))
    partitions = {"fact_sales": fact_partition_by} if fact_partition_by else None
    TableSet(spark, root).commit({**staged, QUARANTINE: frames.quarantine}, partition_by=partitions)
    star = read_star(spark, root)
    counts = [
        getattr(star, "facts" if s.name == "fact_sales" else s.name)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(s.name).alias("table_name"), F.col("rows").cast("bigint"))
        for s in STAR_SPECS
    ]
    return union_all(counts)


def reload_table(
    table: VersionedTable,
    df: DataFrame,
    spec: TableSpec,
    fact: DataFrame | None = None,
    fact_column: str | None = None,
    check_foreign_keys: bool = True,
) -> DataFrame:
    """Replace a stored star table by ``df``; returns the stored table read back.

    With ``check_foreign_keys`` and a ``fact``, the reload fails (and the
    old table stays current) when fact values in ``fact_column`` would lose
    their row in the new table.
    """
    new = spec.conform(df)
    if check_foreign_keys and fact is not None:
        orphans = orphan_references(fact, fact_column or spec.key, new, spec.key, spec.name)
        _raise_if_any(
            orphans.select(
                F.lit("foreign_key").alias("check"), F.col("value").cast("string").alias("subject"), "n"
            )
        )
    table.commit(new)
    return table.current()


# --------------------------------------------------------------------------- incremental loads


def _merge_facts(
    old: DataFrame | None, batch_current: DataFrame, src: Sources, customer_keys: DataFrame, last_key: int
) -> tuple[DataFrame, int]:
    """Merge the latest versions of a batch of payments into a fact keyed by payment_id.

    Facts of untouched payments keep their rows; touched payments take the
    new values and keep their sales_key; payments that became invalid leave;
    new facts get keys above ``last_key``, the highest key ever given.
    Returns the facts and the highest key given now.
    """
    resolved = resolve_payments(batch_current, src, customer_keys)
    fresh = materialize(fact_rows(resolved))  # read for the updates and for the new facts
    touched = batch_current.select("payment_id")
    if old is None:
        numbered = dense_sequence(fresh, SALES_KEY_ORDER, "sales_key")
        return numbered, numbered.agg(F.max("sales_key")).first()[0] or last_key
    kept = old.join(touched, "payment_id", "left_anti")
    updated = fresh.join(old.select("payment_id", "sales_key"), "payment_id")
    inserted = fresh.join(old.select("payment_id"), "payment_id", "left_anti")
    numbered = dense_sequence(inserted, SALES_KEY_ORDER, "sales_key", start=last_key + 1)
    cols = ["payment_id", "sales_key", "date_key", "customer_key", "movie_key", "store_key", "sales_amount"]
    merged = kept.select(cols).unionByName(updated.select(cols)).unionByName(numbered.select(cols))
    return merged, numbered.agg(F.max("sales_key")).first()[0] or last_key


def incremental_fact_load(
    spark: SparkSession,
    src: Sources,
    root: str,
    arrived_before: dt.datetime | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    part_width: int = PartedTable.width,
) -> DataFrame:
    """Apply payments that arrived after the stored high-water mark; returns the stored fact.

    ``arrived_before`` limits the load to rows with a smaller last_update
    (for loading history in steps).  Facts lie in parts of ``part_width`` payment ids, and only parts with
    new or changed payments are read and written.  The grown date
    dimension comes first and the facts with the advanced mark last, so a
    load stopped in between is simply run again.
    """
    facts = PartedTable(spark, f"{root}/fact_sales", "payment_id", part_width)
    dates = VersionedTable(spark, f"{root}/dim_date")
    last = facts.last_commit()
    batch = src.payments
    if last is not None and last.high_water_mark is not None:
        batch = batch.where(F.col("last_update") > F.lit(last.high_water_mark).cast("timestamp_ntz"))
    if arrived_before is not None:
        batch = batch.where(F.col("last_update") < F.lit(arrived_before).cast("timestamp_ntz"))
    batch = materialize(batch)
    mark = batch.agg(F.max("last_update")).first()[0]
    if mark is None and last is not None:
        return facts.current()
    current = latest_version(batch, "payment_id", "last_update")
    customers = dim_customer(src.customers, src.addresses, src.cities, src.countries, as_of)
    touched = facts.parts(current)
    stored = facts.current(touched)
    last_key = last.last_key if last is not None else 0
    merged, last_key = _merge_facts(stored, current, src, customers.select("customer_key"), last_key)
    old_dates = dates.current()
    new_dates = dim_date(current)
    all_dates = new_dates if old_dates is None else old_dates.unionByName(new_dates).distinct()
    dates.commit(all_dates, high_water_mark=mark)
    facts.replace(touched, merged, mark, last_key)
    return facts.current()


def merge_dimension(
    table: VersionedTable, incoming: DataFrame, key: str, as_of: dt.date
) -> DataFrame:
    """Upsert ``incoming`` rows into a stored dimension by ``key``; returns the stored table.

    A new key gets start_date = end_date = as_of; an existing key takes the
    incoming values, keeps its start_date and gets end_date = as_of.
    Merging the same rows again changes nothing.
    """
    new = incoming.drop("start_date", "end_date")
    old = table.current()
    if old is None:
        merged = new.withColumn("start_date", F.lit(as_of)).withColumn("end_date", F.lit(as_of))
    else:
        starts = old.select(key, F.col("start_date").alias("_old_start"))
        upserts = new.join(starts, key, "left").select(
            *new.columns,
            F.coalesce("_old_start", F.lit(as_of)).alias("start_date"),
            F.lit(as_of).alias("end_date"),
        )
        merged = old.join(new.select(key), key, "left_anti").unionByName(upserts)
    table.commit(merged)
    return table.current()


def customer_upsert(
    spark: SparkSession, src: Sources, root: str, changed_since: dt.datetime | None,
    changed_before: dt.datetime | None, as_of: dt.date,
) -> DataFrame:
    """Merge customers whose last_update falls in [changed_since, changed_before) into the stored dim."""
    customers = src.customers
    if changed_since is not None:
        customers = customers.where(F.col("last_update") >= F.lit(changed_since).cast("timestamp_ntz"))
    if changed_before is not None:
        customers = customers.where(F.col("last_update") < F.lit(changed_before).cast("timestamp_ntz"))
    incoming = dim_customer(customers, src.addresses, src.cities, src.countries, as_of)
    table = VersionedTable(spark, f"{root}/dim_customer")
    return merge_dimension(table, incoming, star_spec("dim_customer").key, as_of)
