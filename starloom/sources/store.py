"""Stored tables: plain Parquet folders and versioned tables with a commit log.

A ``VersionedTable`` writes each load to a new folder ``<root>/v=<n>-<id>``
and records finished loads in ``<root>/_commits`` (one small Parquet file
per commit, with a row for each folder of the version; ``append`` adds a folder to those of the version before).  Readers see only the newest committed version, so replacing a
table leaves no trace of the old contents in what is read.  A load that
stops part-way leaves at most an uncommitted folder that nothing reads, and
the next attempt writes a fresh one; nothing is ever deleted or overwritten.  Each commit carries a
high-water mark and the id of the batch it applied, which incremental and
streaming loads use to skip work already done.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.keys import ensure_checkpoint_dir

_COMMIT_SCHEMA = (
    "version int, path string, high_water_mark timestamp_ntz, batch_id bigint, extra timestamp_ntz"
)


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def warehouse_root(spark: SparkSession, name: str, source_dir: str) -> str:
    """A folder for stored tables built from ``source_dir``, under the session's checkpoint folder.

    The folder name is derived from the source path, so rebuilding from the
    same tables reuses (and replaces) the same stored tables.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/starloom-warehouse/{name}-{digest}"


@dataclass(frozen=True)
class Commit:
    version: int
    path: str
    high_water_mark: dt.datetime | None
    batch_id: int | None
    extra: dt.datetime | None
    last_key: int | None = None


@dataclass(frozen=True)
class VersionedTable:
    spark: SparkSession
    root: str

    #: Folders of one version, at most.
    MAX_FOLDERS = 50

    def last_commit(self) -> Commit | None:
        log = try_read(self.spark, f"{self.root}/_commits")
        if log is None:
            return None
        row = log.orderBy(F.col("version").desc()).limit(1).collect()
        if not row:
            return None
        r = row[0]
        last_key = r["last_key"] if "last_key" in log.columns else None
        return Commit(r["version"], r["path"], r["high_water_mark"], r["batch_id"], r["extra"], last_key)

    def _folders(self) -> list[str]:
        """The folders that make up the newest version."""
        log = try_read(self.spark, f"{self.root}/_commits")
        if log is None:
            return []
        newest = log.groupBy("version").agg(F.collect_list("path").alias("paths")).orderBy(F.col("version").desc()).first()
        return sorted(newest["paths"]) if newest else []

    def current(self) -> DataFrame | None:
        folders = self._folders()
        return self.spark.read.parquet(*folders) if folders else None

    def append(self, df: DataFrame) -> int:
        """Commit a version with the rows of ``df`` added; returns the version.

        Only these rows are written: a version lists its folders, and the new one keeps those of the version before.  Once
        there are ``MAX_FOLDERS``, they are merged into one.  ``df`` must have the stored columns and types; marks of earlier commits are kept.
        """
        last, folders = self.last_commit(), self._folders()
        stored = self.current()
        if stored is not None and [(f.name, f.dataType) for f in stored.schema] != [(f.name, f.dataType) for f in df.schema]:
            raise ValueError(f"{self.root} has other columns: {stored.schema.simpleString()}")
        marks = (last.high_water_mark, last.batch_id, last.extra, last.last_key) if last else ()
        if len(folders) >= self.MAX_FOLDERS:
            return self.commit(stored.unionByName(df), *marks)
        return self._write(df, folders, *marks)

    def commit(
        self,
        df: DataFrame,
        high_water_mark: dt.datetime | None = None,
        batch_id: int | None = None,
        extra: dt.datetime | None = None,
        last_key: int | None = None,
    ) -> int:
        """Write ``df`` as the next version, then record the commit; returns the version."""
        return self._write(df, [], high_water_mark, batch_id, extra, last_key)

    def _write(self, df: DataFrame, kept: list[str], high_water_mark=None, batch_id=None, extra=None, last_key=None) -> int:
        last = self.last_commit()
        version = 1 if last is None else last.version + 1
        path = f"{self.root}/v={version}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        record = self.spark.createDataFrame(
            [(version, p, high_water_mark, batch_id, extra, last_key) for p in [*kept, path]], f"{_COMMIT_SCHEMA}, last_key bigint"
        )
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        return version


@dataclass(frozen=True)
class PartedTable:
    """A table kept in parts by ranges of an integer key; a commit writes only the parts that change.

    A version lists a folder for each part that has rows.  The folders of other parts stay in use, so merging a day's
    changes costs as much as the parts that they touch, however large the table is.
    """

    spark: SparkSession
    root: str
    key: str
    #: Keys per part.
    width: int = 10_000_000

    _SCHEMA = "version int, part bigint, path string, columns string, high_water_mark timestamp_ntz, last_key bigint"

    def _newest(self, version: int | None = None) -> list[Row]:
        log = try_read(self.spark, f"{self.root}/_commits")
        if log is None:
            return []
        return log.where(F.col("version") == (log.agg(F.max("version")).scalar() if version is None else F.lit(version))).collect()

    def last_commit(self) -> Row | None:
        """The newest version's ``version``, ``high_water_mark`` and ``last_key``."""
        rows = self._newest()
        return rows[0] if rows else None

    def version_before(self, last_key: int) -> int:
        """The newest version committed with a smaller ``last_key``; 0 if there is none."""
        log = try_read(self.spark, f"{self.root}/_commits")
        return 0 if log is None else log.where(F.col("last_key") < last_key).agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def _part(self) -> Column:
        return F.floor(F.col(self.key) / self.width)

    def parts(self, rows: DataFrame) -> list[int]:
        """The parts that hold the keys of ``rows``."""
        return [r[0] for r in rows.select(self._part()).distinct().collect()]

    def current(self, parts: list[int] | None = None, version: int | None = None) -> DataFrame | None:
        """The newest version or an earlier one, or only some of its parts; None before the first commit."""
        rows = self._newest(version)
        if not rows:
            return None
        columns = StructType.fromJson(json.loads(rows[0]["columns"]))
        folders = [r["path"] for r in rows if r["path"] and (parts is None or r["part"] in parts)]
        return self.spark.read.schema(columns).parquet(*folders) if folders else self.spark.createDataFrame([], columns)

    def replace(self, parts: list[int], df: DataFrame, high_water_mark: dt.datetime | None = None, last_key: int | None = None,
                after: int | None = None) -> int:
        """Commit a version in which ``df`` holds all rows of ``parts``; returns the version.

        Other parts are those of the newest version or, if given, of version ``after`` (0: none).
        """
        newest = self._newest()
        version = newest[0]["version"] + 1 if newest else 1
        old = newest if after is None else self._newest(after)
        folder = f"{self.root}/v={version}-{uuid.uuid4().hex[:12]}"
        df.withColumn("part_no", self._part()).repartition("part_no").write.partitionBy("part_no").parquet(folder)
        written = try_read(self.spark, folder)
        new = [r[0] for r in written.select("part_no").distinct().collect()] if written is not None else []
        listed = [(r["part"], r["path"]) for r in old if r["path"] and r["part"] not in parts]
        listed += [(part, f"{folder}/part_no={part}") for part in new]
        record = [(version, part, path, df.schema.json(), high_water_mark, last_key) for part, path in listed or [(None, None)]]
        self.spark.createDataFrame(record, self._SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        return version


@dataclass(frozen=True)
class AppendLog:
    """An append-only table written one micro-batch at a time.

    Each batch goes to its own folder and is then recorded in
    ``<root>/_commits`` with its batch id.  A batch that is replayed after a
    restart is recognised by its id and skipped, so every batch is applied
    exactly once; a folder left by a batch that stopped before its commit is
    never read.  ``extra`` carries a per-batch value (for example the largest
    event time seen so far).

    ``compact`` rewrites every committed batch into one folder and records
    it with version ``COMPACTED``: readers then take that folder plus the
    batches committed after it, so the number of folders stays small on a
    long-running stream.  Older folders are left in place, never deleted.
    """

    spark: SparkSession
    root: str

    COMPACTED = -1

    def _log(self) -> DataFrame | None:
        return try_read(self.spark, f"{self.root}/_commits")

    def last_commit(self) -> Commit | None:
        log = self._log()
        if log is None:
            return None
        row = log.orderBy(F.col("batch_id").desc(), F.col("version").desc()).limit(1).collect()
        if not row:
            return None
        r = row[0]
        return Commit(r["version"], r["path"], r["high_water_mark"], r["batch_id"], r["extra"])

    def has_batch(self, batch_id: int) -> bool:
        log = self._log()
        return log is not None and log.where(F.col("batch_id") >= batch_id).limit(1).count() > 0

    def append(self, df: DataFrame, batch_id: int, extra: dt.datetime | None = None) -> None:
        path = f"{self.root}/b={batch_id}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        record = self.spark.createDataFrame([(batch_id, path, None, batch_id, extra)], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def _paths(self) -> list[str]:
        log = self._log()
        if log is None:
            return []
        compactions = log.where(F.col("version") == self.COMPACTED)
        last = compactions.orderBy(F.col("batch_id").desc()).limit(1).collect()
        if not last:
            return [r["path"] for r in log.select("path").collect()]
        upto = last[0]["batch_id"]
        later = log.where((F.col("version") != self.COMPACTED) & (F.col("batch_id") > upto))
        return [last[0]["path"]] + [r["path"] for r in later.select("path").collect()]

    def read(self, schema: str) -> DataFrame:
        """All committed batches as one DataFrame (empty with ``schema`` when none)."""
        paths = self._paths()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def compact(self, schema: str, reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Rewrite all committed batches into one folder, with as many tasks as their size calls for.

        ``reduce`` drops rows that readers no longer need, such as replaced versions; it keeps the schema.
        """
        last = self.last_commit()
        if last is None:
            return
        path = f"{self.root}/c={last.batch_id}-{uuid.uuid4().hex[:12]}"
        reduce(self.read(schema)).write.mode("errorifexists").parquet(path)
        record = self.spark.createDataFrame(
            [(self.COMPACTED, path, None, last.batch_id, last.extra)], _COMMIT_SCHEMA
        )
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")


_SET_COMMIT_SCHEMA = "version int, name string, path string"


@dataclass(frozen=True)
class TableSet:
    """Several tables replaced together: readers see all old or all new versions.

    Each table of a commit is written to its own new folder; one small file
    then records the folders of every table under a new version number.  A
    commit that stops before that file is written is invisible.
    """

    spark: SparkSession
    root: str

    def _log(self) -> DataFrame | None:
        return try_read(self.spark, f"{self.root}/_commits")

    def last_version(self) -> int | None:
        log = self._log()
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def current(self) -> dict[str, DataFrame] | None:
        log = self._log()
        if log is None:
            return None
        version = log.agg(F.max("version")).first()[0]
        rows = log.where(F.col("version") == version).collect()
        return {r["name"]: self.spark.read.parquet(r["path"]) for r in rows}

    def commit(
        self, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None
    ) -> int:
        """Write every table, then record them all as the next version.

        ``partition_by`` names Parquet partition columns per table, for
        example the fact's date key, so that filters and dynamic partition
        pruning on that column skip whole folders.
        """
        last = self.last_version()
        version = 1 if last is None else last + 1
        written = []
        for name, df in tables.items():
            path = f"{self.root}/{name}/v={version}-{uuid.uuid4().hex[:12]}"
            writer = df.write.mode("errorifexists")
            cols = (partition_by or {}).get(name)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(path)
            written.append((version, name, path))
        record = self.spark.createDataFrame(written, _SET_COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        return version
