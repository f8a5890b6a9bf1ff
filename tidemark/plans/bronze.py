"""Bronze tables: raw rows as landed, with a change feed written by every load.

Layout under the table folder (see :mod:`tidemark.sources.lake`):

* ``changes/_commit_version=<n>/``: the change rows of load ``n``, written first; marker
  files ``changes/_kinds/<n>_<kind>`` (create or replace) and, for stream batches,
  ``changes/_batches/<batch>_<n>`` are written before it;
* ``snapshot-<b>/_load_version=<n>/``: bronze rows, where ``b`` is the last create or
  replace. An append adds a partition; a replace starts a new snapshot folder.

A load derives its bronze partition from the feed version it has just written. Loads only
ever write new folders: a crashed write leaves an incomplete folder that is never read
and whose number is never reused; a committed feed version whose bronze partition is
missing is completed by the next load.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import CHANGE_COLUMNS, CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, DELETE, INSERT
from tidemark.functions.registry_rules import DELTA_LOAD, FULL_LOAD, LOAD_MODES
from tidemark.sources.lake import CHANGES, SUCCESS, LakeFS, quote_name, version_dir

LOAD_VERSION = "_load_version"
_PARTITION_DIR = re.compile(rf"^(?:{LOAD_VERSION}=(\d+)(?:-\d+)?|columns-\d+)$")


@dataclass(frozen=True)
class LoadResult:
    version: int | None
    kind: str
    rows: int


def evolve_columns(table_columns: list[str], batch_columns: list[str]) -> list[str]:
    """Table columns after a batch: existing ones kept, new ones appended (case-insensitive)."""
    seen = {c.lower() for c in table_columns}
    out = list(table_columns)
    for c in batch_columns:
        if c.lower() not in seen:
            out.append(c)
            seen.add(c.lower())
    return out


def align(batch: DataFrame, columns: list[str], types: dict[str, T.DataType]) -> DataFrame:
    """Project a batch onto the table's columns by name; absent ones are NULL.

    A value that does not survive the cast to the table's type fails the write.
    """
    by_lower = {c.lower(): c for c in batch.columns}
    out = []
    for c in columns:
        t = types.get(c, T.StringType())
        src = by_lower.get(c.lower())
        if src is None:
            out.append(F.lit(None).cast(t).alias(c))
            continue
        value = F.col(src)
        if batch.schema[src].dataType == t:
            out.append(value.alias(c))
        else:
            cast = value.try_cast(t)
            checked = F.when(
                value.isNotNull() & cast.isNull(),
                F.raise_error(F.concat(F.lit(f"value of {c} does not fit the table type: "), value.cast("string"))),
            ).otherwise(cast)
            out.append(checked.cast(t).alias(c))
    return batch.select(*out)


class BronzeTable:
    """One bronze table: its folder, catalog name and change feed."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name
        self.fs = LakeFS(spark)
        # The snapshot and columns that the catalog table is known to have.
        self._published: tuple[int, list[str]] | None = None

    # -- state ------------------------------------------------------------------------------

    def versions(self) -> list[int]:
        return self.fs.committed_versions(self.path)

    def _marker_dir(self, what: str) -> str:
        return f"{self.path}/{CHANGES}/_{what}"

    def rebased(self) -> set[int]:
        """Versions that created or replaced bronze, complete or not; all others append."""
        return {int(name.split("_")[0]) for name in self.fs.list_names(self._marker_dir("kinds"))}

    def version_of_batch(self, batch_id: int) -> int | None:
        """The committed version that holds stream batch ``batch_id``, if any."""
        committed = set(self.versions())
        for name in self.fs.list_names(self._marker_dir("batches")):
            b, _, v = name.partition("_")
            if b == str(batch_id) and v.isdigit() and int(v) in committed:
                return int(v)
        return None

    def base_version(self) -> int | None:
        """The last create or replace version: bronze holds its rows and later appends."""
        return self._base_of(self.versions())

    def _base_of(self, versions: list[int]) -> int | None:
        return max(self.rebased().intersection(versions), default=None)

    def _parts_before(self, versions: list[int]) -> list[tuple[int, str]]:
        """The partitions with bronze as of the last of ``versions``."""
        base = self._base_of(versions)
        return [] if base is None else [(v, path) for v, path in self._partitions(base) if v <= versions[-1]]

    def _schema(self, parts: list[tuple[int, str]]) -> T.StructType | None:
        """The columns of the given partitions.

        Every load writes all columns that the table has by then, so only the last partition is
        opened, and the folders that have nothing but columns.
        """
        if not parts:
            return None
        telling = [path for v, path in parts[:-1] if not v] + [parts[-1][1]]
        return self.spark.read.option("mergeSchema", "true").parquet(*telling).schema

    def _snapshot_dir(self, base: int) -> str:
        return f"{self.path}/snapshot-{base}"

    def _partitions(self, base: int) -> list[tuple[int, str]]:
        """Version and folder of every complete partition.

        A write that crashed is done again in a folder ``<partition>-<attempt>``. A folder
        ``columns-<n>`` has no rows, only columns that a batch without lines announced.
        """
        root = self._snapshot_dir(base)
        parts = []
        for name in self.fs.list_names(root, SUCCESS):
            if found := _PARTITION_DIR.match(name):
                parts.append((int(found[1] or 0), f"{root}/{name}"))
        return sorted(parts)

    def current(self) -> DataFrame | None:
        """The bronze rows now, or None before the first load."""
        base = self.base_version()
        if base is None:
            return None
        parts = self._partitions(base)
        return self._rows(parts) if parts else None

    def _rows(self, parts: list[tuple[int, str]]) -> DataFrame:
        return self.spark.read.schema(self._schema(parts)).parquet(*[path for _, path in parts])

    def columns(self) -> list[str]:
        cur = self.current()
        return [] if cur is None else cur.columns

    def changes(self, since: int = 1) -> DataFrame | None:
        """Committed change rows from version ``since`` on (only those folders are read)."""
        wanted = [v for v in self.versions() if v >= since]
        if not wanted:
            return None
        return self.spark.read.option("basePath", f"{self.path}/changes").option("mergeSchema", "true").parquet(
            *[version_dir(self.path, v) for v in wanted]
        )

    # -- loads --------------------------------------------------------------------------------

    def load(
        self,
        batch: DataFrame,
        mode: str,
        commit_time: dt.datetime | None = None,
        batch_id: int | None = None,
        batch_rows: int | None = None,
    ) -> LoadResult:
        """Load one batch: create, replace (FullLoad), append (DeltaLoad) or skip (none).

        A batch without rows writes no version; its new columns are still added. Every load
        writes new folders only: a version number is never reused, even after a crashed
        write. A stream passes its ``batch_id``: a batch already committed is not loaded
        again. A caller that has counted the batch passes ``batch_rows``.
        """
        if mode not in LOAD_MODES:
            raise ValueError(f"unknown load mode {mode!r}")
        if batch_id is not None:
            done = self.version_of_batch(batch_id)
            if done is not None:
                return LoadResult(done, "replayed", 0)
        commit_time = commit_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self._repair()
        versions = self.versions()
        parts = self._parts_before(versions)
        held = self._schema(parts)
        table_columns = held.names if held else []
        types = {f.name: f.dataType for f in held.fields} if held else {}
        types.update({f.name: f.dataType for f in batch.schema.fields if f.name not in types})
        columns = evolve_columns(table_columns, batch.columns)
        empty = batch.isEmpty() if batch_rows is None else batch_rows == 0
        if empty:
            if held and len(columns) > len(table_columns) and mode in (FULL_LOAD, DELTA_LOAD):
                base = self.base_version()
                align(batch, columns, types).limit(0).write.parquet(self.fs.unused(f"{self._snapshot_dir(base)}/columns"))
                self._register(base, columns, types)
            return LoadResult(None, "skip", 0)
        if not versions:
            kind = "create"
        elif mode == FULL_LOAD:
            kind = "replace"
        elif mode == DELTA_LOAD:
            kind = "append"
        else:
            return LoadResult(None, "skip", 0)
        version = max(self.fs.version_numbers(self.path), default=0) + 1
        rows = align(batch, columns, types)
        feed = self._tag(rows, INSERT, version, commit_time)
        if kind == "replace" and parts:
            feed = self._tag(align(self._rows(parts), columns, types), DELETE, version, commit_time).unionByName(feed)
        if kind != "append":
            self.fs.touch(f"{self._marker_dir('kinds')}/{version}_{kind}")
        if batch_id is not None:
            self.fs.touch(f"{self._marker_dir('batches')}/{batch_id}_{version}")
        vdir = version_dir(self.path, version)
        feed = feed.drop(COMMIT_VERSION)
        feed.write.parquet(vdir)
        base = version if kind in ("create", "replace") else self._base_of(versions)
        written = self._write_partition(base, version, self.spark.read.schema(feed.schema).parquet(vdir), columns)
        self._register(base, columns, types, version)
        return LoadResult(version, kind, int(written.count()) if batch_rows is None else batch_rows)

    def _write_partition(self, base: int, version: int, feed: DataFrame, columns: list[str]) -> DataFrame:
        """Write bronze rows of ``version`` (the inserts of its ``feed``) as a snapshot partition."""
        written = feed.where(F.col(CHANGE_TYPE) == INSERT).select(*columns)
        target = f"{self._snapshot_dir(base)}/{LOAD_VERSION}={version}"
        written.write.parquet(self.fs.unused(target) if self.fs.exists(target) else target)
        return written

    def _repair(self) -> None:
        """Finish a load that committed its feed version but crashed before its bronze partition."""
        versions = self.versions()
        base = self._base_of(versions)
        if base is None:
            return
        done = {v for v, _ in self._partitions(base)}
        for v in versions:
            if v < base or v in done:
                continue
            feed = self.spark.read.parquet(version_dir(self.path, v))
            self._write_partition(base, v, feed, [c for c in feed.columns if c not in CHANGE_COLUMNS])
            self._published = None

    def _tag(self, rows: DataFrame, change: str, version: int, commit_time: dt.datetime) -> DataFrame:
        return rows.select(
            "*",
            F.lit(change).alias(CHANGE_TYPE),
            F.lit(version).cast("bigint").alias(COMMIT_VERSION),
            F.lit(commit_time).cast("timestamp").alias(COMMIT_TIMESTAMP),
        )

    def _register(self, base: int | None, columns: list[str], types: dict[str, T.DataType], version: int | None = None) -> None:
        """Point the external catalog table at the current snapshot; the table never goes away.

        A table that was published before, and has only got the partition of ``version`` since, is given just that.
        """
        if base is None:
            return
        if version and self._published == (base, columns) and self.spark.catalog.tableExists(self.name):
            path = f"{self._snapshot_dir(base)}/{LOAD_VERSION}={version}"
            self.spark.sql(f"ALTER TABLE {quote_name(self.name)} ADD IF NOT EXISTS PARTITION ({LOAD_VERSION}={version}) LOCATION '{path}'")
            return
        schema_name = self.name.split(".")[0] if "." in self.name else None
        if schema_name:
            ensure_database(self.spark, schema_name)
        schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in columns])
        moved = publish_table(self.spark, self.name, schema, self._snapshot_dir(base), LOAD_VERSION)
        name = quote_name(self.name)
        held = {int(r[0].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
        parts = {v: path for v, path in self._partitions(base) if v}
        added = " ".join(f"PARTITION ({LOAD_VERSION}={v}) LOCATION '{path}'" for v, path in parts.items() if v not in held)
        gone = ", ".join(f"PARTITION ({LOAD_VERSION}={v})" for v in held - parts.keys())
        for v in held & parts.keys() if moved else ():
            self.spark.sql(f"ALTER TABLE {name} PARTITION ({LOAD_VERSION}={v}) SET LOCATION '{parts[v]}'")
        if added:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {added}")
        if gone:
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {gone}")
        self._published = (base, columns)


def publish_table(spark: SparkSession, name: str, schema: T.StructType, location: str, partition: str | None = None) -> bool:
    """Create an external Parquet table, or move the existing one to a new folder in place.

    Returns whether an existing table now points to another folder than before.

    Readers always find a table. One whose columns changed other than by new ones at the end
    (a changed conversion, or a table of another kind) has to be created anew.
    """
    quoted = quote_name(name)
    if spark.catalog.tableExists(name):
        old = [(f.name, f.dataType) for f in spark.table(name).schema.fields if f.name != partition]
        new = [(f.name, f.dataType) for f in schema.fields]
        if new[: len(old)] == old:
            if len(new) > len(old):
                added = ", ".join(f"{quote_name(c)} {t.simpleString()}" for c, t in new[len(old) :])
                spark.sql(f"ALTER TABLE {quoted} ADD COLUMNS ({added})")
            held = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted}").where("col_name = 'Location'").first()["data_type"]
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return held.rstrip("/").rsplit(":", 1)[-1] != location.rstrip("/").rsplit(":", 1)[-1]
        spark.sql(f"DROP TABLE {quoted}")
    columns = ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    last = f", {partition} INT) USING parquet PARTITIONED BY ({partition}" if partition else ""
    spark.sql(f"CREATE TABLE {quoted} ({columns}{last}{')' if partition else ') USING parquet'} LOCATION '{location}'")
    return False


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create a catalog database if missing; tolerate a concurrent creator."""
    try:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(name)}")
    except Exception:
        if not spark.catalog.databaseExists(name):
            raise


def drop_change_columns(df: DataFrame) -> DataFrame:
    """Project change rows back to the bronze columns."""
    return df.drop(*CHANGE_COLUMNS)
