"""Silver tables whose snapshots share what did not change, and removal of old snapshots.

Rows lie in partitions by a hash of their key. A load writes only the partitions that its changes
touch. Its snapshot is a catalog table of its own, whose other partitions point to folders of
earlier loads; a view with the table's name then moves on to it, so readers see whole loads.

The rows of a snapshot are the winning change of every key, deletes included, since a delete must
go on beating late rows that are older. The view leaves deletes out.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    BUSINESS_TIME, CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, DELETE, FEED_VALUE_COLUMNS, INSERT, UPDATE_POST, UPDATE_PRE,
)
from tidemark.operators.merge import cast_to
from tidemark.operators.ranking import single_winner_order, top_ranked
from tidemark.plans.bronze import ensure_database
from tidemark.plans.feed_jobs import CURATED_TYPES, FEED_KEYS, TIE_COLUMNS
from tidemark.session import fresh_dir
from tidemark.sources.lake import CHANGES, LakeFS, quote_name
from tidemark.sources.tables import read_table

PART = "_part"
PUBLISHED_AT = "tidemark.published_at"
_PART_FOLDER = re.compile(rf"/{PART}=(\d+)$")


@dataclass(frozen=True, order=True)
class Snapshot:
    version: int
    published_at: dt.datetime
    table: str


class SharedSnapshots:
    """An upserted table with one catalog table per load.

    ``parts`` is fixed for the life of a table; about a gigabyte for each partition is a good size.
    The catalog must outlive the session for a table to be used again later.
    """

    def __init__(
        self, spark: SparkSession, path: str, name: str, keys: Sequence[str], tie_columns: Sequence[str],
        types: Mapping[str, str], parts: int = 64,
    ):
        self.spark, self.path, self.name = spark, path.rstrip("/"), name
        self.keys, self.tie_columns, self.types, self.parts = list(keys), list(tie_columns), dict(types), parts
        self._written: set[str] = set()

    def snapshots(self) -> list[Snapshot]:
        """All snapshots, oldest first."""
        database, table = self.name.split(".")
        if not self.spark.catalog.databaseExists(database):
            return []
        pattern = re.compile(rf"{re.escape(table)}_v(\d+)")
        found = []
        for row in self.spark.sql(f"SHOW TABLES IN {quote_name(database)} LIKE '{table}_v*'").collect():
            number = pattern.fullmatch(row.tableName)
            if number:
                name = f"{database}.{row.tableName}"
                date = self.spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)} ('{PUBLISHED_AT}')").first()["value"]
                found.append(Snapshot(int(number[1]), dt.datetime.fromisoformat(date), name))
        return sorted(found)

    def as_of(self, snapshot: Snapshot) -> DataFrame:
        """The live rows of a snapshot."""
        return cast_to(self.spark.table(snapshot.table).where(F.col(CHANGE_TYPE) != DELETE), self.types)

    def folders(self, snapshot: Snapshot) -> dict[int, str]:
        """Where each partition of a snapshot lies."""
        found = {unquote(file.rsplit("/", 1)[0]) for file in self.spark.table(snapshot.table).inputFiles()}
        return {int(_PART_FOLDER.search(folder)[1]): folder for folder in found}

    def load(self, changes: DataFrame, version: int, published_at: dt.datetime) -> Snapshot:
        """Merge change rows later than the newest snapshot, and publish the result.

        Late rows lose to newer ones that are stored. A load without changes shares everything.
        """
        earlier = self.snapshots()
        if earlier and earlier[-1].version >= version:
            raise ValueError(f"{self.name} already includes version {earlier[-1].version}")
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        live = changes.where(F.col(CHANGE_TYPE) != UPDATE_PRE).withColumn(PART, part)
        touched = [r[0] for r in live.select(PART).distinct().collect()]
        rows = live
        if earlier:
            rows = self.spark.table(earlier[-1].table).where(F.col(PART).isin(touched)).select(*live.columns).unionByName(live)
        winners = top_ranked(rows, self.keys, single_winner_order(rows, self.tie_columns), ties=False)
        target = f"{self.path}/load-{version}-{uuid.uuid4().hex[:12]}"
        winners.hint("rebalance", PART).write.partitionBy(PART).parquet(target)
        places = self.folders(earlier[-1]) if earlier else {}
        new = {p: f"{target}/{PART}={p}" for p in touched}
        self._written |= set(new.values())
        return self._publish(live, version, published_at, target, places | new)

    def _publish(self, rows: DataFrame, version: int, date: dt.datetime, target: str, places: Mapping[int, str]) -> Snapshot:
        """Register a snapshot with its partitions, then let the view show it."""
        ensure_database(self.spark, self.name.split(".")[0])
        snapshot = Snapshot(version, date, f"{self.name}_v{version}")
        table = quote_name(snapshot.table)
        columns = ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in rows.schema.fields)
        self.spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({PART}) LOCATION '{target}' "
            f"TBLPROPERTIES ('{PUBLISHED_AT}' = '{date.isoformat()}')"
        )
        if places:
            listed = " ".join(f"PARTITION ({PART} = {p}) LOCATION '{folder}'" for p, folder in sorted(places.items()))
            self.spark.sql(f"ALTER TABLE {table} ADD {listed}")
        shown = ", ".join(f"CAST({quote_name(c)} AS {t}) AS {quote_name(c)}" for c, t in self.types.items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {quote_name(self.name)} AS SELECT {shown} FROM {table} WHERE {CHANGE_TYPE} <> '{DELETE}'")
        return snapshot

    def expire(self, days: int) -> tuple[list[Snapshot], set[str]]:
        """Remove snapshots that nobody needs to read the table as of the last ``days`` days.

        That period ends with the latest date of any snapshot. A snapshot goes once a later one is
        at least as old as the period's start, so the newest always stays. Folders that no kept
        snapshot uses are deleted if this object wrote them. Those of earlier runs are returned
        beside the removed snapshots, for whoever owns the storage to delete.
        """
        held = self.snapshots()
        removed = past_retention(held, days)
        kept = [s for s in held if s not in removed]
        used = {_plain(folder) for s in kept for folder in self.folders(s).values()}
        unused = {_plain(folder) for s in removed for folder in self.folders(s).values()} - used
        for snapshot in removed:
            self.spark.sql(f"DROP TABLE {quote_name(snapshot.table)}")
        fs = LakeFS(self.spark)
        own = {folder for folder in self._written if _plain(folder) in unused}
        for folder in own:
            fs.delete(folder)
        self._written -= own
        return removed, unused - {_plain(folder) for folder in own}


def _plain(folder: str) -> str:
    """A folder's path without a local file system's scheme, which Spark writes in several ways."""
    return re.sub(r"^file:/+", "/", folder)


def past_retention(snapshots: Sequence[Snapshot], days: int) -> list[Snapshot]:
    """Snapshots followed by one that is dated ``days`` days before the latest date, or earlier."""
    if not snapshots:
        return []
    cutoff = max(s.published_at for s in snapshots) - dt.timedelta(days=days)
    last = max((s.version for s in snapshots if s.published_at <= cutoff), default=None)
    return [] if last is None else [s for s in snapshots if s.version < last]


def expire_old_snapshots(spark: SparkSession, base_dir: str, days: int = 45, versions_per_load: int = 20) -> DataFrame:
    """Load the feed in several steps, then remove the snapshots past their retention.

    One row per snapshot: the last feed version in it, its date, its rows and whether it was kept.
    """
    feed = read_table(spark, base_dir, "bronze_feed").select(*FEED_VALUE_COLUMNS, CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP)
    dates = feed.groupBy(COMMIT_VERSION).agg(F.max(COMMIT_TIMESTAMP)).orderBy(COMMIT_VERSION).collect()
    run = uuid.uuid4().hex[:12]
    table = SharedSnapshots(spark, fresh_dir(spark, "snapshots"), f"silver.invoices_{run}", FEED_KEYS, TIE_COLUMNS, CURATED_TYPES)
    report = []
    for start in range(0, len(dates), versions_per_load):
        step = dates[start : start + versions_per_load]
        rows = feed.where(F.col(COMMIT_VERSION).between(step[0][0], step[-1][0]))
        snapshot = table.load(rows.drop(COMMIT_TIMESTAMP), step[-1][0], max(date for _, date in step))
        report.append((snapshot, table.as_of(snapshot).count()))
    removed, _ = table.expire(days)
    return spark.createDataFrame(
        [(s.version, s.published_at, n, "removed" if s in removed else "kept") for s, n in report],
        "version long, published_at timestamp_ntz, rows long, status string",
    )


def row_changes(feed: DataFrame) -> DataFrame:
    """What each feed version changes in the upserted table, as a change feed of that table.

    A key's winner among the versions up to one is the greatest of its best rows in each of them.
    So a busy key comes down to one row per version before its versions are put in order.
    """
    live = feed.where(F.col(CHANGE_TYPE) != UPDATE_PRE)
    # The greatest of these wins: NULLs are smallest, and other changes beat deletes.
    live = live.withColumn("live", F.col(CHANGE_TYPE) != DELETE)
    rank = F.struct(F.col(BUSINESS_TIME), F.col(COMMIT_VERSION).alias("since"), F.col("live"), *map(F.col, TIE_COLUMNS))
    best = live.groupBy(*FEED_KEYS, COMMIT_VERSION).agg(F.max(rank).alias("best"))
    in_order = Window.partitionBy(*FEED_KEYS).orderBy(COMMIT_VERSION)
    winners = best.withColumn("best", F.max("best").over(in_order))
    values = [(F.col(c) if c in FEED_KEYS else F.col(f"best.{c}")).cast(t).alias(c) for c, t in CURATED_TYPES.items()]
    states = winners.select(*FEED_KEYS, COMMIT_VERSION, F.when(F.col("best.live"), F.struct(*values)).alias("new"))
    states = states.withColumn("old", F.lag("new").over(in_order)).where(~F.col("new").eqNullSafe(F.col("old")))
    change = lambda row, kind: F.when(F.col(row).isNotNull(), F.struct(F.col(row).alias("row"), kind.alias(CHANGE_TYPE)))
    before = change("old", F.when(F.col("new").isNull(), DELETE).otherwise(UPDATE_PRE))
    after = change("new", F.when(F.col("old").isNull(), INSERT).otherwise(UPDATE_POST))
    changes = states.select(COMMIT_VERSION, F.explode(F.array_compact(F.array(before, after))).alias("change"))
    return changes.select("change.row.*", f"change.{CHANGE_TYPE}", COMMIT_VERSION)


def silver_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the silver table's own changes in a folder per version and read them back.

    A reader that starts at any version reads only the folders from there on.
    """
    changes = row_changes(read_table(spark, base_dir, "bronze_feed"))
    path = f"{fresh_dir(spark, 'silver-changes')}/{CHANGES}"
    changes.hint("rebalance", COMMIT_VERSION).write.partitionBy(COMMIT_VERSION).parquet(path)
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)
