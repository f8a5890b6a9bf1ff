"""Keeping what is derived from a change feed up to date, and the feed itself short.

A type-2 history is stored as *versions*: one row per key and business time, deletes included,
each with the time of the next. New feed rows add versions or replace them; only the keys they
touch are chained again. Readers see the versions that are not deletes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    BUSINESS_TIME, CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, DELETE, FEED_VALUE_COLUMNS, UPDATE_PRE,
)
from tidemark.operators.history import next_time
from tidemark.operators.keys import anti, semi
from tidemark.operators.ranking import single_winner_order, top_ranked
from tidemark.plans.feed_jobs import FEED_KEYS, TIE_COLUMNS
from tidemark.plans.silver import SilverTable
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_table

VERSION_KEY = (*FEED_KEYS, BUSINESS_TIME)
HISTORY = (*FEED_VALUE_COLUMNS, "valid_from", "valid_to", "is_current")


def feed_versions(feed: DataFrame) -> DataFrame:
    """One change per key and business time: the newest feed version, then a fixed order."""
    rows = feed.where((F.col(CHANGE_TYPE) != UPDATE_PRE) & F.col(BUSINESS_TIME).isNotNull())
    for key in FEED_KEYS:
        rows = rows.where(F.col(key).isNotNull())
    winners = top_ranked(rows, VERSION_KEY, single_winner_order(rows, TIE_COLUMNS), ties=False)
    return winners.select(*FEED_VALUE_COLUMNS, CHANGE_TYPE)


def merge_versions(stored: DataFrame, pending: DataFrame) -> DataFrame:
    """Stored versions after later feed rows: late ones split intervals, and deletes close them.

    ``pending`` holds one change per key and time. It replaces stored versions of the same
    time, since its feed versions are newer.
    """
    touched = pending.select(*FEED_KEYS).distinct()
    held = anti(semi(stored, touched, FEED_KEYS, null_safe=False), pending.select(*VERSION_KEY), VERSION_KEY, null_safe=False)
    chained = next_time(held.select(*pending.columns).unionByName(pending), FEED_KEYS, BUSINESS_TIME)
    return anti(stored, touched, FEED_KEYS, null_safe=False).unionByName(chained)


def as_history(versions: DataFrame) -> DataFrame:
    """The type-2 rows that stored versions stand for."""
    live = versions.where(F.col(CHANGE_TYPE) != DELETE)
    return live.withColumn("valid_from", F.col(BUSINESS_TIME)).withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY)


def history_patch(old: DataFrame, new: DataFrame) -> DataFrame:
    """Inserts, updates and deletes that turn one history into another, with the rows they concern."""
    key = [*FEED_KEYS, "valid_from"]
    sides = [h.select(*[F.col(k).alias(f"__{side}_{k}") for k in key], F.struct(*HISTORY).alias(side)) for side, h in (("old", old), ("new", new))]
    both = sides[0].join(sides[1], [F.col(f"__old_{k}") == F.col(f"__new_{k}") for k in key], "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in HISTORY])
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(~same, "update")
    changed = both.select(action.alias("action"), F.coalesce("new", "old").alias("row")).where("action is not null")
    return changed.select("action", "row.*")


def scd2_merge_pending_versions(spark: SparkSession, base_dir: str, last_applied_version: int = 60) -> DataFrame:
    """Bring a stored type-2 history up to date with later feed versions; returns the row changes.

    The history is a table whose snapshots carry the last feed version that they include.
    """
    feed = read_table(spark, base_dir, "bronze_feed")
    table = SilverTable(spark, f"{fresh_dir(spark, 'history')}/invoices", "silver.invoice_history")
    earlier = feed_versions(feed.where(F.col(COMMIT_VERSION) <= last_applied_version))
    table.publish(next_time(earlier, FEED_KEYS, BUSINESS_TIME), last_applied_version)
    old = table.current()

    pending = feed_versions(feed.where(F.col(COMMIT_VERSION) > last_applied_version))
    newest = feed.agg(F.max(COMMIT_VERSION)).first()[0] or 0
    table.publish(merge_versions(old, pending), max(newest, last_applied_version))
    touched = pending.select(*FEED_KEYS).distinct()
    return history_patch(*[as_history(semi(v, touched, FEED_KEYS, null_safe=False)) for v in (old, table.current())])


def compacted(feed: DataFrame, version: int) -> DataFrame:
    """The feed with one row per key in place of all rows up to ``version``.

    That row is the key's winner among them. Deletes stay too, since they must go on beating
    late rows that are older. Keys with nothing but update preimages keep no row.
    """
    old = feed.where((F.col(COMMIT_VERSION) <= version) & (F.col(CHANGE_TYPE) != UPDATE_PRE))
    order = single_winner_order(old, TIE_COLUMNS) + [F.col(CHANGE_TYPE).desc(), F.col(COMMIT_TIMESTAMP).desc()]
    return top_ranked(old, FEED_KEYS, order, ties=False).unionByName(feed.where(F.col(COMMIT_VERSION) > version))


def compact_feed_history(spark: SparkSession, base_dir: str, version: int = 60) -> DataFrame:
    """Store the feed compacted up to a version in a new folder and read it back.

    The old feed is only read, so it stays usable until the new one is complete and after.
    """
    feed = read_table(spark, base_dir, "bronze_feed")
    path = f"{fresh_dir(spark, 'compacted-feed')}/changes"
    compacted(feed, version).write.partitionBy(COMMIT_VERSION).parquet(path)
    return spark.read.schema(feed.schema).parquet(path).select(*feed.columns)
