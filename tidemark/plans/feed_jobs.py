"""Jobs over a bronze change feed and the current silver table.

The feed holds the eight invoice columns plus ``_change_type``, ``_commit_version`` and
``_commit_timestamp``; the silver table holds the eight curated columns. The key is
``invoice_no``; a NULL key forms one group for ranking and never matches in a plain
merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    BUSINESS_TIME,
    CHANGE_TYPE,
    COMMIT_VERSION,
    DELETE,
    FEED_VALUE_COLUMNS,
    INSERT,
    UPDATE_PRE,
)
from tidemark.operators import merge as M
from tidemark.operators.history import scd2_history
from tidemark.operators.keys import join_on_keys
from tidemark.operators.ranking import latest_by_custom_order, latest_per_key_single, latest_per_key_with_ties
from tidemark.operators.state import feed_since, feed_through, state_diff, upsert_state
from tidemark.plans.silver import SilverTable
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_table

FEED_KEYS = ("invoice_no",)
# Value columns that break ties between changes of equal time and version, in silver order.
TIE_COLUMNS = ("customer_id", "category", "quantity", "price", "invoice_date", "shopping_mall")
# Curated types of the feed's eight columns; business time stays zone-less as in the feed.
CURATED_TYPES = {
    "invoice_no": "bigint",
    "customer_id": "string",
    "category": "string",
    "quantity": "double",
    "price": "decimal(15,2)",
    "invoice_date": "date",
    "shopping_mall": "string",
    "Effective_TimeStamp": "timestamp_ntz",
}


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bronze_feed")


def _silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "silver_current")


def top_changes(feed: DataFrame) -> DataFrame:
    """Top-ranked changes per key with ties: business time, then version, descending."""
    return latest_per_key_with_ties(feed, FEED_KEYS)


def winners(feed: DataFrame) -> DataFrame:
    """One winning change per key under the total upsert order."""
    return latest_per_key_single(feed, FEED_KEYS, TIE_COLUMNS)


# --- ranking -------------------------------------------------------------------------


def latest_with_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every top-ranked change row per invoice, ties kept."""
    return top_changes(_feed(spark, base_dir))


def latest_single(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly one winning change per invoice."""
    return winners(_feed(spark, base_dir))


def latest_custom_order(
    spark: SparkSession, base_dir: str, order_columns: str = "Effective_TimeStamp,invoice_date"
) -> DataFrame:
    """Top-ranked changes when a flow names its own ordering columns."""
    return latest_by_custom_order(_feed(spark, base_dir), FEED_KEYS, order_columns)


def change_feed_since_version(spark: SparkSession, base_dir: str, starting_version: int = 1) -> DataFrame:
    """Change rows from a version onward, inclusive, as a silver load reads them."""
    return feed_since(_feed(spark, base_dir), starting_version)


def deleted_winner_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose top-ranked changes include a delete (a strict first load keeps them live)."""
    top = top_changes(_feed(spark, base_dir))
    agg = top.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("rank1_rows"),
        F.sum(F.when(F.col(CHANGE_TYPE) == DELETE, 1).otherwise(0)).cast("bigint").alias("deletes"),
    )
    return agg.where(F.col("deletes") > 0)


def rank_ties_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose top rank holds several change rows, which tie-keeping loads duplicate."""
    top = top_changes(_feed(spark, base_dir))
    agg = top.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("tied_rows"),
        F.max(BUSINESS_TIME).alias(BUSINESS_TIME),
        F.max(COMMIT_VERSION).alias(COMMIT_VERSION),
        F.sort_array(F.collect_set(CHANGE_TYPE)).alias("change_types"),
    )
    return agg.where(F.col("tied_rows") >= 2)


# --- silver loads ----------------------------------------------------------------------


def published(spark: SparkSession, rows: DataFrame, feed: DataFrame, name: str) -> DataFrame:
    """Write a silver snapshot that includes the whole feed, register it and read it back.

    The snapshot carries the last feed version. It counts only once it is complete, so a
    load that fails leaves earlier snapshots as they are.
    """
    version = feed.agg(F.max(COMMIT_VERSION)).first()[0] or 0
    table = SilverTable(spark, f"{fresh_dir(spark, 'silver')}/{name}", f"silver.{name}")
    table.publish(rows, version)
    return table.current()


def merged_strict(target: DataFrame, feed: DataFrame) -> DataFrame:
    """The target after a three-clause merge of the feed's top-ranked changes."""
    return M.strict_merge(target, top_changes(feed), FEED_KEYS, CURATED_TYPES)


def merged_upsert(target: DataFrame, feed: DataFrame) -> DataFrame:
    """The target after the newest change of every key replaced, added or removed its row."""
    return M.upsert_merge(target, winners(feed), FEED_KEYS, CURATED_TYPES)


def newest_state(feed: DataFrame) -> DataFrame:
    """The newest live change per key; deleted keys absent."""
    return upsert_state(feed, FEED_KEYS, TIE_COLUMNS, CURATED_TYPES)


def silver_initial_load_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """First silver load with tie-keeping rules: every top-ranked change, whatever its type."""
    feed = _feed(spark, base_dir)
    return published(spark, M.cast_to(top_changes(feed), CURATED_TYPES), feed, "invoices_first_strict")


def silver_initial_load_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver from scratch: the newest live change per key; deleted keys absent."""
    feed = _feed(spark, base_dir)
    return published(spark, newest_state(feed), feed, "invoices_first_upsert")


def silver_full_refresh_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild after a full load with tie-keeping rules: the top-ranked inserts per key."""
    feed = _feed(spark, base_dir)
    inserts = top_changes(feed).where(F.col(CHANGE_TYPE) == INSERT)
    return published(spark, M.cast_to(inserts, CURATED_TYPES), feed, "invoices_refreshed")


def silver_merge_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incremental load with the three-clause merge of top-ranked changes."""
    feed = _feed(spark, base_dir)
    return published(spark, merged_strict(_silver(spark, base_dir), feed), feed, "invoices_merged_strict")


def silver_merge_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incremental load with upsert semantics over the whole feed."""
    feed = _feed(spark, base_dir)
    return published(spark, merged_upsert(_silver(spark, base_dir), feed), feed, "invoices_merged_upsert")


# --- merge clauses -------------------------------------------------------------------


def merge_key_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per change key: change rows, equal-key target rows and whether it matched."""
    return M.key_match(_silver(spark, base_dir), _feed(spark, base_dir), FEED_KEYS)


def merge_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver rows the delete clause removes."""
    silver = _silver(spark, base_dir)
    return M.cast_to(M.merge_deleted(silver, top_changes(_feed(spark, base_dir)), FEED_KEYS), CURATED_TYPES)


def merge_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver rows the update clause overwrites, with their new values."""
    return M.merge_updated(_silver(spark, base_dir), top_changes(_feed(spark, base_dir)), FEED_KEYS, CURATED_TYPES)


def merge_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-ranked inserts the insert clause adds."""
    return M.merge_inserted(_silver(spark, base_dir), top_changes(_feed(spark, base_dir)), FEED_KEYS, CURATED_TYPES)


def strict_merge_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target keys several modifying changes would modify; empty means the merge can run."""
    return M.merge_conflicts(_silver(spark, base_dir), top_changes(_feed(spark, base_dir)), FEED_KEYS)


# --- incremental and time travel -----------------------------------------------------


def pending_keys(feed: DataFrame, last_applied_version: int) -> DataFrame:
    """Distinct keys (NULL included) touched by versions after ``last_applied_version``."""
    return feed.where(F.col(COMMIT_VERSION) > F.lit(last_applied_version)).select(*FEED_KEYS).distinct()


def merge_pending_versions(
    target: DataFrame, feed: DataFrame, last_applied_version: int
) -> DataFrame:
    """Apply versions after ``last_applied_version``, re-ranking touched keys over all versions."""
    touched = join_on_keys(feed, pending_keys(feed, last_applied_version), FEED_KEYS, "left_semi", null_safe=True)
    return M.upsert_merge(target, winners(touched), FEED_KEYS, CURATED_TYPES)


def merge_pending_versions_upsert(spark: SparkSession, base_dir: str, last_applied_version: int = 60) -> DataFrame:
    """Upsert only the keys touched after the last applied version."""
    feed = _feed(spark, base_dir)
    merged = merge_pending_versions(_silver(spark, base_dir), feed, last_applied_version)
    return published(spark, merged, feed, "invoices_merged_pending")


def late_rows_losing(spark: SparkSession, base_dir: str, last_applied_version: int = 60) -> DataFrame:
    """Pending change rows that lose to a winner already applied at or before the given version."""
    feed = _feed(spark, base_dir)
    won = winners(feed).select(
        *FEED_KEYS,
        F.col(BUSINESS_TIME).alias("winner_time"),
        F.col(COMMIT_VERSION).alias("winner_version"),
    )
    pending = feed.where((F.col(COMMIT_VERSION) > F.lit(last_applied_version)) & (F.col(CHANGE_TYPE) != UPDATE_PRE))
    joined = join_on_keys(
        pending.select(*FEED_KEYS, BUSINESS_TIME, COMMIT_VERSION, CHANGE_TYPE), won, FEED_KEYS, "inner", null_safe=True
    )
    return (
        joined.where(F.col("winner_version") <= F.lit(last_applied_version))
        .select(*FEED_KEYS, BUSINESS_TIME, COMMIT_VERSION, CHANGE_TYPE, "winner_time", "winner_version")
        .distinct()
    )


def state_as_of(feed: DataFrame, version: int) -> DataFrame:
    """The upsert silver state right after ``version`` was applied."""
    return upsert_state(feed_through(feed, version), FEED_KEYS, TIE_COLUMNS, CURATED_TYPES)


def silver_as_of_version(spark: SparkSession, base_dir: str, versions: Sequence[int] = (40, 120)) -> DataFrame:
    """Time travel: the upsert state after each given version, tagged with it."""
    feed = _feed(spark, base_dir)
    parts = [
        state_as_of(feed, v).select(F.lit(v).cast("bigint").alias("as_of_version"), *CURATED_TYPES) for v in versions
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def net_changes_between_versions(spark: SparkSession, base_dir: str, a: int = 40, b: int = 80) -> DataFrame:
    """Per-key difference of the upsert state between versions ``a`` and ``b``."""
    feed = _feed(spark, base_dir)
    diff = state_diff(state_as_of(feed, a), state_as_of(feed, b), FEED_KEYS, list(CURATED_TYPES))
    return diff.select(*FEED_KEYS, "change", F.col(f"__b.{BUSINESS_TIME}").alias(BUSINESS_TIME), F.col("__b.price").alias("price"))


# --- history and reconciliation --------------------------------------------------------


def scd2_history_from_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every business-time version per invoice with validity intervals; deletes close them."""
    feed = _feed(spark, base_dir)
    rows = feed.where(
        F.col("invoice_no").isNotNull() & F.col(BUSINESS_TIME).isNotNull() & (F.col(CHANGE_TYPE) != UPDATE_PRE)
    )
    order = (
        [F.col(COMMIT_VERSION).desc_nulls_last(), (F.col(CHANGE_TYPE) == DELETE).asc()]
        + [F.col(c).desc_nulls_last() for c in TIE_COLUMNS]
    )
    hist = scd2_history(rows, FEED_KEYS, BUSINESS_TIME, order, closing=F.col(CHANGE_TYPE) == DELETE)
    return hist.select(*FEED_VALUE_COLUMNS, "valid_from", "valid_to", "is_current")


def silver_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys held more than once in silver, with the number of distinct row versions."""
    silver = _silver(spark, base_dir)
    per_row = silver.groupBy(*silver.columns).agg(F.count(F.lit(1)).alias("__n"))
    agg = per_row.groupBy("invoice_no").agg(
        F.sum("__n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return agg.where(F.col("copies") >= 2)


def bronze_silver_key_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the expected upsert state of the feed with the current silver table per key."""
    expected = newest_state(_feed(spark, base_dir))
    current = M.cast_to(_silver(spark, base_dir), CURATED_TYPES)
    value_columns = list(CURATED_TYPES)
    cur = current.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("__copies"),
        F.max(BUSINESS_TIME).alias("current_time"),
        F.max(F.struct(*value_columns)).alias("__c"),
    )
    exp = expected.select(
        F.col("invoice_no").alias("__e_key"), F.col(BUSINESS_TIME).alias("expected_time"), F.struct(*value_columns).alias("__e")
    )
    j = cur.join(exp, F.col("invoice_no").eqNullSafe(F.col("__e_key")), "full_outer")
    same = F.lit(True)
    for c in value_columns:
        same = same & F.col(f"__e.{c}").eqNullSafe(F.col(f"__c.{c}"))
    status = (
        F.when(F.col("__copies").isNull(), F.lit("missing"))
        .when(F.col("__e").isNull(), F.lit("extra"))
        .when(F.col("__copies") >= 2, F.lit("duplicate"))
        .when(~same, F.lit("stale"))
        .otherwise(F.lit("same"))
    )
    key = F.when(F.col("__copies").isNotNull(), F.col("invoice_no")).otherwise(F.col("__e_key"))
    return j.select(key.alias("invoice_no"), status.alias("status"), "expected_time", "current_time")
