"""Curated state derived from a change feed: the upsert view, time travel and diffs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import CHANGE_TYPE, COMMIT_VERSION, DELETE
from tidemark.operators.merge import cast_to
from tidemark.operators.ranking import latest_per_key_single


def feed_since(feed: DataFrame, starting_version: int) -> DataFrame:
    """Change rows from ``starting_version`` onward, inclusive (prunes version partitions)."""
    return feed.where(F.col(COMMIT_VERSION) >= F.lit(starting_version))


def feed_through(feed: DataFrame, version: int) -> DataFrame:
    """Change rows up to and including ``version``."""
    return feed.where(F.col(COMMIT_VERSION) <= F.lit(version))


def upsert_state(
    feed: DataFrame, keys: Sequence[str], tie_columns: Sequence[str], target_types: Mapping[str, str]
) -> DataFrame:
    """The newest live change per key; keys whose winner is a delete are absent."""
    winners = latest_per_key_single(feed, keys, tie_columns)
    return cast_to(winners.where(F.col(CHANGE_TYPE) != DELETE), target_types)


def state_diff(
    before: DataFrame, after: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Per key (NULL-safe) that differs: ``added``, ``removed`` or ``changed``, with the after row.

    Both sides must hold at most one row per key.
    """
    a = before.select(*[F.col(k).alias("__a_" + k) for k in keys], F.struct(*value_columns).alias("__a"))
    b = after.select(*keys, F.struct(*value_columns).alias("__b"))
    cond = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col("__a_" + k)) for k in keys])
    j = b.join(a, cond, "full_outer")
    same = reduce(
        lambda x, y: x & y, [F.col(f"__a.{c}").eqNullSafe(F.col(f"__b.{c}")) for c in value_columns]
    )
    change = (
        F.when(F.col("__a").isNull(), F.lit("added"))
        .when(F.col("__b").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    out = j.select(
        *[F.when(F.col("__b").isNotNull(), F.col(k)).otherwise(F.col("__a_" + k)).alias(k) for k in keys],
        change.alias("change"),
        F.col("__b"),
    )
    return out.where(F.col("change").isNotNull())
