"""Merging staged changes into a curated target, as key joins instead of SQL ``MERGE``.

Two semantics are offered:

* ``strict`` applies the classic three-clause merge to the top-ranked changes: a matched
  ``delete`` removes target rows, a matched ``update_postimage`` overwrites them, an
  unmatched ``insert`` is added. Keys match with plain equality, so a NULL key never
  matches. A target row matched by two or more modifying changes fails the job.
* ``upsert`` takes one winner per key (NULL-safe) and replaces, inserts or deletes it.

Every clause sees the target as it was before the merge, so no clause is chained after
another. Each merge is one pass over the target joined to a per-key summary of the
changes; the summary is an aggregate, so a hot key costs one row, not all its changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import CHANGE_TYPE, DELETE, INSERT, UPDATE_POST
from tidemark.operators.keys import anti, join_on_keys, semi

MODIFYING = (DELETE, UPDATE_POST)
_MODS, _DELETES, _UPDATE, _TYPES = "__mods", "__deletes", "__update", "__types"


class MergeConflictError(RuntimeError):
    """Several changes would modify one target row."""


def cast_to(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Project ``df`` onto the named columns, cast to their target types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


def _keys_present(df: DataFrame, keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def modifying_summary(changes: DataFrame, keys: Sequence[str], value_columns: Sequence[str]) -> DataFrame:
    """Per non-NULL key: modifying change count, delete count, the update (if one), types."""
    mods = changes.where(F.col(CHANGE_TYPE).isin(*MODIFYING) & _keys_present(changes, keys))
    return mods.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(_MODS),
        F.sum(F.when(F.col(CHANGE_TYPE) == DELETE, 1).otherwise(0)).alias(_DELETES),
        F.max(F.when(F.col(CHANGE_TYPE) == UPDATE_POST, F.struct(*[F.col(c) for c in value_columns]))).alias(_UPDATE),
        F.sort_array(F.collect_set(CHANGE_TYPE)).alias(_TYPES),
    )


def key_match(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per distinct change key (NULL included): change rows, equal-key target rows, matched."""
    change_counts = changes.groupBy(*keys).agg(F.count(F.lit(1)).alias("change_rows"))
    target_counts = target.where(_keys_present(target, keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("target_rows"))
    joined = join_on_keys(change_counts, target_counts, keys, "left", null_safe=False)
    target_rows = F.coalesce(F.col("target_rows"), F.lit(0)).cast("bigint")
    return joined.select(*keys, F.col("change_rows"), target_rows.alias("target_rows"), (target_rows > 0).alias("matched"))


def merge_deleted(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows removed because a change of type ``delete`` has their (non-NULL) key."""
    deletes = changes.where((F.col(CHANGE_TYPE) == DELETE) & _keys_present(changes, keys))
    return semi(target, deletes, keys, null_safe=False)


def merge_updated(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], target_types: Mapping[str, str]
) -> DataFrame:
    """Target rows overwritten: exactly one modifying change matches and it is an update."""
    summary = modifying_summary(changes, keys, list(target_types))
    joined = join_on_keys(target.select(*keys), summary, keys, "inner", null_safe=False)
    updated = joined.where((F.col(_MODS) == 1) & (F.col(_DELETES) == 0))
    return updated.select(*[F.col(f"{_UPDATE}.{c}").cast(t).alias(c) for c, t in target_types.items()])


def merge_inserted(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], target_types: Mapping[str, str]
) -> DataFrame:
    """Changes of type ``insert`` whose key is absent from the target; NULL keys never match."""
    inserts = changes.where(F.col(CHANGE_TYPE) == INSERT)
    return cast_to(anti(inserts, target, keys, null_safe=False), target_types)


def merge_conflicts(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target keys that two or more modifying changes would modify."""
    summary = modifying_summary(changes, keys, [CHANGE_TYPE]).where(F.col(_MODS) >= 2)
    target_counts = target.where(_keys_present(target, keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("target_rows"))
    joined = join_on_keys(target_counts, summary, keys, "inner", null_safe=False)
    return joined.select(
        *keys,
        F.col("target_rows"),
        F.col(_MODS).cast("bigint").alias("modifying_changes"),
        F.col(_TYPES).alias("change_types"),
    )


def strict_merge(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], target_types: Mapping[str, str]
) -> DataFrame:
    """Three-clause merge of top-ranked changes into ``target``; result as a new DataFrame.

    Evaluating the result raises :class:`MergeConflictError`'s message through Spark if a
    target row is matched by several modifying changes, so a conflicting merge never
    produces a snapshot.
    """
    value_columns = list(target_types)
    summary = modifying_summary(changes, keys, value_columns)
    joined = join_on_keys(target, summary, keys, "left", null_safe=False)
    keep = (
        F.when(F.col(_MODS) >= 2, F.raise_error(F.lit("MergeConflictError: several changes modify one target row")))
        .when(F.col(_DELETES) > 0, F.lit(False))
        .otherwise(F.lit(True))
    )
    updated_or_kept = joined.where(keep).select(
        *[
            F.when(F.col(_UPDATE).isNotNull(), F.col(f"{_UPDATE}.{c}").cast(t)).otherwise(F.col(c).cast(t)).alias(c)
            for c, t in target_types.items()
        ]
    )
    return updated_or_kept.unionByName(merge_inserted(target, changes, keys, target_types))


def upsert_merge(
    target: DataFrame, winners: DataFrame, keys: Sequence[str], target_types: Mapping[str, str]
) -> DataFrame:
    """Replace every target row of a winner's key (NULL-safe) by the winner, or drop it on delete."""
    kept = cast_to(anti(target, winners, keys, null_safe=True), target_types)
    live = cast_to(winners.where(F.col(CHANGE_TYPE) != DELETE), target_types)
    return kept.unionByName(live)
