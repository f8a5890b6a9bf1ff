"""Key-join helpers: plain and NULL-safe equality on one or more key columns.

The right side's keys are renamed before joining, so both sides may come from the same
table lineage without ambiguous column references.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _renamed(right: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    return right.select(*[F.col(k).alias(prefix + k) for k in keys])


def key_condition(left: DataFrame, keys: Sequence[str], prefix: str, null_safe: bool) -> Column:
    """AND of per-key equalities between ``left[k]`` and column ``prefix + k``."""
    parts = [
        left[k].eqNullSafe(F.col(prefix + k)) if null_safe else left[k] == F.col(prefix + k) for k in keys
    ]
    return reduce(lambda a, b: a & b, parts)


def semi(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right``."""
    r = _renamed(right, keys, "__k_")
    return left.join(r, key_condition(left, keys, "__k_", null_safe), "left_semi")


def anti(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> DataFrame:
    """Rows of ``left`` whose key does not occur in ``right``."""
    r = _renamed(right, keys, "__k_")
    return left.join(r, key_condition(left, keys, "__k_", null_safe), "left_anti")


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool, prefix: str = "__k_"
) -> DataFrame:
    """Join keeping the left key columns; the right keys are renamed with ``prefix``."""
    r = right.select(*[F.col(c).alias(prefix + c) if c in keys else F.col(c) for c in right.columns])
    return left.join(r, key_condition(left, keys, prefix, null_safe), how)
