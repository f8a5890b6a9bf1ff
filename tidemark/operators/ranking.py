"""Per-key ranking of change rows.

All rankers are a window partitioned by the key and filtered to the top rank. Catalyst
turns ``rank <= 1`` into a ``WindowGroupLimit`` that runs before the shuffle too, so a
key that holds a third of the rows sends only its locally top-ranked rows across the
network. NULL keys form one window partition, as SQL ``PARTITION BY`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import BUSINESS_TIME, CHANGE_TYPE, COMMIT_VERSION, DELETE, UPDATE_PRE

_RANK = "__tidemark_rank"


def _order(df: DataFrame, order_by: Sequence[str | Column]) -> list[Column]:
    return [df[c].desc_nulls_last() if isinstance(c, str) else c for c in order_by]


def top_ranked(df: DataFrame, keys: Sequence[str], order: Sequence[Column], ties: bool) -> DataFrame:
    """Rows ranked first per key under ``order``; with ``ties`` every row equal at the top."""
    w = Window.partitionBy(*[df[k] for k in keys]).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(_RANK, fn.over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_per_key_with_ties(
    feed: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (BUSINESS_TIME,),
    version_col: str = COMMIT_VERSION,
) -> DataFrame:
    """Top-ranked change rows per key: ``order_by`` then version, descending, NULLs last.

    Rows equal in every ordering column share rank 1 and all survive.
    """
    order = _order(feed, list(order_by) + [version_col])
    return top_ranked(feed, keys, order, ties=True)


def latest_by_custom_order(feed: DataFrame, keys: Sequence[str], order_columns: str | Sequence[str]) -> DataFrame:
    """Like :func:`latest_per_key_with_ties` with a flow's own ordering columns.

    ``order_columns`` is a comma-separated list (or a sequence); empty means business time.
    """
    if isinstance(order_columns, str):
        cols = [c.strip() for c in order_columns.split(",") if c.strip()]
    else:
        cols = [c for c in order_columns if c]
    return latest_per_key_with_ties(feed, keys, cols or [BUSINESS_TIME])


def single_winner_order(df: DataFrame, tie_columns: Sequence[str], version_col: str = COMMIT_VERSION) -> list[Column]:
    """Total order for one winner: time, version, non-delete first, then values, all descending."""
    return (
        [df[BUSINESS_TIME].desc_nulls_last(), df[version_col].desc_nulls_last()]
        + [(df[CHANGE_TYPE] == DELETE).asc_nulls_last()]
        + [df[c].desc_nulls_last() for c in tie_columns]
    )


def latest_per_key_single(feed: DataFrame, keys: Sequence[str], tie_columns: Sequence[str]) -> DataFrame:
    """Exactly one winning change per key, update preimages excluded.

    Ordered by business time, version, non-delete before delete, then ``tie_columns``
    descending with NULLs last. Rows identical in every column are interchangeable.
    """
    live = feed.where(F.col(CHANGE_TYPE) != UPDATE_PRE)
    return top_ranked(live, keys, single_winner_order(live, tie_columns), ties=False)
