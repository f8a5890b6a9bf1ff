"""One case per row of the merge table, in both semantics, plus NULL keys and conflicts."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators.merge import strict_merge, upsert_merge
from tidemark.operators.ranking import latest_per_key_single, latest_per_key_with_ties

FEED = "k bigint, v string, Effective_TimeStamp timestamp, _change_type string, _commit_version bigint"
TARGET = "k bigint, v string, Effective_TimeStamp timestamp"
TYPES = {"k": "bigint", "v": "string", "Effective_TimeStamp": "timestamp"}
T0 = dt.datetime(2024, 1, 1, 10)
T1 = dt.datetime(2024, 1, 1, 11)


@pytest.fixture()
def case(spark):
    target = spark.createDataFrame(
        [(2, "old2", T0), (3, "old3", T0), (5, "old5", T0), (7, "old7", T0), (8, "old8", T0)], TARGET
    )
    feed = spark.createDataFrame(
        [
            (1, "ins1", T1, "insert", 1),  # insert, key absent
            (2, "ins2", T1, "insert", 1),  # insert, key present
            (3, "upd3", T1, "update_postimage", 1),  # update, key present
            (3, "pre3", T1, "update_preimage", 1),
            (4, "upd4", T1, "update_postimage", 1),  # update, key absent
            (5, "del5", T1, "delete", 1),  # delete, key present
            (6, "del6", T1, "delete", 1),  # delete, key absent
            (7, "pre7", T1, "update_preimage", 1),  # preimage only
            (None, "null1", T1, "insert", 1),  # NULL key
        ],
        FEED,
    )
    return target, feed


def _sorted(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_strict_merge_rows(case):
    target, feed = case
    out = strict_merge(target, latest_per_key_with_ties(feed, ["k"]), ["k"], TYPES)
    got = _sorted([(r["k"], r["v"]) for r in out.collect()])
    assert got == _sorted([(1, "ins1"), (2, "old2"), (3, "upd3"), (7, "old7"), (8, "old8"), (None, "null1")])


def test_upsert_merge_rows(case):
    target, feed = case
    out = upsert_merge(target, latest_per_key_single(feed, ["k"], ["v"]), ["k"], TYPES)
    got = _sorted([(r["k"], r["v"]) for r in out.collect()])
    assert got == _sorted([(1, "ins1"), (2, "ins2"), (3, "upd3"), (4, "upd4"), (7, "old7"), (8, "old8"), (None, "null1")])


def test_upsert_twice_changes_nothing(case):
    target, feed = case
    winners = latest_per_key_single(feed, ["k"], ["v"])
    once = upsert_merge(target, winners, ["k"], TYPES)
    twice = upsert_merge(once, winners, ["k"], TYPES)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_upsert_null_key_matches_null_key(spark):
    target = spark.createDataFrame([(None, "old", T0)], TARGET)
    feed = spark.createDataFrame([(None, "new", T1, "insert", 1)], FEED)
    out = upsert_merge(target, latest_per_key_single(feed, ["k"], ["v"]), ["k"], TYPES)
    assert [(r["k"], r["v"]) for r in out.collect()] == [(None, "new")]


def test_strict_merge_fails_on_two_updates_for_one_row(spark):
    target = spark.createDataFrame([(1, "old", T0)], TARGET)
    feed = spark.createDataFrame([(1, "a", T1, "update_postimage", 2), (1, "b", T1, "update_postimage", 2)], FEED)
    out = strict_merge(target, latest_per_key_with_ties(feed, ["k"]), ["k"], TYPES)
    with pytest.raises(Exception, match="MergeConflictError"):
        out.collect()


def test_ties_all_survive_and_nulls_sort_last(spark):
    feed = spark.createDataFrame(
        [(1, "a", T1, "insert", 1), (1, "b", T1, "insert", 1), (1, "c", T0, "insert", 2), (2, "n", None, "insert", 5), (2, "m", T0, "insert", 1)],
        FEED,
    )
    top = latest_per_key_with_ties(feed, ["k"])
    assert sorted((r["k"], r["v"]) for r in top.collect()) == [(1, "a"), (1, "b"), (2, "m")]


def test_single_winner_prefers_live_row_over_delete_at_equal_rank(spark):
    feed = spark.createDataFrame([(1, "x", T1, "delete", 3), (1, "x", T1, "insert", 3)], FEED)
    win = latest_per_key_single(feed, ["k"], ["v"]).collect()
    assert [(r["k"], r["_change_type"]) for r in win] == [(1, "insert")]
