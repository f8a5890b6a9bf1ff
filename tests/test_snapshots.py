"""Snapshots share untouched partitions, and go with their files after retention (rows made up)."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidemark.plans import feed_jobs, snapshots

COLUMNS = (
    "invoice_no long, customer_id string, category string, quantity double, price double, invoice_date date, "
    "shopping_mall string, Effective_TimeStamp timestamp_ntz, _change_type string, _commit_version long"
)


def change(key, day, kind, version, mall="North"):
    return (key, "C1", "Toys", 1.0, 2.5, None, mall, dt.datetime(2024, 1, day), kind, version)


@pytest.fixture
def table(spark, tmp_path):
    name = f"silver_shared.t{abs(hash(str(tmp_path)))}"
    return snapshots.SharedSnapshots(
        spark, str(tmp_path / "t"), name, feed_jobs.FEED_KEYS, feed_jobs.TIE_COLUMNS, feed_jobs.CURATED_TYPES, parts=16
    )


def keys_and_malls(rows):
    return sorted(((r.invoice_no, r.shopping_mall) for r in rows.collect()), key=repr)


def test_a_small_load_leaves_other_partitions_in_place(spark, table):
    load = lambda rows, v: table.load(spark.createDataFrame(rows, COLUMNS), v, dt.datetime(2024, 2, v))
    first = load([change(k, 5, "insert", 1) for k in (*range(200), None)], 1)
    second = load([change(7, 9, "delete", 2), change(8, 1, "update_postimage", 2, "late")], 2)
    before, after = table.folders(first), table.folders(second)
    assert len(before) == len(after) == 16
    assert 1 <= sum(before[p] != after[p] for p in before) <= 2
    # The late row for 8 lost; one for 7 that is older than its delete loses too.
    third = load([change(7, 8, "insert", 3, "late"), change(9, 9, "update_postimage", 3, "South")], 3)
    expected = [(k, "South" if k == 9 else "North") for k in (*range(200), None) if k != 7]
    assert keys_and_malls(spark.table(table.name)) == keys_and_malls(table.as_of(third)) == sorted(expected, key=repr)
    assert keys_and_malls(table.as_of(first)) == sorted([(k, "North") for k in (*range(200), None)], key=repr)
    with pytest.raises(ValueError, match="already includes"):
        load([], 3)


def test_expired_snapshots_take_only_their_own_files(spark, table):
    for v, keys in enumerate((range(50), [1], [1], [], [2]), 1):
        table.load(spark.createDataFrame([change(k, v, "insert", v) for k in keys], COLUMNS), v, dt.datetime(2024, 1, 10 * v // 2))
    held = table.snapshots()
    rows = {s: keys_and_malls(table.as_of(s)) for s in held}
    files = lambda: set(Path(table.path).rglob("*.parquet"))
    before = files()
    removed, left = table.expire(days=10)
    # Dates are 5, 10, 15, 20 and 25 January: the one of the 15th still shows the 15th to the 19th.
    assert [s.version for s in removed] == [1, 2] and not left
    assert {s: keys_and_malls(table.as_of(s)) for s in table.snapshots()} == {s: rows[s] for s in held[2:]}
    assert len(before - files()) == 2
    assert table.expire(days=10) == ([], set())
    assert len(table.expire(days=0)[0]) == 2 and keys_and_malls(spark.table(table.name)) == rows[held[-1]]


def test_files_of_earlier_runs_are_left_to_their_owner(spark, table):
    for v in (1, 2):
        table.load(spark.createDataFrame([change(1, v, "insert", v)], COLUMNS), v, dt.datetime(2024, 1, v))
    later = snapshots.SharedSnapshots(spark, table.path, table.name, table.keys, table.tie_columns, table.types, table.parts)
    removed, left = later.expire(days=0)
    assert [s.version for s in removed] == [1] and len(left) == 1
    assert all(Path(folder).exists() for folder in left)


def test_changes_in_order_give_every_state(spark, sf_odd):
    feed = spark.read.parquet(f"{sf_odd}/bronze_feed.parquet")
    changes = snapshots.silver_change_feed(spark, sf_odd).orderBy("_commit_version").collect()
    versions = sorted(r[0] for r in feed.select("_commit_version").distinct().collect())
    held: dict = {}
    for version in versions:
        step = [r for r in changes if r[-1] == version]
        for r in step:
            if r[-2] in ("delete", "update_preimage"):
                assert held.pop(r[0]) == r[:-2]
        for r in step:
            if r[-2] in ("insert", "update_postimage"):
                assert r[0] not in held
                held[r[0]] = r[:-2]
        if version in (versions[0], versions[len(versions) // 2], versions[-1]):
            state = feed_jobs.newest_state(feed.where(F.col("_commit_version") <= version)).collect()
            assert sorted(map(repr, held.values())) == sorted(repr(tuple(r)) for r in state)
