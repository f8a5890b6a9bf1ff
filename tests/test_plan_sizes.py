"""Plans whose tasks stay small however large one flow, one file or one source grows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.functions.columns import row_digest
from tidemark.plans import corrections, landing_jobs, replay


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_loads_of_a_flow_are_not_gathered_to_catch_up(spark):
    batches = spark.createDataFrame([(0, 1, "FullLoad"), (0, 2, "FullLoad")], "__flow int, __run_key int, initial_load string")
    held = corrections.held_in_bronze(batches)
    assert "strategy=broadcast" in _optimized(held)
    assert [r["__run_key"] for r in held.collect()] == [2]


def test_last_versions_are_sent_to_the_batches(spark):
    batches = spark.createDataFrame([(0, 1), (0, 3), (1, 2)], "__flow int, _commit_version int")
    last = replay.last_versions(batches)
    assert "strategy=broadcast" in _optimized(batches.join(last, "__flow"))
    assert sorted(map(tuple, last.collect())) == [(0, 3), (1, 2)]


def test_profile_spreads_lines_evenly(spark, sf_small):
    assert "RebalancePartitions" in _optimized(landing_jobs.source_column_profile(spark, sf_small))


def test_repeated_lines_are_grouped_by_digest(spark, sf_small):
    grouped = next(p for p in _optimized(landing_jobs.repeated_lines(spark, sf_small)).splitlines() if "Aggregate [" in p)
    assert "customer_id" not in grouped and "category" not in grouped


def test_feed_and_bronze_are_compared_by_digest(spark, sf_small):
    plan = _optimized(replay.feed_bronze_reconcile(spark, sf_small))
    assert not [p for p in plan.splitlines() if "Aggregate [" in p and "customer_id" in p]


def test_winners_are_joined_by_digest(spark, sf_small):
    plan = _optimized(corrections.trace_landed_lines(spark, sf_small))
    assert "AS winner#" in plan and "AS own#" in plan


def test_digest_tells_where_nulls_are(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", "a"), ("", "a"), (None, None), ("a", None)], "x string, y string")
    assert rows.select(row_digest(F.col("x"), F.col("y")).alias("d")).distinct().count() == 5
