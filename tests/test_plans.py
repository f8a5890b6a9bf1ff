"""Plan shape: ranking keeps a group limit before the shuffle, version filters reach the scan."""

from __future__ import annotations

from tidemark.plans import feed_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_rank_limits_before_shuffle(spark, sf_small):
    plan = _plan(feed_jobs.latest_with_ties(spark, sf_small))
    assert plan.count("WindowGroupLimit") >= 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_version_filter_is_pushed_to_the_scan(spark, sf_small):
    plan = _plan(feed_jobs.change_feed_since_version(spark, sf_small, 40))
    assert "PushedFilters: [IsNotNull(_commit_version), GreaterThanOrEqual(_commit_version,40)]" in plan


def test_no_python_in_merges(spark, sf_small):
    silver, feed = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("silver_current", "bronze_feed"))
    merges = (feed_jobs.merged_upsert, feed_jobs.merged_strict, lambda s, f: feed_jobs.merge_pending_versions(s, f, 60))
    for merge in merges:
        plan = _plan(merge(silver, feed))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_replay_ranking_limits_before_shuffle(spark, sf_small):
    from tidemark.plans import replay

    history = replay.load_history(spark, sf_small, replay.upsert_records(spark, sf_small))
    plan = _plan(replay.upsert_silver(history))
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_bronze_changes_read_only_requested_versions(spark, tmp_path):
    from tidemark.plans.bronze import BronzeTable

    bronze = BronzeTable(spark, str(tmp_path / "raw"), "raw_prune.t")
    for i in range(3):
        bronze.load(spark.createDataFrame([(str(i),)], "invoice_no string"), "DeltaLoad")
    df = bronze.changes(since=2)
    files = {f.split("_commit_version=")[1].split("/")[0] for f in df.inputFiles()}
    assert files == {"2", "3"}
    assert sorted(r["invoice_no"] for r in df.collect()) == ["1", "2"]


def test_silver_load_stores_a_registered_snapshot(spark, sf_small):
    rows = feed_jobs.silver_initial_load_upsert(spark, sf_small)
    last = spark.read.parquet(f"{sf_small}/bronze_feed.parquet").agg({"_commit_version": "max"}).first()[0]
    assert all(f"/snapshot-{last}-" in f for f in rows.inputFiles())
    assert spark.table("silver.invoices_first_upsert").count() == rows.count()


def test_change_feed_is_stored_by_version(spark, sf_small):
    from tidemark.plans import replay

    feed = replay.build_change_feed(spark, sf_small)
    folders = {f.split("_commit_version=")[1].split("/")[0] for f in feed.inputFiles()}
    assert folders == {str(r[0]) for r in feed.select("_commit_version").distinct().collect()}


def test_flows_share_the_folders_of_the_change_feed(spark, sf_small):
    from tidemark.plans import replay

    feed = replay.build_change_feed(spark, sf_small)
    assert feed.select("raw_table").distinct().count() > 1
    assert len(feed.inputFiles()) == feed.select("_commit_version").distinct().count()


def test_lines_are_not_shuffled_to_find_their_version(spark, sf_small):
    from tidemark.plans import replay

    lines = replay.versioned_lines(replay.load_history(spark, sf_small, replay.upsert_records(spark, sf_small)))
    assert "BroadcastHashJoin" in _plan(lines) and "Exchange hashpartitioning" not in _plan(lines)
