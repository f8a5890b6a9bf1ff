"""Withdrawn runs, missed loads and line fates against replays of the whole history."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions.columns import AUDIT_SCHEMA
from tidemark.plans import corrections, replay
from tidemark.sources.tables import read_table


def silver(history) -> dict:
    rows = replay.silver_rows_of(history).collect()
    return {(r.silver_table, tuple(r["__key"])): tuple(r[c] for c in replay.COMMON) for r in rows}


@pytest.fixture(scope="module")
def history(spark, sf_small):
    return replay.load_history(spark, sf_small, replay.upsert_records(spark, sf_small))


@pytest.mark.parametrize("place", ("first", "last"))
def test_withdrawing_a_run_equals_a_replay_without_it(spark, sf_small, history, place):
    ends = history.runs.agg(F.min(replay.RUN_KEY).alias("first"), F.max(replay.RUN_KEY).alias("last")).first()
    run = ends[place]["run_id"]
    held, after = silver(history), silver(corrections.without_run(history, run))
    expected = {k for k in held.keys() | after.keys() if held.get(k) != after.get(k)}
    found = corrections.silver_changes(history, run).collect()
    assert {(r.silver_table, tuple(r["__key"])) for r in found} == expected and len(found) == len(expected) > 0
    for r in found:
        key = (r.silver_table, tuple(r["__key"]))
        assert r.change == ("removed" if key not in after else "restored" if key not in held else "changed")
        assert tuple(r.row) == after.get(key, held.get(key))
    if place == "last":
        assert corrections.withdraw_bad_run(spark, sf_small).count() == len(expected)
        for table in {t for t, _ in expected}:
            stored = {tuple(r[c] for c in replay.COMMON) for r in spark.table(table).collect()}
            assert stored == {row for (t, _), row in after.items() if t == table}


def test_missed_loads_are_caught_up_once(spark, sf_small, tmp_path):
    h = replay.load_history(spark, sf_small, replay.accepted_records(spark, sf_small))
    runs, path = read_table(spark, sf_small, "load_runs"), str(tmp_path / "audit")
    # Only some loads are on record, so that every action occurs.
    known = read_table(spark, sf_small, "audit_history").where("crc32(concat(job_run_id, Silver_target_table)) % 2 = 0")
    known.select(*[F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in AUDIT_SCHEMA]).write.json(path)
    missed, bronze = corrections.catch_up(h, runs, path)
    lines = {(r.silver_table, r.run_id): r["count"] for r in replay.flow_lines(h).groupBy("silver_table", "run_id").count().collect()}
    order = [r.run_id for r in h.runs.orderBy(replay.RUN_KEY).collect()]
    mode = {f.silver_table: f.initial_load for f in h.flows}
    recorded = {(r.job_run_id, r.Silver_target_table.lower()) for r in known.collect()}
    job = {r.run_id: r.job_run_id for r in runs.collect()}
    want = {}
    for table in mode:
        for k, run in enumerate(order):
            others = lambda part: any((table, r) in lines for r in part)
            action = "loaded"
            if (table, run) not in lines:
                action = "empty"
            elif mode[table] == "none" and others(order[:k]):
                action = "unused"
            elif mode[table] == "FullLoad" and others(order[k + 1 :]):
                action = "superseded"
            if (job[run], table.split(".")[1]) not in recorded:
                want[run, table] = (action, lines[table, run] if action == "loaded" else 0)
    assert {(r.run_id, r.silver_table): (r.action, r.rows_loaded) for r in missed.collect()} == want
    assert len({action for action, _ in want.values()}) > 2
    everything = replay.final_bronze_lines(h).select("raw_table", *replay.LANDED_COLUMNS)
    rows = lambda df: sorted(map(repr, df.select(*everything.columns).collect()))
    assert rows(bronze) == rows(everything)
    again, same = corrections.catch_up(h, runs, path)
    assert again.count() == 0 and rows(same) == rows(everything)


def test_every_line_has_one_fate(spark, sf_small, history):
    fates = corrections.line_fates(history).cache()
    lines = replay.flow_lines(history).select("silver_table", "file_id", "line_no").distinct()
    assert fates.count() == lines.count() == fates.select("silver_table", "file_id", "line_no").distinct().count()
    assert {r.fate for r in fates.select("fate").distinct().collect()} >= {"replaced", "rejected", "current", "superseded"}
    # The same by a full sort of every key.
    rows = replay.valid_rows(replay.FlowConversions(spark, history.flows).convert(replay.final_bronze_lines(history)))
    order = [F.col("s_Effective_TimeStamp").desc_nulls_last(), F.col(replay.RUN_KEY).desc(), *replay.tie_columns(("invoice_no",))]
    by_key = Window.partitionBy(replay.FLOW, "__key").orderBy(*order)
    place = rows.withColumn("place", F.rank().over(by_key)).select(replay.FLOW, "__key", "silver_table", "file_id", "line_no", "place").distinct()
    first = place.where("place = 1").groupBy(replay.FLOW, "__key").agg(F.min("file_id").alias("first"))
    want = place.join(first, [replay.FLOW, "__key"]).select(
        "silver_table", "file_id", "line_no", F.expr("if(place = 1, 'current', 'superseded')"), F.expr("if(place > 1, first, null)")
    )
    got = fates.where("fate in ('current', 'superseded')")
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, want.collect())))


def test_replays_leave_their_tables_behind(spark, sf_small, history):
    """What a replay returns is what the registered tables hold afterwards."""
    rows = lambda df: sorted(map(repr, map(tuple, df.collect())))
    found = replay.replay_all_runs_upsert(spark, sf_small)
    bronze = replay.bronze_tables_after_runs(spark, sf_small)
    rejected = replay.quarantine_invalid_rows(spark, sf_small)
    for flow in history.flows:
        raw = f"{flow.raw_target_schema}.{flow.raw_target_table}".lower()
        held = spark.table(raw).select(*replay.LANDED_COLUMNS)
        assert rows(held) == rows(bronze.where(F.col("raw_table") == flow.raw_target_table.lower()).drop("raw_table"))
        assert rows(spark.table(flow.silver_table)) == rows(found.where(F.col("silver_table") == flow.silver_table))
        own = rejected.where(F.col("silver_table") == flow.silver_table)
        assert not own.count() or rows(spark.table(f"{raw}_rejected")) == rows(own)
