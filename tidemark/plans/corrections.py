"""Corrections to the load history: withdrawn runs, missed loads, and what became of each line.

Bronze rows keep the run that delivered them. What counts is the order of runs, not the order in
which batches were loaded, so a batch that is loaded late ranks behind newer runs, and a withdrawn
one leaves its keys to the next best row.
"""

from __future__ import annotations

import dataclasses
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import AUDIT_COLUMNS, AUDIT_SCHEMA, BUSINESS_TIME, JOB_COLUMNS, LANDED_COLUMNS, row_digest
from tidemark.functions.registry_rules import DELTA_LOAD, FULL_LOAD, NO_LOAD
from tidemark.operators.keys import anti, semi
from tidemark.plans.audit import read_audit
from tidemark.plans.pipeline import last_run_id
from tidemark.plans.replay import (
    COMMON, FLOW, RUN_KEY, FlowConversions, History, accepted_records, final_bronze_lines, flow_files, flow_lines, load_history,
    load_versions, newest_per_key, silver_rows_of, store_flow_tables, tie_columns, upsert_records, valid_rows, versioned_lines, written_first,
)
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_table

KEY = ("silver_table", "__key")


# --- withdrawn runs --------------------------------------------------------------------------


def without_run(h: History, run_id: int) -> History:
    """The history as if a run had delivered nothing."""
    return dataclasses.replace(h, runs=h.runs.where(F.col("run_id") != run_id))


def hit_by(h: History, run_id: int) -> History:
    """The history of the flows that a run delivered lines to."""
    at_run = flow_files(h).where(F.col("run_id") == run_id)
    hit = {r[0] for r in h.lines.select("file_id").join(at_run, "file_id").select(FLOW).distinct().collect()}
    return dataclasses.replace(h, flows=[f for i, f in enumerate(h.flows) if i in hit])


def silver_changes(h: History, run_id: int) -> DataFrame:
    """Silver rows that change, vanish or return when a run is withdrawn, by table and key.

    Appended flows are ranked again for the run's own keys alone; for those keys the next best row
    counts. A flow that the run had replaced returns to the batch before it.
    """
    hit = hit_by(h, run_id)
    fc = FlowConversions(h.spark, hit.flows)
    lines = versioned_lines(hit).where((F.col("run_id") == run_id) & (F.col("initial_load") == DELTA_LOAD))
    keys = written_first(h.spark, valid_rows(fc.convert(lines)).select(FLOW, "__key").distinct(), "withdrawn-keys")

    def state(history: History, name: str) -> DataFrame:
        rows = valid_rows(fc.convert(final_bronze_lines(history)))
        appended = semi(rows.where(F.col("initial_load") == DELTA_LOAD), keys, [FLOW, "__key"], null_safe=False)
        winners = newest_per_key(appended.unionByName(rows.where(F.col("initial_load") != DELTA_LOAD)), tie_columns(("invoice_no",)))
        return winners.select(*[F.col(k).alias(f"{name}_{k}") for k in KEY], F.struct(*[F.col("s_" + c).alias(c) for c in COMMON]).alias(name))

    both = state(hit, "before").join(
        state(without_run(hit, run_id), "after"), [F.col(f"before_{k}") == F.col(f"after_{k}") for k in KEY], "full_outer"
    )
    same = reduce(lambda a, b: a & b, [F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")) for c in COMMON])
    change = F.when(F.col("after").isNull(), "removed").when(F.col("before").isNull(), "restored").when(~same, "changed")
    rows = both.select(*[F.coalesce(f"before_{k}", f"after_{k}").alias(k) for k in KEY], change.alias("change"), F.coalesce("after", "before").alias("row"))
    return rows.where("change is not null")


def withdraw_bad_run(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Take back what a run (the last one by default) delivered; returns the silver rows that differ.

    The bronze and silver tables of the flows that it delivered to are corrected: each gets a new
    folder, and the catalog points there once it is complete.
    """
    run = last_run_id(spark, base_dir) if run_id is None else run_id
    h = load_history(spark, base_dir, upsert_records(spark, base_dir))
    silver = store_flow_tables(h, silver_rows_of(h), "silver")
    changes = written_first(spark, silver_changes(h, run), "withdrawn")

    hit = hit_by(h, run)
    if hit.flows:
        names = hit.flow_frame().select(F.col(FLOW).alias("own"), F.col("silver_table").alias("name"))
        store_flow_tables(hit, final_bronze_lines(without_run(hit, run)).select(FLOW, "run_id", *LANDED_COLUMNS), "bronze")
        stays = anti(silver, changes.select(*KEY), KEY, null_safe=False).drop(FLOW)
        new = changes.where("change != 'removed'").select(*KEY, "row.*")
        corrected = stays.unionByName(new).join(names, F.col("silver_table") == F.col("name")).withColumn(FLOW, F.col("own"))
        store_flow_tables(hit, corrected.select(*silver.columns), "silver")
    return changes.select("silver_table", "change", *[F.col(f"row.{c}").alias(c) for c in COMMON])


# --- missed loads -----------------------------------------------------------------------------


def missed_loads(h: History, job_runs: DataFrame, audit: DataFrame) -> DataFrame:
    """Flow loads without an audit record, each with the lines of its batch and what to do.

    ``empty``: nothing landed; ``unused``: the flow keeps its first batch, an earlier one;
    ``superseded``: a later batch has replaced the table; ``loaded``: the batch belongs in bronze.
    """
    lines = load_versions(h).select(F.col(FLOW).alias("__f"), F.col("run_id").alias("__r"), "__lines")
    grid = h.runs.join(job_runs.select("run_id", "job_run_id"), "run_id").crossJoin(h.flow_frame())
    grid = grid.join(lines, (F.col(FLOW) == F.col("__f")) & (F.col("run_id") == F.col("__r")), "left")
    by_run = Window.partitionBy(FLOW).orderBy(RUN_KEY)
    earlier = F.count("__lines").over(by_run.rowsBetween(Window.unboundedPreceding, -1)) > 0
    later = F.count("__lines").over(by_run.rowsBetween(1, Window.unboundedFollowing)) > 0
    action = (
        F.when(F.col("__lines").isNull(), "empty")
        .when((F.col("initial_load") == NO_LOAD) & earlier, "unused")
        .when((F.col("initial_load") == FULL_LOAD) & later, "superseded")
        .otherwise("loaded")
    )
    tables = F.create_map(*[x for i, f in enumerate(h.flows) for x in (F.lit(i), F.lit(f.silver_target_table.lower()))])
    done = audit.select(F.col("job_run_id").alias("__job"), F.lower("Silver_target_table").alias("__table")).distinct()
    planned = grid.withColumn("action", action).withColumn("target", tables[F.col(FLOW)])
    missed = planned.join(done, (F.col("job_run_id") == F.col("__job")) & (F.col("target") == F.col("__table")), "left_anti")
    loaded = F.when(F.col("action") == "loaded", F.col("__lines")).otherwise(0).cast("long")
    return missed.select(FLOW, "run_id", "silver_table", "action", loaded.alias("rows_loaded"))


def held_in_bronze(batches: DataFrame) -> DataFrame:
    """What bronze holds of the batches loaded so far, in whatever order: all of them, the last run's
    (full loads) or the first run's (flows that load once)."""
    ends = batches.groupBy(FLOW).agg(F.min(RUN_KEY).alias("__first"), F.max(RUN_KEY).alias("__last"))
    keep = (
        F.when(F.col("initial_load") == FULL_LOAD, F.col(RUN_KEY) == F.col("__last"))
        .when(F.col("initial_load") == NO_LOAD, F.col(RUN_KEY) == F.col("__first"))
        .otherwise(True)
    )
    return batches.join(F.broadcast(ends), FLOW).where(keep).drop("__first", "__last")


def audit_rows(h: History, missed: DataFrame, job_runs: DataFrame) -> DataFrame:
    """An audit record for each missed load, now that it has been dealt with."""
    flows = F.create_map(*[
        x for i, f in enumerate(h.flows) for x in (F.lit(i), F.struct(
            F.lit(f.source_path).alias("Source_path"), F.lit(f.raw_target_table).alias("Raw_target_table_name"),
            F.lit(f.raw_destination_path).alias("Raw_destination_path"), F.lit(f.silver_target_table).alias("Silver_target_table"),
            F.lit(f.silver_destination_path).alias("Silver_destination_path"),
        ))
    ])
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    rows = missed.select("run_id", flows[F.col(FLOW)].alias("f")).join(job_runs.select("run_id", *JOB_COLUMNS), "run_id")
    rows = rows.select(*[F.col(c).cast("string").alias(c) for c in JOB_COLUMNS], "f.*", now.alias("Start_timestamp"), now.alias("End_timestamp"))
    return rows.select(*AUDIT_COLUMNS, F.lit("succeeded").alias("status"))


def _is_history(h: History) -> Column:
    return F.col(FLOW).isin([i for i, f in enumerate(h.flows) if f.is_history])


def catch_up(h: History, job_runs: DataFrame, audit_path: str) -> tuple[DataFrame, DataFrame]:
    """Load what stopped runs left out; returns the missed loads and the bronze rows afterwards.

    Loads that an audit record proves are in bronze already. The missed batches that still count are
    added, silver follows, and each missed load gets its audit record.
    """
    path = fresh_dir(h.spark, "missed-loads")
    missed_loads(h, job_runs, read_audit(h.spark, audit_path)).write.parquet(path)
    missed = h.spark.read.parquet(path)
    batches = flow_lines(h).select(FLOW, "run_id", RUN_KEY, "initial_load", "silver_table", "raw_table", *LANDED_COLUMNS)
    known = store_flow_tables(h, held_in_bronze(anti(batches, missed, [FLOW, "run_id"], null_safe=False)), "bronze")
    late = semi(batches, missed.where("action = 'loaded'"), [FLOW, "run_id"], null_safe=False)
    bronze = store_flow_tables(h, held_in_bronze(known.unionByName(late)), "bronze")
    store_flow_tables(h, silver_rows_of(h, bronze.where(~_is_history(h))), "silver")
    audit_rows(h, missed, job_runs).write.mode("append").json(audit_path)
    return missed, bronze


def catch_up_missed_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the loads that stopped runs left out, load those that still count, and report them all."""
    h = load_history(spark, base_dir, accepted_records(spark, base_dir))
    audit_path = f"{fresh_dir(spark, 'audit')}/audit"
    known = read_table(spark, base_dir, "audit_history")
    known.select(*[F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in AUDIT_SCHEMA]).write.json(audit_path)
    missed, _ = catch_up(h, read_table(spark, base_dir, "load_runs"), audit_path)
    return missed.select("run_id", "silver_table", "action", "rows_loaded")


# --- the fate of every line --------------------------------------------------------------------


def line_fates(h: History) -> DataFrame:
    """What became of every landed line of each flow: one row per flow, file and line.

    Each key's winner is found by an aggregate that is combined before the shuffle, and lines are
    compared with it by a join, so a busy key is neither sorted nor handled by a single task.
    """
    version_of = load_versions(h).select(FLOW, "run_id", "version", "__last_version")
    files = flow_files(h).drop("header").join(version_of, [FLOW, "run_id"])
    lines = h.lines.join(files, "file_id").dropDuplicates([FLOW, "file_id", "line_no"])
    rows = FlowConversions(h.spark, h.flows).convert(lines)
    early = (
        F.when(F.col("version").isNull(), "unused")
        .when((F.col("initial_load") == FULL_LOAD) & (F.col("version") < F.col("__last_version")), "replaced")
        .when(F.col("__fails") | F.exists("__key", lambda k: k.isNull()), "rejected")
    )
    # Greater structs rank higher, and NULLs lowest.
    rest = [c for c in COMMON if c not in ("invoice_no", BUSINESS_TIME)]
    rank = F.struct(F.col("s_" + BUSINESS_TIME).alias("t"), F.col(RUN_KEY).alias("run"), *[F.col("s_" + c).alias(c) for c in rest])
    rows = rows.select(FLOW, "silver_table", "file_id", "line_no", "__key", early.alias("early"), rank.alias("rank"))
    running = rows.where("early is null")
    winners = running.groupBy(FLOW, "__key").agg(F.max(F.struct("rank", (-F.col("file_id")).alias("file"))).alias("best"))
    # Lines meet their winner by a digest of the rank, so that the join moves few bytes.
    digest = lambda rank: row_digest(*[F.col(f"{rank}.{c}") for c in ("t", "run", *rest)])
    winners = winners.select(FLOW, "__key", digest("best.rank").alias("winner"), F.col("best.file").alias("file"))
    ranked = running.select(FLOW, "silver_table", "file_id", "line_no", "__key", digest("rank").alias("own")).join(winners, [FLOW, "__key"])
    current = F.col("own") == F.col("winner")
    told = ranked.select(
        "silver_table", "file_id", "line_no", F.when(current, "current").otherwise("superseded").alias("fate"),
        F.when(~current, -F.col("file")).alias("current_file_id"),
    )
    others = rows.where("early is not null").select("silver_table", "file_id", "line_no", F.col("early").alias("fate"), F.lit(None).cast("long").alias("current_file_id"))
    return told.unionByName(others)


def trace_landed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each landed line is current in silver, superseded, rejected, replaced or unused."""
    return line_fates(load_history(spark, base_dir, upsert_records(spark, base_dir)))
