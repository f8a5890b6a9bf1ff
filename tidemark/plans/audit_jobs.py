"""Analytics over the audit history and the job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import AUDIT_COLUMNS
from tidemark.functions.registry_rules import run_flag_off
from tidemark.functions.text import exact_seconds_between, text_timestamp
from tidemark.plans.registry import distinct_records, registry_from_table
from tidemark.sources.tables import read_table


def _audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "audit_history")


def flow_run_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per silver table: kept records and average, longest and total flow seconds."""
    audit = _audit(spark, base_dir).select(*AUDIT_COLUMNS).distinct()
    timed = audit.select(
        "Silver_target_table",
        text_timestamp("Start_timestamp").alias("__start"),
        text_timestamp("End_timestamp").alias("__end"),
    ).where(F.col("__start").isNotNull() & F.col("__end").isNotNull() & (F.col("__end") >= F.col("__start")))
    secs = exact_seconds_between("__end", "__start")
    return timed.groupBy(F.col("Silver_target_table").alias("silver_table")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(secs).alias("avg_seconds"),
        F.max(secs).alias("max_seconds"),
        F.sum(secs).alias("total_seconds"),
    )


def duplicate_audit_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit groups (job run, silver table) written more than once."""
    audit = _audit(spark, base_dir)
    per_row = audit.groupBy(*AUDIT_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    agg = per_row.groupBy("job_run_id", F.col("Silver_target_table").alias("silver_table")).agg(
        F.sum("__n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("distinct_records")
    )
    return agg.where(F.col("records") >= 2)


def last_load_per_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each silver table was last loaded and its lag behind the newest load, in hours."""
    audit = _audit(spark, base_dir).select(
        "Silver_target_table", "job_run_id", text_timestamp("End_timestamp").alias("__end")
    ).where(F.col("__end").isNotNull())
    per_table = audit.groupBy(F.col("Silver_target_table").alias("silver_table")).agg(
        F.max(F.struct("__end", "job_run_id")).alias("__last")
    )
    newest = audit.agg(F.max("__end")).scalar()
    lag_micros = F.unix_micros(newest) - F.unix_micros(F.col("__last.__end"))
    return per_table.select(
        "silver_table",
        F.col("__last.__end").alias("last_end"),
        F.col("__last.job_run_id").alias("last_job_run_id"),
        (lag_micros / F.lit(3_600_000_000.0)).alias("lag_hours"),
    )


def job_retry_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job run ids shared by two or more runs (retries that may reload files)."""
    runs = read_table(spark, base_dir, "load_runs")
    agg = runs.groupBy("job_run_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("job_trigger_time").alias("first_trigger"),
        F.max("job_trigger_time").alias("last_trigger"),
        F.sort_array(F.collect_list("run_id")).alias("run_ids"),
    )
    return agg.where(F.col("runs") >= 2)


def runs_missing_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job runs with no audit record for a flow that should have run (a stopped run)."""
    recs = distinct_records(registry_from_table(spark, base_dir))
    expected = (
        recs.where(~run_flag_off(F.col("run_flag")))
        .select(F.lower("silver_target_table").alias("silver_table"))
        .distinct()
    )
    runs = read_table(spark, base_dir, "load_runs").select("run_id", "job_run_id", "job_trigger_time")
    pairs = _runs_by_flow(runs, expected)
    audited = _audit(spark, base_dir).select(
        F.col("job_run_id").alias("__a_run"), F.lower("Silver_target_table").alias("__a_table")
    ).distinct()
    cond = (F.col("job_run_id") == F.col("__a_run")) & (F.col("silver_table") == F.col("__a_table"))
    return pairs.join(audited, cond, "left_anti").select("run_id", "job_run_id", "job_trigger_time", "silver_table")


def _runs_by_flow(runs: DataFrame, expected: DataFrame) -> DataFrame:
    """One row per run and expected flow; the flows are configuration."""
    tables = [r[0] for r in expected.collect()]
    if not tables:
        return runs.withColumn("silver_table", F.lit(None).cast("string")).where(F.lit(False))
    return runs.withColumn("silver_table", F.explode(F.array(*[F.lit(t) for t in tables])))
