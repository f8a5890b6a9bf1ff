"""The flow registry: validation, run flags and the configuration the driver may hold.

The registry is configuration: one record per landing -> bronze -> silver flow. Its
checks run as DataFrame plans; only accepted records are collected to build plans, and
only after a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import REGISTRY_FIELDS, REGISTRY_SCHEMA
from tidemark.functions.registry_rules import (
    DELTA_LOAD,
    FULL_LOAD,
    LOAD_MODES,
    UNSET,
    layer_path,
    raw_table_name,
    run_flag_off,
    silver_table_name,
)
from tidemark.sources.tables import read_table

REASONS = ("duplicate_target", "no_keys", "no_silver_schema", "run_flag_off", "unknown_mode")


def registry_from_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registry table, projected onto the explicit record schema."""
    reg = read_table(spark, base_dir, "flow_registry")
    return reg.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REGISTRY_SCHEMA.fields])


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """A registry stored as JSON lines, read with its explicit schema (no inference pass)."""
    return spark.read.schema(REGISTRY_SCHEMA).json(path)


def distinct_records(registry: DataFrame) -> DataFrame:
    """Identical records count once."""
    return registry.select(*REGISTRY_FIELDS).distinct()


def with_names(records: DataFrame) -> DataFrame:
    """Add lower-case ``silver_table`` (schema.table) and ``raw_table`` names."""
    return records.withColumn(
        "silver_table", silver_table_name(F.col("silver_target_schema"), F.col("silver_target_table"))
    ).withColumn("raw_table", raw_table_name(F.col("raw_target_table")))


def validate(registry: DataFrame) -> DataFrame:
    """Per distinct record: verdict ``run``, ``skip`` or ``reject`` with sorted reasons."""
    recs = with_names(distinct_records(registry))
    same_target = Window.partitionBy("silver_table")
    recs = recs.withColumn("__targets", F.count(F.lit(1)).over(same_target))
    reasons = F.array(
        F.when(F.col("__targets") > 1, F.lit("duplicate_target")),
        F.when(F.coalesce(F.size(F.array_compact(F.col("primary_keys"))), F.lit(0)) <= 0, F.lit("no_keys")),
        F.when(F.coalesce(F.size(F.col("silver_schema")), F.lit(0)) <= 0, F.lit("no_silver_schema")),
        F.when(run_flag_off(F.col("run_flag")), F.lit("run_flag_off")),
        F.when(~F.coalesce(F.col("initial_load").isin(*LOAD_MODES), F.lit(False)), F.lit("unknown_mode")),
    )
    recs = recs.withColumn("reasons", F.sort_array(F.array_compact(reasons)))
    rejecting = F.size(F.array_remove(F.col("reasons"), "run_flag_off")) > 0
    verdict = (
        F.when(rejecting, F.lit("reject"))
        .when(F.array_contains(F.col("reasons"), "run_flag_off"), F.lit("skip"))
        .otherwise(F.lit("run"))
    )
    return recs.withColumn("verdict", verdict).drop("__targets")


def registry_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per distinct registry record, with collision-free layer paths."""
    v = validate(registry_from_table(spark, base_dir))
    return v.select(
        "source_name",
        "silver_table",
        "verdict",
        "reasons",
        layer_path("raw", F.col("raw_target_schema"), F.col("raw_target_table")).alias("raw_path"),
        layer_path("silver", F.col("silver_target_schema"), F.col("silver_target_table")).alias("silver_path"),
    )


def run_flag_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct registry records whose run flag lets them run."""
    recs = with_names(distinct_records(registry_from_table(spark, base_dir)))
    return recs.where(~run_flag_off(F.col("run_flag"))).select("source_name", "silver_table", "run_flag")


def flow_status_reasons(registry: DataFrame) -> DataFrame:
    """Pipeline status per distinct record: ``skipped``, ``failed`` (with error) or runnable.

    A switched-off flow is skipped. Any other fails on an unknown load mode, without primary
    keys or silver expressions, or if another record names its silver table.
    """
    v = validate(registry)
    failing = F.array_intersect(F.col("reasons"), F.array(*[F.lit(r) for r in ("duplicate_target", "no_keys", "no_silver_schema", "unknown_mode")]))
    status = (
        F.when(F.array_contains(F.col("reasons"), "run_flag_off"), F.lit("skipped"))
        .when(F.size(failing) > 0, F.lit("failed"))
        .otherwise(F.lit("succeeded"))
    )
    error = F.when(status == "failed", F.concat(F.lit("rejected: "), F.array_join(failing, ", ")))
    return v.withColumn("status", status).withColumn("error", error)


@dataclass(frozen=True)
class FlowSpec:
    """One accepted registry record, as configuration held by the Spark driver."""

    source_name: str
    source_extension: str
    source_path: str
    checkpoint_path: str
    raw_destination_path: str
    raw_target_schema: str
    raw_target_table: str
    silver_target_schema: str
    silver_target_table: str
    silver_destination_path: str
    scd_type: str
    scd_order_by: str
    primary_keys: tuple
    initial_load: str
    run_flag: str
    silver_schema: tuple

    @property
    def silver_table(self) -> str:
        return f"{self.silver_target_schema}.{self.silver_target_table}".lower()

    @property
    def raw_table(self) -> str:
        return self.raw_target_table.lower()

    @property
    def is_history(self) -> bool:
        return (self.scd_type or "").strip() == "2"

    @property
    def order_columns(self) -> tuple:
        text = self.scd_order_by or ""
        if text.strip().lower() == UNSET:
            return ()
        return tuple(c.strip() for c in text.split(",") if c.strip())

    @property
    def checkpointed(self) -> bool:
        return (self.checkpoint_path or UNSET).strip().lower() != UNSET


def collect_flows(records: DataFrame) -> list[FlowSpec]:
    """Collect registry records (configuration, one per flow) in silver-table order."""
    rows = with_names(records).collect()
    rows.sort(key=lambda r: tuple("" if r[c] is None else r[c] for c in ("silver_table", "source_name", "raw_table")))
    return [
        FlowSpec(
            **{
                f: (tuple(r[f] or ()) if f in ("primary_keys", "silver_schema") else r[f])
                for f in REGISTRY_FIELDS
            }
        )
        for r in rows
    ]


def _text_or_unset(name: str):
    return F.coalesce(F.col(name), F.lit(UNSET)).alias(name)


def prepare_submissions(submissions: DataFrame, lake_prefix: str = "/lake/") -> DataFrame:
    """Submitted records with unset text as ``none`` and both layer paths derived."""
    out = []
    for f in REGISTRY_SCHEMA.fields:
        if f.name == "raw_destination_path":
            out.append(layer_path("raw", F.col("raw_target_schema"), F.col("raw_target_table"), lake_prefix).alias(f.name))
        elif f.name == "silver_destination_path":
            out.append(layer_path("silver", F.col("silver_target_schema"), F.col("silver_target_table"), lake_prefix).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(_text_or_unset(f.name))
        else:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return submissions.select(*out)


def register_flows(spark: SparkSession, submissions: DataFrame, registry_path: str, lake_prefix: str = "/lake/") -> int:
    """Append submitted records to the registry, refusing a silver table already registered.

    Within one submission the first record per silver table (in submission order) wins.
    The registry is JSON lines with an explicit schema, only ever appended to.
    """
    subs = prepare_submissions(submissions, lake_prefix).withColumn("__order", F.monotonically_increasing_id())
    subs = subs.withColumn("__target", silver_table_name(F.col("silver_target_schema"), F.col("silver_target_table")))
    first = Window.partitionBy("__target").orderBy("__order")
    subs = subs.withColumn("__rn", F.row_number().over(first)).where(F.col("__rn") == 1)
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(registry_path)
    exists = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(fs_path)
    if exists:
        stored = read_registry(spark, registry_path).select(
            silver_table_name(F.col("silver_target_schema"), F.col("silver_target_table")).alias("__stored")
        )
        subs = subs.join(stored, F.col("__target") == F.col("__stored"), "left_anti")
    new = subs.select(*REGISTRY_FIELDS).cache()
    n = new.count()
    if n:
        new.coalesce(1).write.mode("append").json(registry_path)
    new.unpersist()
    return n


def registered_flows(spark: SparkSession, registry_path: str) -> DataFrame:
    """Stored registry records with their lower-case silver table name."""
    reg = read_registry(spark, registry_path)
    return reg.select(
        "source_name",
        silver_table_name(F.col("silver_target_schema"), F.col("silver_target_table")).alias("silver_table"),
        "initial_load",
        "primary_keys",
        "raw_destination_path",
        "silver_destination_path",
    )
