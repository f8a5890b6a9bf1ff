"""Replaying the load history as set-based plans.

Every load of every flow is described by data, not by a driver loop: a flow's batch at a
run is the landed lines of its files at that run. The first non-empty batch creates
bronze (change-feed version 1); each later non-empty batch replaces bronze (FullLoad)
or is appended (DeltaLoad) under the next version; mode ``none`` writes nothing more.
Hence, after all runs, a DeltaLoad flow's bronze is every batch, a FullLoad flow's is
its last batch, and a ``none`` flow's is its first batch, and the change feed follows
from the per-flow version table (a small table: one row per flow and run).

The per-flow configuration (registry records) is collected once, after a size check,
and broadcast; the landed lines are never collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import BUSINESS_TIME, LANDED_COLUMNS, REGISTRY_FIELDS, SILVER_TYPES, row_digest
from tidemark.functions.convert import Conversion, compile_conversion
from tidemark.functions.registry_rules import DELTA_LOAD, FULL_LOAD
from tidemark.operators.history import scd2_history
from tidemark.plans.bronze import ensure_database, publish_table
from tidemark.plans.registry import (
    FlowSpec,
    collect_flows,
    distinct_records,
    flow_status_reasons,
    registry_from_table,
)
from tidemark.session import fresh_dir
from tidemark.sources.lake import LakeFS
from tidemark.sources.tables import read_table

RUN_KEY = "__run_key"
FLOW = "__flow"
# Common silver columns in silver order; those after the keys and business time break ties.
COMMON = tuple(SILVER_TYPES)


@dataclass(frozen=True)
class History:
    """The inputs of a replay: flows (as configuration) and the landing tables."""

    spark: SparkSession
    flows: list[FlowSpec]
    runs: DataFrame
    files: DataFrame
    lines: DataFrame

    def flow_frame(self) -> DataFrame:
        """The flows as a small DataFrame built from literals (bounded by the registry check)."""
        if not self.flows:
            return self.spark.range(0).select(
                F.lit(0).alias(FLOW), *[F.lit(None).cast("string").alias(c) for c in ("source_name", "initial_load", "raw_table", "silver_table")]
            )
        rows = [
            F.struct(
                F.lit(i).alias(FLOW),
                F.lit(f.source_name).alias("source_name"),
                F.lit(f.initial_load).alias("initial_load"),
                F.lit(f.raw_table).alias("raw_table"),
                F.lit(f.silver_table).alias("silver_table"),
            )
            for i, f in enumerate(self.flows)
        ]
        return F.broadcast(self.spark.range(1).select(F.explode(F.array(*rows)).alias("__f")).select("__f.*"))


def load_history(spark: SparkSession, base_dir: str, records: DataFrame) -> History:
    """Collect the given registry records and open the run, file and line tables."""
    runs = read_table(spark, base_dir, "load_runs").select(
        "run_id", F.struct("job_trigger_time", "run_id").alias(RUN_KEY)
    )
    return History(
        spark=spark,
        flows=collect_flows(records),
        runs=runs,
        files=read_table(spark, base_dir, "source_files"),
        lines=read_table(spark, base_dir, "landed_rows"),
    )


def all_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct registry record."""
    return distinct_records(registry_from_table(spark, base_dir))


def accepted_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct records a pipeline run loads: switched on and valid."""
    st = flow_status_reasons(registry_from_table(spark, base_dir))
    return st.where(F.col("status") == "succeeded").select(*REGISTRY_FIELDS)


# --- batches and versions ------------------------------------------------------------------


def flow_files(h: History) -> DataFrame:
    """Files of each flow (source match), with run order."""
    files = h.files.select("file_id", "run_id", "source_name", "arrived_at", "header").join(h.runs, "run_id")
    return files.join(h.flow_frame(), "source_name")


def flow_lines(h: History) -> DataFrame:
    """Landed lines of each flow's files, with run order and the flow's identity.

    Files, runs and flows are joined first, so that the lines are joined only once.
    """
    return h.lines.join(flow_files(h).drop("header"), "file_id")


def written_first(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """The rows read back from a new folder, so that later joins are planned by their true size."""
    path = fresh_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def load_versions(h: History) -> DataFrame:
    """Per flow and non-empty run: batch position, load kind and change-feed version.

    One row per flow and run with lines: ``__seq`` numbers the batches, ``version`` is
    set for batches that write (creation, replace or append) and ``__last_version`` is
    the flow's final version.
    """
    per_file = h.lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("__lines"))
    batches = flow_files(h).join(per_file, "file_id").groupBy(FLOW, "run_id", RUN_KEY, "initial_load").agg(
        F.sum("__lines").alias("__lines")
    )
    by_flow = Window.partitionBy(FLOW).orderBy(RUN_KEY)
    seq = F.row_number().over(by_flow)
    v = batches.withColumn("__seq", seq)
    writes = (F.col("__seq") == 1) | F.col("initial_load").isin(FULL_LOAD, DELTA_LOAD)
    kind = (
        F.when(F.col("__seq") == 1, F.lit("create"))
        .when(F.col("initial_load") == FULL_LOAD, F.lit("replace"))
        .when(F.col("initial_load") == DELTA_LOAD, F.lit("append"))
    )
    v = v.withColumn("__kind", kind).withColumn(
        "version", F.when(writes, F.sum(F.when(writes, 1).otherwise(0)).over(by_flow)).cast("bigint")
    )
    return v.withColumn("__last_version", F.max("version").over(Window.partitionBy(FLOW)))


def versioned_lines(h: History) -> DataFrame:
    """Lines of every writing batch, tagged with their version.

    The files of the batches are written first. Spark then knows how few they are, and sends them to
    the lines instead of shuffling all lines by file.
    """
    versions = load_versions(h).where(F.col("version").isNotNull()).select(
        FLOW, "run_id", "version", "__seq", "__kind", "__last_version"
    )
    return h.lines.join(written_first(h.spark, flow_files(h).drop("header").join(versions, [FLOW, "run_id"]), "batch-files"), "file_id")


def final_bronze_lines(h: History) -> DataFrame:
    """Bronze after all runs: every batch (append), the last (replace) or the first (none)."""
    vl = versioned_lines(h)
    keep = (F.col("initial_load") == DELTA_LOAD) | (F.col("version") == F.col("__last_version"))
    return vl.where(keep)


def change_feed_lines(h: History, columns: Sequence[str] = LANDED_COLUMNS) -> DataFrame:
    """The change feed: one insert per written line; a replace also deletes every old row.

    One pass over the written lines: a line of version ``v`` yields its insert at ``v``
    and, when version ``v + 1`` replaces bronze, its delete at ``v + 1`` (bronze before a
    replace is exactly the previous written batch, since a replace follows a create or a
    replace, never an append).
    """
    vl = versioned_lines(h)
    replaced = load_versions(h).where(F.col("__kind") == "replace").select(
        FLOW, (F.col("version") - 1).alias("version"), F.lit(True).alias("__replaced_next")
    )
    tagged = vl.join(written_first(h.spark, replaced, "replaced-versions"), [FLOW, "version"], "left")
    changes = F.array_compact(
        F.array(
            F.struct(F.lit("insert").alias("t"), F.col("version").alias("v")),
            F.when(F.col("__replaced_next"), F.struct(F.lit("delete").alias("t"), (F.col("version") + 1).alias("v"))),
        )
    )
    out = tagged.select("*", F.explode(changes).alias("__c"))
    cols = [FLOW, "raw_table", "silver_table", "initial_load", RUN_KEY, "run_id", *columns]
    return out.select(*cols, F.col("__c.t").alias("_change_type"), F.col("__c.v").cast("bigint").alias("_commit_version"))


def stored_change_feed(h: History, folders: str = "_commit_version") -> DataFrame:
    """The change feed, written once with a folder per version, and read back.

    A version's folder holds the changes of all flows, side by side, so that the number of files grows
    with the loads and not with loads times flows. A caller that takes one flow at a time asks for a
    folder per flow. One write commits all versions. Large folders are split over several tasks.
    """
    feed = change_feed_lines(h).select(FLOW, "raw_table", "run_id", *LANDED_COLUMNS, "_change_type", "_commit_version")
    path = fresh_dir(h.spark, "change-feed")
    feed.hint("rebalance", folders).sortWithinPartitions(folders, FLOW).write.partitionBy(folders).parquet(path)
    return h.spark.read.schema(feed.schema).parquet(path)


def store_flow_tables(h: History, rows: DataFrame, layer: str) -> DataFrame:
    """Write a layer's tables of all flows in one pass, register each, and read them back.

    ``layer`` is bronze, silver, quarantine or history; ``rows`` carry their flow. Each flow's table gets a folder of its own, and the catalog points
    there once all are complete, so the tables that a plan reads are never overwritten.
    """
    path = fresh_dir(h.spark, layer)
    rows.hint("rebalance", FLOW).write.partitionBy(FLOW).parquet(path)
    schema = T.StructType([f for f in rows.schema.fields if f.name != FLOW])
    written = set(LakeFS(h.spark).list_dirs(path))
    for i, flow in enumerate(h.flows):
        if f"{FLOW}={i}" in written:
            raw = f"{flow.raw_target_schema}.{flow.raw_target_table}".lower()
            names = {"silver": flow.silver_table, "bronze": raw, "quarantine": f"{raw}_rejected", "history": f"{flow.silver_table}_deliveries"}
            name = names[layer]
            ensure_database(h.spark, name.split(".")[0])
            publish_table(h.spark, name, schema, f"{path}/{FLOW}={i}")
    return h.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


# --- bronze queries ----------------------------------------------------------------------------


def loaded_batches(h: History) -> DataFrame:
    """Write the change feed of all loads and read back what each of them inserted."""
    return stored_change_feed(h).where(F.col("_change_type") == "insert")


def last_versions(batches: DataFrame) -> DataFrame:
    """Each flow's last version: one row per flow, sent to the batches, so that no task gets a whole flow."""
    return F.broadcast(batches.groupBy(FLOW).agg(F.max("_commit_version").alias("__last")))


def register_bronze(h: History, rows: DataFrame) -> DataFrame:
    """Store each flow's bronze rows as its table and read them back with the table's name."""
    stored = store_flow_tables(h, rows.select(FLOW, "run_id", *LANDED_COLUMNS), "bronze")
    return stored.join(h.flow_frame().select(FLOW, "raw_table"), FLOW).select("raw_table", "run_id", *LANDED_COLUMNS)


def bronze_initial_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create each flow's bronze table from its first non-empty batch, whatever the load mode."""
    h = load_history(spark, base_dir, all_records(spark, base_dir))
    feed = versioned_lines(h).where(F.col("__seq") == 1)
    stored = fresh_dir(spark, "first-loads")
    rows = feed.select(FLOW, "run_id", *LANDED_COLUMNS, F.lit("insert").alias("_change_type"), F.lit(1).alias("_commit_version"))
    rows.write.partitionBy(FLOW, "_commit_version").parquet(stored)
    return register_bronze(h, spark.read.schema(rows.schema).parquet(stored))


def bronze_full_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """FullLoad flows: bronze after each later non-empty run is exactly that batch.

    Each load's version deletes all old rows and inserts the new ones; the table holds the last.
    """
    recs = all_records(spark, base_dir).where(F.col("initial_load") == FULL_LOAD)
    h = load_history(spark, base_dir, recs)
    batches = loaded_batches(h)
    register_bronze(h, batches.join(last_versions(batches), FLOW).where(F.col("_commit_version") == F.col("__last")))
    return batches.where(F.col("_commit_version") > 1).select("raw_table", "run_id", *LANDED_COLUMNS)


def bronze_append_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """DeltaLoad flows: bronze is the union of all batches, nothing deduplicated."""
    recs = all_records(spark, base_dir).where(F.col("initial_load") == DELTA_LOAD)
    h = load_history(spark, base_dir, recs)
    return register_bronze(h, loaded_batches(h))


def bronze_tables_after_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted flow's bronze table after every run, as landed text."""
    h = load_history(spark, base_dir, accepted_records(spark, base_dir))
    batches = loaded_batches(h)
    appended = F.col(FLOW).isin([i for i, f in enumerate(h.flows) if f.initial_load == DELTA_LOAD])
    held = batches.join(last_versions(batches), FLOW).where(appended | (F.col("_commit_version") == F.col("__last")))
    return register_bronze(h, held).drop("run_id")


def build_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted flow's bronze change feed: versioned inserts and replace deletes."""
    h = load_history(spark, base_dir, accepted_records(spark, base_dir))
    return stored_change_feed(h).select("raw_table", "_commit_version", "_change_type", *LANDED_COLUMNS)


def feed_bronze_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bronze table: feed inserts minus deletes against the table's rows, as multisets.

    Lines are compared by digests of all their columns, which are far shorter.
    """
    h = load_history(spark, base_dir, accepted_records(spark, base_dir))
    h = replace(h, lines=h.lines.select("file_id", row_digest(*map(F.col, LANDED_COLUMNS)).alias("__row")).select("file_id", "__row.*"))
    keys = ["raw_table", "d1", "d2"]
    feed = change_feed_lines(h, keys[1:])
    bronze = final_bronze_lines(h)
    sign = F.when(F.col("_change_type") == "insert", 1).otherwise(-1)
    net = feed.groupBy(*keys).agg(F.sum(sign).alias("__net"))
    held = bronze.groupBy(*keys).agg(F.count(F.lit(1)).alias("__held"))
    both = net.join(held, keys, "full_outer").select(
        "raw_table",
        (F.coalesce(F.col("__net"), F.lit(0)) != F.coalesce(F.col("__held"), F.lit(0))).alias("__off"),
    )
    off = both.groupBy("raw_table").agg(F.max(F.col("__off").cast("int")).alias("__off"))
    counts = feed.groupBy("raw_table").agg(
        F.count(F.when(F.col("_change_type") == "insert", 1)).alias("inserts"),
        F.count(F.when(F.col("_change_type") == "delete", 1)).alias("deletes"),
        F.countDistinct("_commit_version").alias("versions"),
    )
    rows = bronze.groupBy("raw_table").agg(F.count(F.lit(1)).alias("bronze_rows"))
    out = counts.join(rows, "raw_table", "full_outer").join(off, "raw_table", "left")
    return out.select(
        "raw_table",
        F.coalesce("inserts", F.lit(0)).cast("bigint").alias("inserts"),
        F.coalesce("deletes", F.lit(0)).cast("bigint").alias("deletes"),
        F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
        (F.coalesce(F.col("__off"), F.lit(0)) == 0).alias("balanced"),
    )


def bronze_schema_evolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each bronze table's columns in order of first appearance; a full load drops none."""
    h = load_history(spark, base_dir, all_records(spark, base_dir))
    files = flow_files(h)
    first = load_versions(h).where(F.col("__seq") == 1).select(FLOW, F.col(RUN_KEY).alias("__first"))
    counted = files.join(first, FLOW).where(
        (F.col(RUN_KEY) == F.col("__first"))
        | ((F.col(RUN_KEY) > F.col("__first")) & F.col("initial_load").isin(FULL_LOAD, DELTA_LOAD))
    )
    names = counted.select(
        FLOW, "raw_table", "run_id", RUN_KEY, "arrived_at", "file_id", F.posexplode(F.split("header", ",")).alias("__pos", "__name")
    )
    order = F.struct(RUN_KEY, "arrived_at", "file_id", "__pos", "__name", "run_id")
    firsts = names.groupBy(FLOW, "raw_table", F.lower("__name").alias("__lname")).agg(F.min(order).alias("__o"))
    w = Window.partitionBy(FLOW).orderBy("__o")
    return firsts.select(
        "raw_table",
        F.col("__o.__name").alias("column_name"),
        F.row_number().over(w).cast("int").alias("position"),
        F.col("__o.run_id").alias("first_run_id"),
    )


# --- conversion ---------------------------------------------------------------------------------


class FlowConversions:
    """Compiled silver expressions of a set of flows, applied in one pass.

    Flows with the same expression list share one compiled form; each output column is
    one ``CASE`` over those forms, so all flows convert in a single projection.
    """

    def __init__(self, spark: SparkSession, flows: Sequence[FlowSpec]):
        self.flows = list(flows)
        self.schemas: list[tuple[str, ...]] = []
        self.flow_schema: dict[int, int] = {}
        for i, f in enumerate(self.flows):
            if f.silver_schema not in self.schemas:
                self.schemas.append(f.silver_schema)
            self.flow_schema[i] = self.schemas.index(f.silver_schema)
        self.conversions: list[Conversion] = [compile_conversion(spark, s) for s in self.schemas]

    def _flows_of(self, schema_index: int) -> list[int]:
        return [i for i, s in self.flow_schema.items() if s == schema_index]

    @staticmethod
    def _grouped_case(branches: list[tuple[list[int], Column | None, str]]) -> Column:
        """One CASE over flow groups, branches with the same expression text merged.

        Most flows share their expressions; merging keeps the generated code (and its
        compile time) proportional to the distinct expressions, not to the flows.
        """
        by_text: dict[str, tuple[list[int], Column]] = {}
        for flows, value, text in branches:
            if value is None or not flows:
                continue
            if text in by_text:
                by_text[text][0].extend(flows)
            else:
                by_text[text] = (list(flows), value)
        if not by_text:
            return F.lit(None)
        if len(by_text) == 1:
            return next(iter(by_text.values()))[1]
        expr = None
        for flows, value in by_text.values():
            cond = F.col(FLOW).isin(*flows)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return expr

    def _case(self, per_schema: Iterable[Column | None]) -> Column:
        return self._grouped_case(
            [(self._flows_of(s), v, str(v)) for s, v in enumerate(per_schema)]
        )

    def _per_flow_case(self, per_flow: Iterable[Column | None]) -> Column:
        return self._grouped_case([([i], v, str(v)) for i, v in enumerate(per_flow)])

    def common(self, name: str) -> Column:
        """A common silver column, typed; price comes from the flow's price expression."""
        exprs = []
        for conv in self.conversions:
            e = conv.output_from("price") if name == "price" else conv.output(name)
            exprs.append(F.expr(e) if e else None)
        return self._case(exprs).cast(SILVER_TYPES[name])

    def fails(self) -> Column:
        return self._case([conv.row_fails() for conv in self.conversions])

    def key(self) -> Column:
        """The flow's primary-key values as an array of text."""
        per_flow = []
        for i, f in enumerate(self.flows):
            conv = self.conversions[self.flow_schema[i]]
            parts = [F.expr(conv.output(k)).cast("string") if conv.output(k) else F.lit(None).cast("string") for k in f.primary_keys]
            per_flow.append(F.array(*parts) if parts else None)
        return self._per_flow_case(per_flow)

    def key_raw_blank(self) -> Column:
        """True when a key column's landed text is NULL or blank."""
        per_flow = []
        for i, f in enumerate(self.flows):
            conv = self.conversions[self.flow_schema[i]]
            flags = []
            for k in f.primary_keys:
                e = conv.output(k)
                used = next((u for ex, u in zip(conv.safe_exprs, conv.inputs) if ex == e), frozenset())
                if len(used) == 1:
                    col = F.col(next(iter(used)))
                    flags.append(col.isNull() | (F.trim(col) == ""))
                elif e:
                    flags.append(F.expr(e).isNull())
            per_flow.append(reduce(lambda a, b: a | b, flags) if flags else F.lit(True))
        return self._per_flow_case(per_flow)

    def bad_values(self) -> Column:
        """Per row: array of (column, raw text) for plain casts that fail."""
        per_schema = []
        for conv in self.conversions:
            items = [
                F.when(flag, F.struct(F.lit(column).alias("column_name"), F.col(column).alias("raw_value")))
                for column, flag in conv.failed_checks()
            ]
            per_schema.append(F.array_compact(F.array(*items)) if items else None)
        return self._case(per_schema)

    def convert(self, df: DataFrame) -> DataFrame:
        """Add the common silver columns (prefixed ``s_``), the key and the failure flag."""
        return df.select(
            "*",
            *[self.common(c).alias("s_" + c) for c in COMMON],
            self.key().alias("__key"),
            F.coalesce(self.fails(), F.lit(False)).alias("__fails"),
        )


def _silver_out(df: DataFrame, with_table: bool = True) -> DataFrame:
    cols = ([F.col("silver_table")] if with_table else []) + [F.col("s_" + c).alias(c) for c in COMMON]
    return df.select(*cols)


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows that convert and carry every key."""
    return df.where(~F.col("__fails") & ~F.exists("__key", lambda x: x.isNull()))


def conform_landed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flow's landed lines converted by its silver expressions; failing rows go to quarantine."""
    h = load_history(spark, base_dir, all_records(spark, base_dir))
    conv = FlowConversions(spark, h.flows).convert(flow_lines(h))
    store_quarantine(spark, h)
    kept = conv.where(~F.col("__fails"))
    return kept.select("silver_table", "file_id", "line_no", *[F.col("s_" + c).alias(c) for c in COMMON])


def store_quarantine(spark: SparkSession, h: History) -> DataFrame:
    """Write the rejected lines of each flow to a table beside its bronze table, and read them back."""
    issues = quarantine_issues(spark, h).select(FLOW, "silver_table", "file_id", "line_no", "reason", "column_name", "raw_value")
    return store_flow_tables(h, issues.distinct(), "quarantine").drop(FLOW)


def quarantine_issues(spark: SparkSession, h: History) -> DataFrame:
    """Per distinct landed line of each flow: one row per rejection reason and column."""
    fc = FlowConversions(spark, h.flows)
    lines = flow_lines(h).dropDuplicates([FLOW, "file_id", "line_no"])
    issue = "array<struct<reason:string,column_name:string,raw_value:string>>"
    null_key = F.when(
        fc.key_raw_blank(),
        F.array(
            F.struct(
                F.lit("null_key").alias("reason"),
                F.lit(None).cast("string").alias("column_name"),
                F.lit(None).cast("string").alias("raw_value"),
            )
        ),
    ).otherwise(F.array().cast(issue))
    bad = F.transform(
        F.coalesce(fc.bad_values(), F.array().cast("array<struct<column_name:string,raw_value:string>>")),
        lambda x: F.struct(F.lit("bad_value").alias("reason"), x["column_name"].alias("column_name"), x["raw_value"].alias("raw_value")),
    )
    issues = lines.select(FLOW, "silver_table", "run_id", "file_id", "line_no", F.explode(F.concat(null_key, bad)).alias("__i"))
    return issues.select(FLOW, "silver_table", "run_id", "file_id", "line_no", "__i.reason", "__i.column_name", "__i.raw_value")


def quarantine_invalid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines a flow's conversion rejects, with the reason and offending text."""
    h = load_history(spark, base_dir, all_records(spark, base_dir))
    return store_quarantine(spark, h).distinct()


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flow, run, reason and column: quarantined lines and their share of the batch.

    A monitoring view of conversion failures: a source whose share of rejected lines
    jumps at a run has changed its format or its data.
    """
    h = load_history(spark, base_dir, all_records(spark, base_dir))
    issues = quarantine_issues(spark, h).select(FLOW, "silver_table", "run_id", "file_id", "line_no", "reason", "column_name").distinct()
    per = issues.groupBy(FLOW, "silver_table", "run_id", "reason", "column_name").agg(F.count(F.lit(1)).alias("lines"))
    batch = flow_lines(h).dropDuplicates([FLOW, "file_id", "line_no"]).groupBy(FLOW, "run_id").agg(
        F.count(F.lit(1)).alias("batch_lines")
    )
    out = per.join(batch, [FLOW, "run_id"])
    return out.select(
        "silver_table",
        "run_id",
        "reason",
        "column_name",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("batch_lines").cast("bigint").alias("batch_lines"),
        (F.col("lines") / F.col("batch_lines")).alias("share"),
    )


# --- silver replays ---------------------------------------------------------------------------


def tie_columns(flow_keys: Sequence[str]) -> list[Column]:
    rest = [c for c in COMMON if c not in flow_keys and c != BUSINESS_TIME]
    return [F.col("s_" + c).desc_nulls_last() for c in rest]


def newest_per_key(converted: DataFrame, order_tail: Sequence[Column]) -> DataFrame:
    """One row per flow and key: latest business time, then later run, then ``order_tail``."""
    w = Window.partitionBy(FLOW, "__key").orderBy(
        F.col("s_" + BUSINESS_TIME).desc_nulls_last(), F.col(RUN_KEY).desc(), *order_tail
    )
    return converted.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)


def upsert_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return accepted_records(spark, base_dir).where(F.coalesce(F.trim(F.col("scd_type")), F.lit("")) != "2")


def upsert_silver(h: History, bronze: DataFrame | None = None) -> DataFrame:
    """Each flow's upsert silver table: newest valid converted bronze row per key."""
    rows = final_bronze_lines(h) if bronze is None else bronze
    conv = valid_rows(FlowConversions(h.spark, h.flows).convert(rows))
    return newest_per_key(conv, tie_columns(("invoice_no",)))


def silver_rows_of(h: History, bronze: DataFrame | None = None) -> DataFrame:
    """The rows of all upsert silver tables, each with its flow and key values."""
    return upsert_silver(h, bronze).select(FLOW, "silver_table", "__key", *[F.col("s_" + c).alias(c) for c in COMMON])


def replay_all_runs_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted (non-history) flow's final silver rows under upsert semantics."""
    h = load_history(spark, base_dir, upsert_records(spark, base_dir))
    held = final_bronze_lines(h).select(FLOW, "silver_table", RUN_KEY, *LANDED_COLUMNS)
    rows = silver_rows_of(h, store_flow_tables(h, held, "bronze"))
    return store_flow_tables(h, rows.drop("__key"), "silver").drop(FLOW)


def strict_silver(h: History) -> DataFrame:
    """Each flow's final silver rows under the literal tie-keeping rules.

    Appended flows only ever add keys: a key keeps the top-ranked rows of the first
    batch that held it (later inserts for a present key are ignored). Replaced and
    ``none`` flows rebuild silver from the top-ranked inserts of their whole feed, where
    every replace deletes the previous batch, so a key whose old row is newer than its
    new one disappears.
    """
    fc = FlowConversions(h.spark, h.flows)
    feed = valid_rows(fc.convert(change_feed_lines(h)))
    appended = feed.where(F.col("initial_load") == DELTA_LOAD)
    w_app = Window.partitionBy(FLOW, "__key").orderBy(F.col("_commit_version").asc(), F.col("s_" + BUSINESS_TIME).desc_nulls_last())
    app = appended.withColumn("__r", F.rank().over(w_app)).where(F.col("__r") == 1)
    rebuilt = feed.where(F.col("initial_load") != DELTA_LOAD)
    w_reb = Window.partitionBy(FLOW, "__key").orderBy(F.col("s_" + BUSINESS_TIME).desc_nulls_last(), F.col("_commit_version").desc())
    reb = rebuilt.withColumn("__r", F.rank().over(w_reb)).where((F.col("__r") == 1) & (F.col("_change_type") == "insert"))
    return app.drop("__r").unionByName(reb.drop("__r"))


def replay_all_runs_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted (non-history) flow's final silver rows under the tie-keeping rules."""
    h = load_history(spark, base_dir, upsert_records(spark, base_dir))
    return _silver_out(strict_silver(h))


def strict_vs_upsert_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flow and key: how the strict and the upsert silver tables differ."""
    h = load_history(spark, base_dir, upsert_records(spark, base_dir))
    up = upsert_silver(h).select(
        F.col(FLOW).alias("__uf"), F.col("__key").alias("__uk"), "silver_table",
        F.struct(*[F.col("s_" + c).alias(c) for c in COMMON]).alias("__u"),
    )
    st = strict_silver(h).groupBy(FLOW, "__key").agg(
        F.count(F.lit(1)).alias("strict_rows"),
        F.max(F.struct(*[F.col("s_" + c).alias(c) for c in COMMON])).alias("__s"),
        F.first("silver_table").alias("__st"),
    )
    j = st.join(up, (F.col(FLOW) == F.col("__uf")) & (F.col("__key") == F.col("__uk")), "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"__s.{c}").eqNullSafe(F.col(f"__u.{c}")) for c in COMMON])
    status = (
        F.when(F.col("__u").isNull(), F.lit("only_strict"))
        .when(F.col("__s").isNull(), F.lit("only_upsert"))
        .when(F.col("strict_rows") > 1, F.lit("strict_duplicates"))
        .when(~same, F.lit("differs"))
        .otherwise(F.lit("same"))
    )
    def pick(c: str) -> Column:
        return F.coalesce(F.col(f"__u.{c}"), F.col(f"__s.{c}"))

    return j.select(
        F.coalesce("silver_table", "__st").alias("silver_table"),
        pick("invoice_no").alias("invoice_no"),
        pick("customer_id").alias("customer_id"),
        status.alias("status"),
        F.coalesce("strict_rows", F.lit(0)).cast("bigint").alias("strict_rows"),
        F.col(f"__s.{BUSINESS_TIME}").alias("strict_time"),
        F.col(f"__u.{BUSINESS_TIME}").alias("upsert_time"),
        F.col("__s.price").alias("strict_price"),
        F.col("__u.price").alias("upsert_price"),
    )


def silver_counts_after_each_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flow and run from its first batch: rows in bronze and in the upsert silver table.

    Per written version the plan counts lines, distinct valid keys and keys seen for the
    first time; a running window per flow over its runs then carries the state forward.
    """
    h = load_history(spark, base_dir, upsert_records(spark, base_dir))
    fc = FlowConversions(spark, h.flows)
    vl = fc.convert(versioned_lines(h)).withColumn("__ok", ~F.col("__fails") & ~F.exists("__key", lambda x: x.isNull()))
    first_seen = vl.where("__ok").groupBy(FLOW, "__key").agg(F.min("version").alias("version"))
    new_keys = first_seen.groupBy(FLOW, "version").agg(F.count(F.lit(1)).alias("__new"))
    per_version = vl.groupBy(FLOW, "run_id", "version").agg(
        F.count(F.lit(1)).alias("__lines"), F.count_distinct(F.when(F.col("__ok"), F.col("__key"))).alias("__keys")
    ).join(new_keys, [FLOW, "version"], "left")
    first_run = load_versions(h).where(F.col("__seq") == 1).select(FLOW, F.col(RUN_KEY).alias("__first"))
    flows = h.flow_frame().join(first_run, FLOW)
    grid = h.runs.join(flows, F.col(RUN_KEY) >= F.col("__first"))
    g = grid.join(per_version, [FLOW, "run_id"], "left")
    w = Window.partitionBy(FLOW).orderBy(RUN_KEY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    delta = F.col("initial_load") == DELTA_LOAD
    full = F.col("initial_load") == FULL_LOAD
    g = g.select(
        "*",
        F.sum("__lines").over(w).alias("__cum_lines"),
        F.sum("__new").over(w).alias("__cum_new"),
        F.last("__lines", ignorenulls=True).over(w).alias("__last_lines"),
        F.last("__keys", ignorenulls=True).over(w).alias("__last_keys"),
        F.first("__lines", ignorenulls=True).over(w).alias("__first_lines"),
        F.first("__keys", ignorenulls=True).over(w).alias("__first_keys"),
    )
    bronze_rows = F.when(delta, F.col("__cum_lines")).when(full, F.col("__last_lines")).otherwise(F.col("__first_lines"))
    silver_rows = F.when(delta, F.coalesce(F.col("__cum_new"), F.lit(0))).when(full, F.col("__last_keys")).otherwise(
        F.col("__first_keys")
    )
    return g.select(
        "silver_table", "run_id", bronze_rows.cast("bigint").alias("bronze_rows"), silver_rows.cast("bigint").alias("silver_rows")
    )


def scd2_flow_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 flows: every business-time version per key with validity intervals.

    Per key and time one version survives: the later run, then the flow's own ordering
    columns, then the remaining columns, all descending. Flows that share an ordering
    list are ranked together, so every ordering column keeps its type.
    """
    recs = all_records(spark, base_dir).where(F.trim(F.col("scd_type")) == "2")
    h = load_history(spark, base_dir, recs)
    fc = FlowConversions(spark, h.flows)
    rows = valid_rows(fc.convert(final_bronze_lines(h))).where(F.col("s_" + BUSINESS_TIME).isNotNull())
    groups: dict[tuple, list[int]] = {}
    for i, f in enumerate(h.flows):
        own = tuple(c for c in f.order_columns if c != BUSINESS_TIME and c in COMMON)
        groups.setdefault(own, []).append(i)
    parts = []
    for own, members in groups.items():
        rest = [c for c in COMMON if c not in ("invoice_no", BUSINESS_TIME) and c not in own]
        order = [F.col(RUN_KEY).desc()] + [F.col("s_" + c).desc_nulls_last() for c in list(own) + rest]
        mine = rows.where(F.col(FLOW).isin(*members)).withColumn("__time", F.col("s_" + BUSINESS_TIME))
        parts.append(scd2_history(mine, [FLOW, "__key"], "__time", order))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rows = out.select(FLOW, "silver_table", *[F.col("s_" + c).alias(c) for c in COMMON], "valid_from", "valid_to", "is_current")
    return store_flow_tables(h, rows, "silver").drop(FLOW)


def silver_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upsert flow: when silver was last loaded, its newest business time, and the lag.

    A monitoring view: a flow whose newest invoice version is far older than its last
    load receives stale deliveries (or none at all).
    """
    h = load_history(spark, base_dir, upsert_records(spark, base_dir))
    versions = load_versions(h).where(F.col("version").isNotNull())
    last = versions.groupBy(FLOW).agg(F.max(RUN_KEY).alias("__last"))
    newest = upsert_silver(h).groupBy(FLOW, "silver_table").agg(
        F.max("s_" + BUSINESS_TIME).alias("newest_business_time"), F.count(F.lit(1)).alias("silver_rows")
    )
    out = newest.join(last, FLOW)
    load_time = F.col("__last.job_trigger_time").cast("timestamp")
    lag = (F.unix_micros(load_time) - F.unix_micros(F.col("newest_business_time"))) / F.lit(3_600_000_000.0)
    return out.select(
        "silver_table",
        F.col("__last.run_id").alias("last_run_id"),
        load_time.alias("last_load_time"),
        "newest_business_time",
        F.col("silver_rows").cast("bigint").alias("silver_rows"),
        lag.alias("lag_hours"),
    )


def flow_versions_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted flow and run from its first batch: lines landed, version written and load kind.

    ``kind`` is create, append or replace for a run that wrote a feed version, ``kept``
    for a batch a ``none`` flow does not load, and ``empty`` for a run without lines. A
    regression series for the load history: versions rise by one per writing run.
    """
    h = load_history(spark, base_dir, accepted_records(spark, base_dir))
    versions = load_versions(h)
    first_run = versions.where(F.col("__seq") == 1).select(FLOW, F.col(RUN_KEY).alias("__first"))
    grid = h.runs.join(h.flow_frame().join(first_run, FLOW), F.col(RUN_KEY) >= F.col("__first"))
    g = grid.join(versions.select(FLOW, "run_id", "version", "__kind", "__lines"), [FLOW, "run_id"], "left")
    kind = F.when(F.col("__lines").isNull(), F.lit("empty")).when(F.col("version").isNull(), F.lit("kept")).otherwise(F.col("__kind"))
    return g.select(
        "silver_table",
        "raw_table",
        "run_id",
        F.coalesce(F.col("__lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.col("version").cast("bigint").alias("version"),
        kind.alias("kind"),
    )
