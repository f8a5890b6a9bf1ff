"""Analytics over landed files and their text lines.

``source_files`` has one row per delivered file; ``landed_rows`` one row per data line,
every value as text. Lines join their file by ``file_id``; aggregations are pre-combined
per partition, so a hot invoice or a large source costs partial aggregates, not a single
task holding all its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import BUSINESS_TIME, LANDED_COLUMNS, row_digest
from tidemark.functions.text import (
    INFERRED_TYPES,
    narrowest_type,
    seconds_between,
    text_date,
    text_key,
    text_timestamp,
    type_candidates,
)
from tidemark.sources.tables import read_table

PERCENTILES = (50, 90, 99)


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "source_files")


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_rows")


def lines_with_files(spark: SparkSession, base_dir: str, *file_columns: str) -> DataFrame:
    """Landed lines with the named columns of their file (``header`` also as ``__cols``)."""
    files = _files(spark, base_dir)
    cols = [F.col(c) for c in file_columns]
    if "header" in file_columns:
        cols.append(F.split("header", ",").alias("__cols"))
    return _lines(spark, base_dir).join(files.select("file_id", *cols), "file_id")


def file_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines landed per file (repeated lines counted)."""
    return _lines(spark, base_dir).groupBy("file_id").agg(F.count(F.lit(1)).alias("__lines"))


def run_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, its position key: trigger time, then run id."""
    return read_table(spark, base_dir, "load_runs").select(
        "run_id", F.struct("job_trigger_time", "run_id").alias("__run_key")
    )


# --- latency -----------------------------------------------------------------------------


def _latencies(spark: SparkSession, base_dir: str) -> DataFrame:
    lw = lines_with_files(spark, base_dir, "source_name", "arrived_at")
    lat = seconds_between(F.col("arrived_at"), text_timestamp(F.col(BUSINESS_TIME)))
    return lw.select("source_name", lat.alias("latency")).where(F.col("latency").isNotNull())


def exact_percentiles(
    values: DataFrame, group: str, value: str, percents=PERCENTILES, bucket_width: int = 3600
) -> DataFrame:
    """Nearest-rank percentiles per group: the smallest value with p% of values at or below.

    Values are counted per distinct value first. Running counts are then built in two
    levels, so no group becomes a single window partition: within (group, value bucket),
    and over the much smaller per-bucket totals of each group. The pick is an ordinary
    (partially pre-aggregated) aggregation.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("__n"))
    counts = counts.withColumn("__b", F.floor(F.col(value) / F.lit(bucket_width)))
    buckets = counts.groupBy(group, "__b").agg(F.sum("__n").alias("__bn"))
    by_bucket = Window.partitionBy(group).orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.select(
        group,
        "__b",
        (F.sum("__bn").over(by_bucket) - F.col("__bn")).alias("__before"),
        F.sum("__bn").over(Window.partitionBy(group)).alias("__total"),
    )
    in_bucket = Window.partitionBy(group, "__b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("__in", F.sum("__n").over(in_bucket)).join(buckets, [group, "__b"])
    cum = cum.withColumn("__cum", F.col("__before") + F.col("__in"))
    aggs = [F.max("__total").cast("bigint").alias("lines")]
    for p in percents:
        aggs.append(F.min(F.when(F.col("__cum") * 100 >= F.col("__total") * p, F.col(value))).alias(f"p{p}"))
    aggs.append(F.max(value).alias("max_seconds"))
    return cum.groupBy(group).agg(*aggs)


def landing_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: exact percentiles of seconds from business time to landing."""
    return exact_percentiles(_latencies(spark, base_dir), "source_name", "latency")


def approx_latency_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per source: landing-latency percentiles from one pass of mergeable quantile sketches."""
    lat = _latencies(spark, base_dir)
    q = F.percentile_approx("latency", [p / 100 for p in PERCENTILES], accuracy)
    agg = lat.groupBy("source_name").agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
    return agg.select(
        "source_name", "lines", *[F.col("__q")[i].cast("bigint").alias(f"p{p}") for i, p in enumerate(PERCENTILES)]
    )


# --- volumes and deliveries ------------------------------------------------------------------


def delivery_order(files: DataFrame) -> DataFrame:
    """Deliveries of each (source, path) numbered by arrival, then file id."""
    w = Window.partitionBy("source_name", "file_path").orderBy("arrived_at", "file_id")
    return files.withColumn("__delivery", F.row_number().over(w)).withColumn(
        "first_file_id", F.first("file_id").over(w)
    )


def daily_landed_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, lines, bytes and redeliveries per source and UTC arrival day."""
    files = delivery_order(_files(spark, base_dir))
    with_lines = files.join(file_line_counts(spark, base_dir), "file_id", "left")
    return with_lines.groupBy("source_name", F.to_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("__lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("file_bytes").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("__delivery") > 1, F.lit(1))).alias("redelivered"),
    )


def redelivered_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries of a path already delivered for the same source."""
    files = delivery_order(_files(spark, base_dir))
    return files.where(F.col("__delivery") > 1).select(
        "file_id",
        "source_name",
        "file_path",
        "first_file_id",
        (F.col("__delivery") - 1).cast("int").alias("deliveries_before"),
    )


def new_files_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and source: files never delivered before versus files a folder re-read reloads."""
    files = _files(spark, base_dir).join(run_order(spark, base_dir), "run_id")
    w = Window.partitionBy("source_name", "file_path").orderBy("__run_key", "arrived_at", "file_id")
    ranked = files.withColumn("__first", F.row_number().over(w) == 1)
    return ranked.groupBy("run_id", "source_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("__first"), F.lit(1))).alias("new_files"),
        F.count(F.when(~F.col("__first"), F.lit(1))).alias("repeated_files"),
    )


def manifest_row_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files whose announced row count is missing or differs from the lines landed."""
    files = _files(spark, base_dir).join(file_line_counts(spark, base_dir), "file_id", "left")
    landed = F.coalesce(F.col("__lines"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("missing_count"))
        .when(landed < F.col("declared_rows"), F.lit("short"))
        .when(landed > F.col("declared_rows"), F.lit("long"))
    )
    out = files.select("file_id", "source_name", "file_path", "declared_rows", landed.alias("landed_rows"), status.alias("status"))
    return out.where(F.col("status").isNotNull())


def header_only_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that hold a header but no data line."""
    files = _files(spark, base_dir)
    # One row per file on the right side, so that a file with very many lines is no large key.
    with_lines = _lines(spark, base_dir).select("file_id").distinct()
    return files.join(with_lines, "file_id", "left_anti").select(
        "file_id", "run_id", "source_name", "file_path", "header"
    )


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical lines inside one file, compared by digests, which take little memory."""
    shown = ("invoice_no", BUSINESS_TIME)
    rest = row_digest(*[F.col(c) for c in LANDED_COLUMNS if c not in shown])
    lines = _lines(spark, base_dir).select("file_id", "line_no", *shown, rest.alias("__rest"))
    agg = lines.groupBy("file_id", *shown, "__rest.d1", "__rest.d2").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line")
    )
    return agg.where(F.col("copies") >= 2).select("file_id", "invoice_no", BUSINESS_TIME, "copies", "first_line")


def schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files whose header differs from the previous file of the same source.

    Files are chained within a day, and a day's first file to the last one of the source's
    previous day, so that a source with very many files is not one window partition.
    """
    files = _files(spark, base_dir).select(
        "file_id", "source_name", "arrived_at", F.to_date("arrived_at").alias("__day"), F.split("header", ",").alias("__cols")
    )
    in_day = Window.partitionBy("source_name", "__day").orderBy("arrived_at", "file_id")
    days = files.groupBy("source_name", "__day").agg(F.max_by("__cols", F.struct("arrived_at", "file_id")).alias("__last"))
    of_source = Window.partitionBy("source_name").orderBy("__day")
    days = days.select("source_name", "__day", F.lag("__last").over(of_source).alias("__before"))
    prev = files.withColumn("__same_day", F.lag("__cols").over(in_day)).join(days, ["source_name", "__day"])
    prev = prev.withColumn("__prev", F.coalesce("__same_day", "__before")).where(F.col("__prev").isNotNull())
    shared_now = F.filter("__cols", lambda x: F.array_contains(F.col("__prev"), x))
    shared_before = F.filter("__prev", lambda x: F.array_contains(F.col("__cols"), x))
    out = prev.select(
        "file_id",
        "source_name",
        F.sort_array(F.array_distinct(F.array_except("__cols", "__prev"))).alias("added"),
        F.sort_array(F.array_distinct(F.array_except("__prev", "__cols"))).alias("omitted"),
        (shared_now != shared_before).alias("reordered"),
        (F.col("__cols") != F.col("__prev")).alias("__differs"),
    )
    return out.where("__differs").drop("__differs")


# --- keys ------------------------------------------------------------------------------------


def _keyed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    lw = lines_with_files(spark, base_dir, "source_name")
    return lw.select("source_name", text_key("invoice_no").alias("invoice_no")).where(F.col("invoice_no").isNotNull())


def hot_invoices_top(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The invoices with the most landed lines across all sources."""
    keyed = _keyed_lines(spark, base_dir)
    per_source = keyed.groupBy("invoice_no", "source_name").agg(F.count(F.lit(1)).alias("__n"))
    per_key = per_source.groupBy("invoice_no").agg(
        F.sum("__n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("sources")
    )
    total = per_source.agg(F.sum("__n")).scalar()
    leaders = per_key.orderBy(F.col("lines").desc(), F.col("invoice_no").asc()).limit(top)
    w = Window.orderBy(F.col("lines").desc(), F.col("invoice_no").asc())
    return leaders.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "invoice_no",
        "lines",
        "sources",
        (F.col("lines") / total).cast("double").alias("share"),
    )


def approx_distinct_invoices_per_source(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per source: distinct invoices estimated with a HyperLogLog++ sketch."""
    keyed = _keyed_lines(spark, base_dir)
    return keyed.groupBy("source_name").agg(
        F.approx_count_distinct("invoice_no", rsd).cast("double").alias("approx_invoices")
    )


def approx_heavy_invoices(
    spark: SparkSession, base_dir: str, min_share: float = 0.01, max_tracked: int = 16_384
) -> DataFrame:
    """Per source, invoices holding a large share of lines, from a frequent-items sketch.

    The sketch's count error is a small fraction of the source's lines, far below the
    gap between the reported and the ignored shares; keys are returned when their
    estimated share reaches three quarters of ``min_share``.
    """
    keyed = _keyed_lines(spark, base_dir)
    k = int(1 / min_share) * 2
    agg = keyed.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("__n"),
        F.expr(f"approx_top_k(invoice_no, {k}, {max_tracked})").alias("__top"),
    )
    items = agg.select("source_name", "__n", F.explode("__top").alias("__t"))
    est = items.select(
        "source_name",
        F.col("__t.item").cast("bigint").alias("invoice_no"),
        (F.col("__t.count") / F.col("__n")).cast("double").alias("est_share"),
    )
    return est.where(F.col("est_share") >= F.lit(min_share * 0.75))


def key_collisions_after_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw invoice texts that convert to the same key within a source."""
    lw = lines_with_files(spark, base_dir, "source_name")
    keyed = lw.select("source_name", F.col("invoice_no").alias("__raw"), text_key("invoice_no", signed=True).alias("invoice_no"))
    distinct_raw = keyed.where(F.col("invoice_no").isNotNull()).select("source_name", "invoice_no", "__raw").distinct()
    agg = distinct_raw.groupBy("source_name", "invoice_no").agg(
        F.count(F.lit(1)).cast("int").alias("variants"), F.sort_array(F.collect_list("__raw")).alias("raw_values")
    )
    return agg.where(F.col("variants") >= 2)


def late_arriving_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines landing after an earlier-arrived file already held a newer version of the invoice.

    The newest business time per (source, invoice, arrival) is computed first; a running
    maximum over earlier arrivals then runs on that small table, so a hot invoice costs
    one row per arrival, not one per line.
    """
    lw = lines_with_files(spark, base_dir, "source_name", "arrived_at")
    rows = lw.select(
        "file_id",
        "line_no",
        "source_name",
        "arrived_at",
        text_key("invoice_no").alias("invoice_no"),
        text_timestamp(BUSINESS_TIME).alias(BUSINESS_TIME),
    ).where(F.col("invoice_no").isNotNull() & F.col(BUSINESS_TIME).isNotNull())
    per_arrival = rows.groupBy("source_name", "invoice_no", "arrived_at").agg(F.max(BUSINESS_TIME).alias("__newest"))
    earlier = Window.partitionBy("source_name", "invoice_no").orderBy("arrived_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seen = per_arrival.withColumn("newer_seen", F.max("__newest").over(earlier)).select(
        "source_name", "invoice_no", "arrived_at", "newer_seen"
    )
    late = rows.join(seen, ["source_name", "invoice_no", "arrived_at"]).where(F.col("newer_seen") > F.col(BUSINESS_TIME))
    out = late.select(
        "file_id",
        "line_no",
        "source_name",
        "invoice_no",
        BUSINESS_TIME,
        "newer_seen",
        seconds_between(F.col("newer_seen"), F.col(BUSINESS_TIME)).alias("lag_seconds"),
    )
    return out.dropDuplicates(["file_id", "line_no"])


# --- column profiles and types ------------------------------------------------------------


def header_columns(files: DataFrame, *group: str) -> DataFrame:
    """Distinct (group..., column_name) pairs named in file headers."""
    return files.select(*group, F.explode(F.split("header", ",")).alias("column_name")).distinct()


def source_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and header column: values, empties, distinct values and longest value."""
    # Every value becomes a row and may be distinct, so tasks get parts of even, bounded size.
    lw = lines_with_files(spark, base_dir, "source_name", "header").hint("rebalance")
    pairs = ", ".join(f"'{c}', `{c}`" for c in LANDED_COLUMNS)
    long = lw.select(
        "source_name", "__cols", F.expr(f"stack({len(LANDED_COLUMNS)}, {pairs}) as (column_name, value)")
    ).where(F.array_contains(F.col("__cols"), F.col("column_name")))
    prof = long.groupBy("source_name", "column_name").agg(
        F.count("value").alias("values"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("empties"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.char_length("value")).cast("int").alias("max_chars"),
    )
    cols = header_columns(_files(spark, base_dir), "source_name")
    out = cols.join(prof, ["source_name", "column_name"], "left")
    return out.select(
        "source_name",
        "column_name",
        F.coalesce("values", F.lit(0)).cast("bigint").alias("values"),
        F.coalesce("empties", F.lit(0)).cast("bigint").alias("empties"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "max_chars",
    )


def type_flags(lines: DataFrame, group: list[str]) -> DataFrame:
    """Per group and landed column: the narrowest type every non-NULL value fits.

    One aggregation pass, no shuffle of values: each line is classified where it is read,
    and per group only a count and one all-fit flag per candidate type are combined
    (partially, before the shuffle). A value counts only when its file's header lists
    the column. The small result is unpivoted to one row per column.
    """
    flags, aggs = [], []
    for c in LANDED_COLUMNS:
        present = F.array_contains(F.col("__cols"), F.lit(c)) & F.col(c).isNotNull()
        flags.append(present.alias(f"{c}__p"))
        aggs.append(F.count(F.when(F.col(f"{c}__p"), F.lit(1))).alias(f"{c}__n"))
        for t, fits in type_candidates(F.col(c)).items():
            flags.append(F.when(present, fits).alias(f"{c}__{t}"))
            aggs.append(F.coalesce(F.bool_and(f"{c}__{t}"), F.lit(True)).alias(f"{c}__{t}"))
    # Flags are computed in one projection, so shared sub-expressions are evaluated once.
    wide = lines.select(*group, *flags).groupBy(*group).agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            *[F.col(f"{c}__{t}").alias(t) for t in INFERRED_TYPES],
        )
        for c in LANDED_COLUMNS
    ]
    long = wide.select(*group, F.explode(F.array(*structs)).alias("__c"))
    fits = {t: F.col(f"__c.{t}") for t in INFERRED_TYPES}
    return long.select(*group, F.col("__c.column_name").alias("column_name"), narrowest_type(fits, F.col("__c.n")).alias("inferred_type"))


def infer_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and header column: the narrowest type all its landed text fits."""
    lw = lines_with_files(spark, base_dir, "source_name", "header")
    types = type_flags(lw, ["source_name"])
    cols = header_columns(_files(spark, base_dir), "source_name")
    out = cols.join(types, ["source_name", "column_name"], "left")
    return out.select("source_name", "column_name", F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"))


def type_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source column: runs whose batch infers another type than the previous batch."""
    lw = lines_with_files(spark, base_dir, "source_name", "run_id", "header")
    types = type_flags(lw, ["source_name", "run_id"])
    present = header_columns(_files(spark, base_dir), "source_name", "run_id")
    batches = lw.select("source_name", "run_id").distinct()
    per_run = present.join(batches, ["source_name", "run_id"]).join(types, ["source_name", "run_id", "column_name"], "left")
    per_run = per_run.withColumn("inferred_type", F.coalesce("inferred_type", F.lit("string"))).join(
        run_order(spark, base_dir), "run_id"
    )
    w = Window.partitionBy("source_name", "column_name").orderBy("__run_key")
    changed = per_run.withColumn("previous_type", F.lag("inferred_type").over(w)).where(
        F.col("previous_type").isNotNull() & (F.col("previous_type") != F.col("inferred_type"))
    )
    return changed.select("source_name", "column_name", "run_id", "previous_type", F.col("inferred_type").alias("new_type"))


def data_quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and run: lines without a key, with unconvertible text, and clean lines."""
    lw = lines_with_files(spark, base_dir, "source_name", "run_id")

    def bad(c: str, t: str) -> Column:
        return F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()

    flags = {
        "null_key": F.col("invoice_no").isNull(),
        "bad_key": bad("invoice_no", "bigint"),
        "bad_quantity": bad("quantity", "double"),
        "bad_price": bad("price", "decimal(15,2)"),
        "bad_date": F.col("invoice_date").isNotNull() & text_date("invoice_date").isNull(),
        "bad_time": F.col(BUSINESS_TIME).isNotNull() & text_timestamp(BUSINESS_TIME).isNull(),
        "null_time": F.col(BUSINESS_TIME).isNull(),
    }
    any_flag = F.lit(False)
    for f in flags.values():
        any_flag = any_flag | f
    return lw.groupBy("source_name", "run_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(f, F.lit(1))).alias(name) for name, f in flags.items()],
        F.count(F.when(~any_flag, F.lit(1))).alias("clean"),
    )


def sample_landed_rows(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """An independent Bernoulli sample of landed lines, repeatable for a seed.

    Lines are drawn where they are read, so neither joins nor shuffle settings change the draw.
    """
    drawn = _lines(spark, base_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    return drawn.join(_files(spark, base_dir).select("file_id", "source_name"), "file_id").select(
        "source_name", "file_id", "line_no", *LANDED_COLUMNS
    )
