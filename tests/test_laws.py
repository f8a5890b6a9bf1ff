"""Laws and error bounds for jobs whose answer is not a single SQL statement."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import duckdb
from pyspark.sql import functions as F

from tidemark.plans import landing_jobs, replay


def _keyed_lines(base):
    con = duckdb.connect()
    return con.sql(
        f"""SELECT f.source_name, try_cast(trim(r.invoice_no) AS BIGINT) AS k
            FROM '{base}/landed_rows.parquet' r JOIN '{base}/source_files.parquet' f USING (file_id)
            WHERE regexp_matches(trim(r.invoice_no), '^[0-9]+$')"""
    ).fetchall()


def test_approx_distinct_within_five_percent(spark, sf_odd):
    exact = defaultdict(set)
    for s, k in _keyed_lines(sf_odd):
        if k is not None:
            exact[s].add(k)
    got = {r["source_name"]: r["approx_invoices"] for r in landing_jobs.approx_distinct_invoices_per_source(spark, sf_odd).collect()}
    assert set(got) == set(exact)
    for s, keys in exact.items():
        assert abs(got[s] - len(keys)) <= 0.05 * len(keys)


def test_heavy_invoices_bounds(spark, sf_odd):
    counts = defaultdict(Counter)
    for s, k in _keyed_lines(sf_odd):
        if k is not None:
            counts[s][k] += 1
    got = {(r["source_name"], r["invoice_no"]): r["est_share"] for r in landing_jobs.approx_heavy_invoices(spark, sf_odd).collect()}
    for s, c in counts.items():
        n = sum(c.values())
        for k, v in c.items():
            share = v / n
            if share >= 0.01:
                assert (s, k) in got
            if share < 0.005:
                assert (s, k) not in got
            if (s, k) in got:
                assert abs(got[(s, k)] - share) <= 0.005


def test_latency_quantiles_rank_error(spark, sf_small):
    exact = {r["source_name"]: r for r in landing_jobs.landing_latency(spark, sf_small).collect()}
    values = defaultdict(list)
    for r in landing_jobs._latencies(spark, sf_small).collect():
        values[r["source_name"]].append(r["latency"])
    for r in landing_jobs.approx_latency_quantiles(spark, sf_small).collect():
        vs = sorted(values[r["source_name"]])
        assert r["lines"] == exact[r["source_name"]]["lines"] == len(vs)
        for p in (50, 90, 99):
            share = sum(1 for v in vs if v <= r[f"p{p}"]) / len(vs)
            assert p / 100 - 0.01 <= share <= p / 100 + 0.01 or r[f"p{p}"] == exact[r["source_name"]][f"p{p}"]


def test_sample_size_and_membership(spark, sf_small):
    sample = landing_jobs.sample_landed_rows(spark, sf_small)
    again = landing_jobs.sample_landed_rows(spark, sf_small)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    lines = landing_jobs.lines_with_files(spark, sf_small, "source_name")
    per_source = Counter(r["source_name"] for r in lines.select("source_name").collect())
    got = Counter(r["source_name"] for r in sample.select("source_name").collect())
    for s, n in per_source.items():
        assert abs(got[s] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2
    cols = sample.columns
    population = Counter(map(tuple, lines.select(*cols).collect()))
    assert not (Counter(map(tuple, sample.collect())) - population)


def test_quarantine_is_what_conform_leaves_out(spark, sf_odd):
    kept = {(r[0], r[1], r[2]) for r in replay.conform_landed_rows(spark, sf_odd).select("silver_table", "file_id", "line_no").collect()}
    bad = replay.quarantine_invalid_rows(spark, sf_odd).collect()
    bad_value = {(r[0], r[1], r[2]) for r in bad if r["reason"] == "bad_value"}
    assert not (kept & bad_value)
    h = replay.load_history(spark, sf_odd, replay.all_records(spark, sf_odd))
    all_lines = {(r[0], r[1], r[2]) for r in replay.flow_lines(h).select("silver_table", "file_id", "line_no").collect()}
    assert all_lines == kept | bad_value


def test_feed_balances_bronze_and_delta_counts_grow(spark, sf_odd):
    assert all(r["balanced"] for r in replay.feed_bronze_reconcile(spark, sf_odd).collect())
    counts = replay.silver_counts_after_each_run(spark, sf_odd).join(
        spark.read.parquet(f"{sf_odd}/load_runs.parquet").select("run_id", "job_trigger_time"), "run_id"
    )
    modes = {
        r["silver_table"]: r["initial_load"]
        for r in replay.accepted_records(spark, sf_odd).select(
            F.lower(F.concat_ws(".", "silver_target_schema", "silver_target_table")).alias("silver_table"), "initial_load"
        ).collect()
    }
    series = defaultdict(list)
    for r in counts.orderBy("job_trigger_time", "run_id").collect():
        series[r["silver_table"]].append((r["bronze_rows"], r["silver_rows"]))
    for table, points in series.items():
        assert all(s <= b for b, s in points)
        if modes.get(table) == "DeltaLoad":
            assert all(a[0] <= b[0] and a[1] <= b[1] for a, b in zip(points, points[1:]))


def test_replay_upsert_one_row_per_key(spark, sf_small):
    rows = replay.replay_all_runs_upsert(spark, sf_small).select("silver_table", "invoice_no", "customer_id").collect()
    keys = Counter((r[0], r[1], r[2] if r[0].endswith("partner_returns_invoices") else None) for r in rows)
    assert max(keys.values()) == 1


def test_history_intervals_chain(spark, sf_small):
    rows = replay.scd2_flow_history(spark, sf_small).collect()
    by_key = defaultdict(list)
    for r in rows:
        by_key[(r["silver_table"], r["invoice_no"])].append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r["valid_from"])
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"] and not a["is_current"]
        assert versions[-1]["is_current"] and versions[-1]["valid_to"] is None


INT = re.compile(r"^[+-]?[0-9]+$")
DBL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$")


def _fits(v: str) -> set:
    out = set()
    if INT.match(v):
        n = int(v)
        if -(2**31) <= n < 2**31:
            out |= {"int"}
        if -(2**63) <= n < 2**63:
            out |= {"bigint", "double"}
    if DBL.match(v):
        out.add("double")
    if DATE.match(v):
        out |= {"date", "timestamp"}
    if TS.match(v):
        out.add("timestamp")
    if v.lower() in ("true", "false"):
        out.add("boolean")
    return out


def test_infer_types_against_brute_force(spark, sf_small):
    con = duckdb.connect()
    files = {r[0]: (r[1], r[2].split(",")) for r in con.sql(f"SELECT file_id, source_name, header FROM '{sf_small}/source_files.parquet'").fetchall()}
    cols = ["invoice_no", "customer_id", "category", "quantity", "price", "invoice_date", "shopping_mall", "payment_method", "Effective_TimeStamp"]
    fit = defaultdict(lambda: None)
    present = set()
    for fid, (src, header) in files.items():
        present |= {(src, c) for c in header}
    for row in con.sql(f"SELECT file_id, {', '.join(cols)} FROM '{sf_small}/landed_rows.parquet'").fetchall():
        src, header = files[row[0]]
        for c, v in zip(cols, row[1:]):
            if c in header and v is not None:
                cur = fit[(src, c)]
                fit[(src, c)] = _fits(v) if cur is None else cur & _fits(v)
    order = ["int", "bigint", "double", "date", "timestamp", "boolean"]
    want = {k: next((t for t in order if fit[k] and t in fit[k]), "string") for k in present}
    got = {(r[0], r[1]): r[2] for r in landing_jobs.infer_column_types(spark, sf_small).collect()}
    assert got == want


def test_quarantine_summary_adds_up(spark, sf_small):
    detail = Counter(
        (r["silver_table"], r["reason"], r["column_name"]) for r in replay.quarantine_invalid_rows(spark, sf_small).collect()
    )
    summary = Counter()
    for r in replay.quarantine_summary(spark, sf_small).collect():
        summary[(r["silver_table"], r["reason"], r["column_name"])] += r["lines"]
        assert 0 < r["share"] <= 1 and r["lines"] <= r["batch_lines"]
    assert summary == detail


def test_silver_freshness_matches_replay(spark, sf_small):
    fresh = {r["silver_table"]: r for r in replay.silver_freshness(spark, sf_small).collect()}
    silver = replay.replay_all_runs_upsert(spark, sf_small).groupBy("silver_table").agg(
        F.count(F.lit(1)).alias("n"), F.max("Effective_TimeStamp").alias("t")
    )
    for r in silver.collect():
        f = fresh[r["silver_table"]]
        assert f["silver_rows"] == r["n"] and f["newest_business_time"] == r["t"]
        assert f["lag_hours"] == (f["last_load_time"] - f["newest_business_time"]).total_seconds() / 3600


def test_versions_per_run_rise_by_one_and_match_the_feed(spark, sf_small):
    rows = replay.flow_versions_per_run(spark, sf_small).join(
        spark.read.parquet(f"{sf_small}/load_runs.parquet").select("run_id", "job_trigger_time"), "run_id"
    )
    series = defaultdict(list)
    for r in rows.orderBy("job_trigger_time", "run_id").collect():
        series[r["raw_table"]].append(r)
    feed_versions = {r["raw_table"]: r["versions"] for r in replay.feed_bronze_reconcile(spark, sf_small).collect()}
    for table, points in series.items():
        written = [p["version"] for p in points if p["version"] is not None]
        assert written == list(range(1, len(written) + 1))
        assert points[0]["kind"] == "create" and points[0]["lines"] > 0
        assert all((p["kind"] == "empty") == (p["lines"] == 0) for p in points)
        assert len(written) == feed_versions[table]
