"""Golden two-batch loads through real bronze and silver tables, in both load modes and semantics."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tidemark.plans.bronze import BronzeTable
from tidemark.plans.registry import FlowSpec
from tidemark.sources.lake import LakeFS

COLUMNS = "invoice_no,customer_id,category,quantity,price,invoice_date,shopping_mall,Effective_TimeStamp"
# Made-up sales lines: batch A has two versions of key 2.
BATCH_A = [
    "1,C1,Books,1,10.50,2024-01-01,North,2024-01-01 10:00:00",
    "2,C2,Toys,2,20.00,2024-01-01,South,2024-01-01 10:00:00",
    "2,C2,Toys,3,30.00,2024-01-01,South,2024-01-01 11:00:00",
    "3,C3,Shoes,1,99.99,2024-01-01,North,2024-01-01 10:00:00",
    "4,C4,Food,5,5.25,2024-01-01,East,2024-01-01 12:00:00",
]
# Batch B: key 1 unchanged, 2 newer, 3 absent, 4 older, 5 new and tied.
BATCH_B = [
    "1,C1,Books,1,10.50,2024-01-01,North,2024-01-01 10:00:00",
    "2,C2,Toys,4,40.00,2024-01-01,South,2024-01-02 09:00:00",
    "4,C4,Food,4,4.00,2024-01-01,East,2024-01-01 08:00:00",
    "5,C5,Books,1,15.00,2024-01-02,West,2024-01-02 09:00:00",
    "5,C5,Books,1,16.00,2024-01-02,West,2024-01-02 09:00:00",
]


def _silver_schema(spark) -> tuple[str, ...]:
    """The conversions of a registered flow over these columns."""
    rows = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/flow_registry.parquet")
    return tuple(rows.where("source_name = 'pos_larkspur'").first()["silver_schema"])


def _batch(spark, lines):
    names = COLUMNS.split(",")
    return spark.createDataFrame([tuple(line.split(",")) for line in lines], ", ".join(f"{n} string" for n in names))


def _flow(spark, mode: str) -> FlowSpec:
    return FlowSpec(
        "sales", "csv", "/landing/sales/", "none", "/lake/raw/raw/sales_raw", "raw", "sales_raw", "silver",
        "sales", "/lake/silver/silver/sales", "1", "", ("invoice_no",), mode, "none", _silver_schema(spark),
    )


def test_feed_inserts_minus_deletes_equal_bronze(spark, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path / "raw"), "raw_law.sales_raw")
    bronze.load(_batch(spark, BATCH_A), "FullLoad")
    bronze.load(_batch(spark, BATCH_B), "DeltaLoad")
    bronze.load(_batch(spark, BATCH_A[:2]), "FullLoad")
    feed = bronze.changes()
    cols = COLUMNS.split(",")
    net = Counter()
    for r in feed.collect():
        net[tuple(r[c] for c in cols)] += 1 if r["_change_type"] == "insert" else -1
    held = Counter(tuple(r[c] for c in cols) for r in bronze.current().collect())
    assert +net == held and not (-net)


def test_schema_evolution_adds_and_keeps_columns(spark, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path / "raw"), "raw_evo.sales_raw")
    bronze.load(spark.createDataFrame([("1", "a")], "invoice_no string, category string"), "DeltaLoad")
    bronze.load(spark.createDataFrame([("2", "x")], "invoice_no string, payment_method string"), "DeltaLoad")
    cur = bronze.current()
    assert cur.columns == ["invoice_no", "category", "payment_method"]
    rows = sorted(tuple(r) for r in cur.collect())
    assert rows == [("1", "a", None), ("2", None, "x")]
    assert spark.table("raw_evo.sales_raw").drop("_load_version").count() == 2


def test_empty_batch_and_mode_none_write_no_version(spark, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path / "raw"), "raw_none.sales_raw")
    empty = _batch(spark, BATCH_A).where(F.lit(False))
    assert bronze.load(empty, "FullLoad").kind == "skip"
    assert bronze.load(_batch(spark, BATCH_A), "none").kind == "create"
    assert bronze.load(_batch(spark, BATCH_B), "none").kind == "skip"
    assert bronze.versions() == [1]
    with pytest.raises(ValueError):
        bronze.load(_batch(spark, BATCH_B), "Deltaload")


def _jobs(spark, name: str, work) -> int:
    """How many Spark jobs ``work`` takes."""
    spark.sparkContext.setJobGroup(name, name)
    work()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def test_an_append_costs_three_jobs_however_many_came_before(spark, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path / "raw"), "raw_jobs.sales_raw")
    loads = [lambda: bronze.load(_batch(spark, BATCH_B), "DeltaLoad", batch_rows=5)] * 4
    # The columns of the table, its change feed and its new partition.
    assert [_jobs(spark, f"append-{k}", load) for k, load in enumerate(loads)][1:] == [3, 3, 3]
    assert spark.table("raw_jobs.sales_raw").count() == bronze.current().count() == 20


def test_replayed_stream_batch_is_not_loaded_twice_and_crashed_folders_stay(spark, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path / "raw"), "raw_replay.sales_raw")
    first = bronze.load(_batch(spark, BATCH_A), "DeltaLoad", batch_id=0)
    # A crashed write of another load leaves an incomplete version folder behind.
    crashed = tmp_path / "raw" / "changes" / f"_commit_version={first.version + 1}"
    crashed.mkdir(parents=True)
    (crashed / "part-0.parquet").write_bytes(b"not parquet")
    again = bronze.load(_batch(spark, BATCH_A), "DeltaLoad", batch_id=0)
    assert again.kind == "replayed" and again.version == first.version
    nxt = bronze.load(_batch(spark, BATCH_B), "DeltaLoad", batch_id=1)
    assert nxt.version == first.version + 2 and crashed.exists()
    assert bronze.versions() == [first.version, nxt.version]
    assert bronze.current().count() == len(BATCH_A) + len(BATCH_B)


def test_calls_do_not_grow_with_versions(spark, tmp_path, monkeypatch):
    calls = []
    exists = LakeFS.exists
    monkeypatch.setattr(LakeFS, "exists", lambda self, path: calls.append(path) or exists(self, path))
    found = []
    for count in (2, 30):
        table = BronzeTable(spark, str(tmp_path / f"t{count}"), f"many_versions.t{count}")
        for v in range(1, count + 1):
            table.fs.touch(f"{table.path}/changes/_commit_version={v}/_SUCCESS")
        table.fs.touch(f"{table.path}/changes/_kinds/1_create")
        (tmp_path / f"t{count}" / "changes" / f"_commit_version={count + 1}").mkdir()  # a load that has not ended
        calls.clear()
        assert table.versions() == list(range(1, count + 1)) and table.base_version() == 1
        assert table.fs.version_numbers(table.path)[-1] == count + 1
        found.append(len(calls))
    assert found[0] == found[1]
