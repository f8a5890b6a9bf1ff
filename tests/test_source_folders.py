"""Job runs over real landing folders, and loaders that survive crashes and odd batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidemark.plans.bronze import BronzeTable

EXPRS = ["cast(invoice_no as bigint) as invoice_no", "category", "cast(Effective_TimeStamp as timestamp) as Effective_TimeStamp"]
JOB = {"job_trigger_time": dt.datetime(2024, 1, 2), "job_run_id": "1"}


def _record(source, fmt, checkpoint="none", keys=("invoice_no",)):
    return (
        source, fmt, f"/landing/{source}/", checkpoint, f"/raw/{source}/", "raw_folders", f"{source}_raw", "silver_folders", source,
        f"/silver/{source}/", "1", "", list(keys), "DeltaLoad", "none", EXPRS,
    )


def test_load_after_a_crashed_bronze_write(spark, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path / "raw"), "raw_crash.sales")
    batch = spark.createDataFrame([("1",), ("2",)], "invoice_no string")
    bronze.load(batch, "DeltaLoad")
    (tmp_path / "raw" / "snapshot-1" / "_load_version=1" / "_SUCCESS").unlink()
    bronze.load(batch, "DeltaLoad")
    assert bronze.current().count() == 4
    assert spark.table("raw_crash.sales").count() == 4


def test_columns_of_an_empty_batch_stay(spark, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path / "raw"), "raw_columns.sales")
    batch = spark.createDataFrame([("1",)], "invoice_no string")
    bronze.load(batch, "DeltaLoad")
    wider = batch.withColumn("mall", F.lit("x")).limit(0)
    bronze.load(wider.withColumn("unused", F.lit("x")), "none")
    bronze.load(wider, "DeltaLoad")
    bronze.load(batch, "DeltaLoad")
    assert bronze.columns() == ["invoice_no", "mall"]
    assert spark.table("raw_columns.sales").drop("_load_version").columns == ["invoice_no", "mall"]
    assert spark.table("raw_columns.sales").count() == 2


def test_replace_moves_the_table_in_place(spark, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path / "raw"), "raw_moved.sales")
    for rows in ([("1",), ("2",)], [("3",)]):
        bronze.load(spark.createDataFrame(rows, "invoice_no string"), "FullLoad")
    assert [r[0] for r in spark.table("raw_moved.sales").select("invoice_no").collect()] == ["3"]
