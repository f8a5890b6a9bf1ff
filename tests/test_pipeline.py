"""The job run: failing flows are isolated, every processed flow is audited, the run raises last."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.functions.columns import REGISTRY_SCHEMA
from tidemark.plans.registry import register_flows, registered_flows

EXPRS = ["cast(invoice_no as bigint) as invoice_no", "category", "cast(Effective_TimeStamp as timestamp) as Effective_TimeStamp"]


def _record(source, table, mode="DeltaLoad", flag="none", schema=EXPRS, keys=("invoice_no",)):
    return (
        source, "csv", f"/landing/{source}/", "none", None, "raw", f"{source}_raw", "silver", table, None,
        "1", "", list(keys), mode, flag, list(schema),
    )


def _registry(spark):
    return spark.createDataFrame(
        [
            _record("good", "Good_Invoices"),
            _record("broken", "broken_invoices"),
            _record("off", "off_invoices", flag=" NO "),
            _record("typo", "typo_invoices", mode="Deltaload"),
        ],
        REGISTRY_SCHEMA,
    )


def _batches(spark):
    def batch_for(flow):
        if flow.source_name == "broken":
            raise OSError("landing folder is missing")
        return spark.createDataFrame(
            [("1", "Toys", "2024-01-01 10:00:00"), ("2", "Books", "2024-01-01 11:00:00")],
            "invoice_no string, category string, Effective_TimeStamp string",
        )

    return batch_for


JOB = {"job_trigger_time": dt.datetime(2024, 1, 2, 3, 4, 5), "job_run_id": "77", "job_id": "7", "job_start_time": None}


def test_registry_refuses_second_record_for_a_silver_table(spark, tmp_path):
    path = str(tmp_path / "registry")
    reg = _registry(spark)
    assert register_flows(spark, reg, path) == 4
    dup = spark.createDataFrame([_record("other", "GOOD_invoices")], REGISTRY_SCHEMA)
    assert register_flows(spark, dup, path) == 0
    rows = {r["silver_table"]: r for r in registered_flows(spark, path).collect()}
    assert rows["silver.good_invoices"]["raw_destination_path"] == "/lake/raw/raw/good_raw"
    assert rows["silver.good_invoices"]["silver_destination_path"] == "/lake/silver/silver/good_invoices"
