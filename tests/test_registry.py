"""Registry rules on made-up records: verdicts, reasons, paths and run flags."""

from __future__ import annotations

from tidemark.functions.columns import REGISTRY_SCHEMA
from tidemark.plans.registry import collect_flows, flow_status_reasons, validate

EXPRS = ["cast(invoice_no as bigint) as invoice_no"]


def _rec(source, schema, table, mode="DeltaLoad", flag="none", keys=("invoice_no",), exprs=EXPRS):
    return (
        source, "csv", f"/landing/{source}/", "none", "none", "raw", f"{source}_raw", schema, table, "none",
        "1", "", None if keys is None else list(keys), mode, flag, None if exprs is None else list(exprs),
    )


def _verdicts(spark, rows):
    df = spark.createDataFrame(rows, REGISTRY_SCHEMA)
    return {(r["source_name"], r["silver_table"]): (r["verdict"], list(r["reasons"])) for r in validate(df).collect()}


def test_verdicts_and_reasons(spark):
    rows = [
        _rec("a", "Silver", "Sales"),
        _rec("a", "Silver", "Sales"),  # identical record: counts once
        _rec("b", "silver", "SALES"),  # same target, other case
        _rec("c", "silver", "c_t", flag=" No "),
        _rec("d", "silver", "d_t", flag="0"),
        _rec("e", "silver", "e_t", flag="yes"),
        _rec("f", "silver", "f_t", mode="Deltaload"),
        _rec("g", "silver", "g_t", keys=None, exprs=[]),
        _rec("h", "silver", "h_t", flag="false", mode="x"),
    ]
    v = _verdicts(spark, rows)
    assert v[("a", "silver.sales")] == ("reject", ["duplicate_target"])
    assert v[("b", "silver.sales")] == ("reject", ["duplicate_target"])
    assert v[("c", "silver.c_t")] == ("skip", ["run_flag_off"])
    assert v[("d", "silver.d_t")] == ("skip", ["run_flag_off"])
    assert v[("e", "silver.e_t")] == ("run", [])
    assert v[("f", "silver.f_t")] == ("reject", ["unknown_mode"])
    assert v[("g", "silver.g_t")] == ("reject", ["no_keys", "no_silver_schema"])
    assert v[("h", "silver.h_t")] == ("reject", ["run_flag_off", "unknown_mode"])
    assert len(v) == 9 - 1


def test_pipeline_status_and_collected_order(spark):
    rows = [_rec("z", "silver", "a_t"), _rec("y", "silver", "b_t", flag="n"), _rec("x", "silver", "c_t", mode="Full")]
    df = spark.createDataFrame(rows, REGISTRY_SCHEMA)
    st = {r["source_name"]: (r["status"], r["error"]) for r in flow_status_reasons(df).collect()}
    assert st == {"z": ("succeeded", None), "y": ("skipped", None), "x": ("failed", "rejected: unknown_mode")}
    flows = collect_flows(df)
    assert [f.silver_table for f in flows] == ["silver.a_t", "silver.b_t", "silver.c_t"]
    assert flows[0].primary_keys == ("invoice_no",) and not flows[0].checkpointed and not flows[0].is_history
