"""Silver conversion rules on odd landed text (values made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidemark.functions.convert import compile_conversion

EXPRS = [
    "cast(invoice_no as bigint) as invoice_no",
    "cast(price as decimal(15,2)) as price",
    "try_cast(quantity as double) as quantity",
    "cast(invoice_date as date) as invoice_date",
    "cast(Effective_TimeStamp as timestamp) as Effective_TimeStamp",
    "category",
]
SCHEMA = "invoice_no string, price string, quantity string, invoice_date string, Effective_TimeStamp string, category string"


def test_conversion_and_failures(spark):
    conv = compile_conversion(spark, EXPRS)
    rows = [
        (" 007 ", "1.005", "2.0", "2024-01-05", "2024-01-05 10:00:00.5", " Toys  "),
        ("A17", "10.00", "x", "2024-01-05", "2024-01-05 10:00:00", "Books"),
        ("8", "N/A", "1", "05/01/2024", "2024/01/05 10:00", "Books"),
        (None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    out = df.select(*conv.columns(), conv.row_fails().alias("fails")).collect()
    first = out[0]
    assert first["invoice_no"] == 7 and first["price"] == Decimal("1.01") and first["quantity"] == 2.0
    assert first["invoice_date"] == dt.date(2024, 1, 5)
    assert first["Effective_TimeStamp"] == dt.datetime(2024, 1, 5, 10, 0, 0, 500000)
    assert first["category"] == " Toys  " and not first["fails"]
    assert out[1]["fails"] and out[1]["quantity"] is None
    assert out[2]["fails"]
    assert not out[3]["fails"]
    assert conv.output_from("price").endswith("as price")
    assert ("quantity", "double") not in conv.checks


def test_casts_are_found_however_they_are_written(spark):
    """Each expression quarantines the text that it cannot read, and only where it is evaluated."""
    cases = {
        "invoice_no::bigint as v": ("A17", "12", 12),
        "bigint(invoice_no) as v": ("A17", "12", 12),
        "invoice_no * 2 as v": ("A17", "12", 24),
        "date_add(invoice_no, 1) as v": ("soon", "2024-01-05", dt.date(2024, 1, 6)),
        "to_date(invoice_no, 'dd/MM/yyyy') as v": ("2024-01-05", "05/01/2024", dt.date(2024, 1, 5)),
        "cast(replace(invoice_no, 'no ', '') as int) as v": ("no x", "no 7", 7),
        "cast(cast(invoice_no as double) as int) as v": ("x", "7.9", 7),
        "case when invoice_no = 'none' then 0 else int(invoice_no) end as v": ("x", "none", 0),
        "if(invoice_no like 'n%', -1, int(invoice_no)) as v": ("x", "no", -1),
        "coalesce(try_cast(invoice_no as int), length(invoice_no)::int, int(invoice_no)) as v": (None, "four", 4),
        "try_cast(invoice_no as int) as v": (None, "x", None),
        "concat(invoice_no, ' it\\'s as cast(') as v": (None, "x", "x it's as cast("),
        "element_at(transform(split(invoice_no, ' '), w -> upper(w)), 1) as v": (None, "a b", "A"),
    }
    for expression, (bad, good, value) in cases.items():
        conv = compile_conversion(spark, [expression])
        rows = spark.createDataFrame([(t,) for t in (good, None, bad)], "invoice_no string")
        found = rows.select(*conv.columns(), conv.row_fails().alias("fails")).collect()
        assert found[0].v == value, expression
        assert [r.fails for r in found] == [False, False, bad is not None], expression
        assert conv.inputs == (frozenset(["invoice_no"]),)
