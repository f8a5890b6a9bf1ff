"""Source readers: inference, explicit text schemas, binding CSV values by header name."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.plans.bronze import drop_change_columns
from tidemark.sources.tables import table_scan


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_table_scan_and_change_columns(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS src_scan")
    df = spark.createDataFrame([(1, "insert", 1)], "k int, _change_type string, _commit_version bigint")
    df.write.mode("overwrite").saveAsTable("src_scan.t")
    assert drop_change_columns(table_scan(spark, "src_scan.t")).columns == ["k"]
    assert table_scan(spark, "src_scan.t").where(F.col("k") == 1).count() == 1
