"""Column names and schemas shared by the invoice flows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine text columns a landed invoice file can carry, in their canonical order.
LANDED_COLUMNS = (
    "invoice_no",
    "customer_id",
    "category",
    "quantity",
    "price",
    "invoice_date",
    "shopping_mall",
    "payment_method",
    "Effective_TimeStamp",
)

# The eight bronze value columns of the invoice change feed.
FEED_VALUE_COLUMNS = (
    "invoice_no",
    "customer_id",
    "category",
    "quantity",
    "price",
    "invoice_date",
    "shopping_mall",
    "Effective_TimeStamp",
)

# Change-feed bookkeeping columns.
CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
CHANGE_COLUMNS = (CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP)

# Business time: the first ordering column of every per-key ranking.
BUSINESS_TIME = "Effective_TimeStamp"

INSERT = "insert"
DELETE = "delete"
UPDATE_PRE = "update_preimage"
UPDATE_POST = "update_postimage"

# The eight common curated columns and their silver types.
SILVER_TYPES = {
    "invoice_no": "bigint",
    "customer_id": "string",
    "category": "string",
    "quantity": "double",
    "price": "decimal(15,2)",
    "invoice_date": "date",
    "shopping_mall": "string",
    "Effective_TimeStamp": "timestamp",
}
SILVER_COLUMNS = tuple(SILVER_TYPES)

LANDED_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LANDED_COLUMNS])

# Registry record: fourteen text fields and two lists.
REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("source_name", T.StringType()),
        T.StructField("source_extension", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("checkpoint_path", T.StringType()),
        T.StructField("raw_destination_path", T.StringType()),
        T.StructField("raw_target_schema", T.StringType()),
        T.StructField("raw_target_table", T.StringType()),
        T.StructField("silver_target_schema", T.StringType()),
        T.StructField("silver_target_table", T.StringType()),
        T.StructField("silver_destination_path", T.StringType()),
        T.StructField("scd_type", T.StringType()),
        T.StructField("scd_order_by", T.StringType()),
        T.StructField("primary_keys", T.ArrayType(T.StringType())),
        T.StructField("initial_load", T.StringType()),
        T.StructField("run_flag", T.StringType()),
        T.StructField("silver_schema", T.ArrayType(T.StringType())),
    ]
)
REGISTRY_FIELDS = tuple(f.name for f in REGISTRY_SCHEMA.fields)

# Job context columns of a load run and of an audit record, in audit order.
JOB_COLUMNS = (
    "job_trigger_time",
    "task_notebook_path",
    "job_run_id",
    "job_name",
    "job_id",
    "job_start_time",
    "workspace_url",
    "task_run_id",
    "workspace_id",
)
AUDIT_FLOW_COLUMNS = (
    "Source_path",
    "Raw_target_table_name",
    "Raw_destination_path",
    "Silver_target_table",
    "Silver_destination_path",
    "Start_timestamp",
    "End_timestamp",
)
AUDIT_COLUMNS = JOB_COLUMNS + AUDIT_FLOW_COLUMNS
AUDIT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in AUDIT_COLUMNS]
    + [T.StructField("status", T.StringType()), T.StructField("error", T.StringType())]
    + [T.StructField("quarantined_rows", T.LongType())]
)


def row_digest(*columns: Column) -> Column:
    """Two 64-bit hashes ``d1`` and ``d2`` that tell rows apart, NULLs included."""
    # Spark's hashes pass over NULLs, so their places are hashed as well.
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    return F.struct(F.xxhash64(nulls, *columns).alias("d1"), F.xxhash64(*reversed(columns), nulls).alias("d2"))
