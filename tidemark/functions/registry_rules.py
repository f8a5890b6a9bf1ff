"""Registry rules: run flags, load modes, table names and derived layer paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Load modes a registry record may name; anything else is rejected.
LOAD_MODES = ("FullLoad", "DeltaLoad", "none")
FULL_LOAD, DELTA_LOAD, NO_LOAD = LOAD_MODES
# run_flag values (trimmed, lower-cased) that switch a flow off.
RUN_FLAG_OFF = ("false", "n", "no", "0")
# Text stored for an unset registry field.
UNSET = "none"
LAKE_PREFIX = "/lake/"


def run_flag_off(run_flag: Column) -> Column:
    return F.coalesce(F.lower(F.trim(run_flag)).isin(*RUN_FLAG_OFF), F.lit(False))


def silver_table_name(schema: Column, table: Column) -> Column:
    """Lower-case ``schema.table``: catalog names compare case-insensitively."""
    return F.lower(F.concat_ws(".", schema, table))


def raw_table_name(table: Column) -> Column:
    return F.lower(table)


def layer_path(layer: str, schema: Column, table: Column, root: str = LAKE_PREFIX) -> Column:
    """``<root><layer>/<schema>/<table>`` with lower-case names, so flows never collide."""
    return F.concat(F.lit(root + layer + "/"), F.lower(schema), F.lit("/"), F.lower(table))


def layer_path_text(layer: str, schema: str, table: str, root: str = LAKE_PREFIX) -> str:
    return f"{root}{layer}/{schema.lower()}/{table.lower()}"
