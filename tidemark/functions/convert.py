"""Silver conversion: a flow's configured SQL expressions applied to landed text.

A flow's ``silver_schema`` is a list of Spark SQL expressions over the bronze (text)
columns. A conversion that meets text it cannot read must not fail the load: the row is set
aside (quarantined) instead. Spark analyses every expression first, so all casts are known,
however they are written: ``cast(x as t)``, ``x::t``, ``bigint(x)`` or implied by an operator.
Each is then evaluated in its never-failing form, and a row is flagged when a non-NULL input
gave NULL. ``try_cast`` written by the user keeps its meaning: NULL on failure, row kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import LANDED_COLUMNS, LANDED_TEXT_SCHEMA

# Functions that fail on text they cannot read, and their forms that give NULL.
NEVER_FAILING = {"to_date": "try_to_date", "to_timestamp": "try_to_timestamp", "to_number": "try_to_number"}

# Text forms accepted for dates and timestamps (SQL literals, so no backslashes).
_DATE_SQL = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP_SQL = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"


def safe_cast_sql(column: str, type_name: str) -> str:
    """A never-failing SQL cast of a text column.

    Surrounding blanks are ignored; dates must read ``yyyy-MM-dd`` and timestamps
    ``yyyy-MM-dd HH:mm:ss`` with an optional fraction (in the session zone); decimals
    round half up; anything else follows Spark's cast of text.
    """
    t = type_name.lower().replace(" ", "")
    c = f"trim(`{column}`)"
    if t == "timestamp":
        return f"(CASE WHEN {c} RLIKE '{_TIMESTAMP_SQL}' THEN try_cast({c} AS timestamp) END)"
    if t == "date":
        return f"(CASE WHEN {c} RLIKE '{_DATE_SQL}' THEN try_cast({c} AS date) END)"
    return f"try_cast(`{column}` AS {type_name})"


@dataclass(frozen=True)
class Conversion:
    """A compiled silver expression list."""

    exprs: tuple[str, ...]
    names: tuple[str, ...]
    safe_exprs: tuple[str, ...]
    checks: tuple[tuple[str, str], ...]
    inputs: tuple[frozenset, ...]
    # Other conversions: a landed column, the condition under which they fail, and what they convert.
    nested_checks: tuple[tuple[str, str, str], ...] = ()

    def output(self, name: str) -> str | None:
        """The never-failing expression producing output column ``name`` (case-insensitive)."""
        for n, e in zip(self.names, self.safe_exprs):
            if n.lower() == name.lower():
                return e
        return None

    def inputs_of(self, name: str) -> frozenset:
        """Landed columns that output column ``name`` is computed from."""
        return next((used for n, used in zip(self.names, self.inputs) if n.lower() == name.lower()), frozenset())

    def output_from(self, column: str) -> str | None:
        """The never-failing expression computed from landed ``column`` alone, under any alias."""
        for e, used in zip(self.safe_exprs, self.inputs):
            if used == frozenset([column]):
                return e
        return None

    def columns(self) -> list[Column]:
        """All outputs, aliased with their configured names."""
        return [F.expr(e).alias(n) for e, n in zip(self.safe_exprs, self.names)]

    def failed_checks(self) -> list[tuple[str, Column]]:
        """Per landed column that is converted: a flag that its text does not convert."""
        out = []
        for column, type_name in self.checks:
            flag = F.col(column).isNotNull() & F.expr(safe_cast_sql(column, type_name)).isNull()
            out.append((column, flag))
        for column, failed, _ in self.nested_checks:
            out.append((column, F.coalesce(F.expr(failed), F.lit(False))))
        return out

    def row_fails(self) -> Column:
        """True when any conversion of the row meets text it cannot read."""
        flags = [flag for _, flag in self.failed_checks()]
        return reduce(lambda a, b: a | b, flags) if flags else F.lit(False)


@dataclass
class _Analysed:
    """What one analysed expression reads and where it may fail."""

    columns: set[str] = field(default_factory=set)
    checks: list[tuple[str, str]] = field(default_factory=list)
    nested: list[tuple[str, str, str]] = field(default_factory=list)

    def safe(self, node, guard: str | None = None) -> str:
        """The never-failing SQL text of an expression; ``guard`` says when it is evaluated at all."""
        kind, text = node.getClass().getSimpleName(), node.sql()
        if kind == "AttributeReference":
            self.columns.add(node.name())
            return text
        children = list(_items(node.children()))
        safe: list[str] = []
        for k, child in enumerate(children):
            own = " AND ".join(filter(None, (guard, _evaluated(kind, safe, k, len(children)))))
            safe.append(self.safe(child, own or None))
        for child, new in zip(children, safe):
            text = text.replace(child.sql(), new)
        function = text.partition("(")[0]
        if kind == "Cast":
            return self._cast(node, children[0], safe[0], guard)
        if function in NEVER_FAILING:
            text = NEVER_FAILING[function] + text[len(function) :]
            self._check(children[0], f"({safe[0]}) IS NOT NULL AND {text} IS NULL", guard)
        return text

    def _cast(self, node, child, inner: str, guard: str | None) -> str:
        type_name = node.dataType().sql().lower()
        asked = not node.sql().startswith("TRY_CAST")
        if child.getClass().getSimpleName() == "AttributeReference":
            if asked and guard is None and (child.name(), type_name) not in self.checks:
                self.checks.append((child.name(), type_name))
            text = safe_cast_sql(child.name(), type_name)
        else:
            text = f"try_cast({inner} AS {type_name})"
        if asked and (guard or text.startswith("try_cast(" + inner)) and type_name != "string":
            self._check(child, f"({inner}) IS NOT NULL AND {text} IS NULL", guard)
        return text

    def _check(self, child, failed: str, guard: str | None) -> None:
        """Note a condition under which a row fails, and the landed column to blame."""
        read = _Analysed()
        read.safe(child)
        if read.columns:
            self.nested.append((min(read.columns), failed if guard is None else f"{guard} AND {failed}", child.sql()))


def _items(seq) -> Iterator:
    return (seq.apply(i) for i in range(seq.size()))


def _evaluated(kind: str, before: list[str], k: int, n: int) -> str | None:
    """When child ``k`` of a conditional expression is evaluated, given the text of those before it."""
    if kind == "Coalesce" and k:
        return f"coalesce({', '.join(before)}) IS NULL"
    if kind == "If" and k:
        return f"coalesce({before[0]}, false)" if k == 1 else f"NOT coalesce({before[0]}, false)"
    if kind == "CaseWhen" and k:
        # Children are conditions and values in turn, then the value of ELSE, if there is one.
        conditions = before[0 : k + 1 : 2] if k % 2 else before[0:k:2]
        earlier = conditions[:-1] if k % 2 else conditions
        parts = [f"NOT coalesce({c}, false)" for c in earlier]
        return " AND ".join(parts + ([f"coalesce({conditions[-1]}, false)"] if k % 2 else []))
    return None


def compile_conversion(spark: SparkSession, exprs: list[str] | tuple[str, ...]) -> Conversion:
    """Analyse an expression list once (no job runs) and prepare its safe form.

    An expression with a lambda function has no SQL text of its own once analysed; it is used as
    written, and text that it cannot convert fails the load.
    """
    exprs = tuple(exprs)
    empty = spark.range(0).select(*[F.lit(None).cast("string").alias(f.name) for f in LANDED_TEXT_SCHEMA.fields])
    chosen = empty.selectExpr(*exprs)
    names = tuple(chosen.columns)
    safe, inputs = [], []
    checks: dict[tuple[str, str], None] = {}
    nested: dict[tuple[str, str, str], None] = {}
    for name, written, node in zip(names, exprs, _items(chosen._jdf.queryExecution().analyzed().expressions())):
        found = _Analysed()
        root = node.child() if node.getClass().getSimpleName() == "Alias" else node
        text = found.safe(root)
        inputs.append(frozenset(found.columns) & frozenset(LANDED_COLUMNS))
        if "lambdafunction(" in text:
            safe.append(written)
            continue
        safe.append(f"{text} as {name if re.fullmatch(r'[A-Za-z_][A-Za-z_0-9]*', name) else f'`{name}`'}")
        checks.update(dict.fromkeys(found.checks))
        nested.update(dict.fromkeys(found.nested))
    return Conversion(exprs, names, tuple(safe), tuple(checks), tuple(inputs), tuple(nested))
