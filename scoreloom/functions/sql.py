"""Helpers for safely building SQL expression strings.

Feature tables have about a hundred columns. Building their expressions as SQL strings takes one
JVM call per expression, whereas the Column API takes several per operator.
"""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal. ``$`` is also escaped to prevent Spark's ``${...}`` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def number(value: float | None) -> str:
    """Build a double literal that preserves the full precision of ``value``."""
    if value is None:
        return "double(NULL)"
    if not math.isfinite(value):
        return f"double('{value}')"
    return f"({float(value)!r}D)"


def array(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def vector(expressions: Iterable[str]) -> str:
    """Build a feature vector as an array of doubles, the input format the models expect."""
    return without_wholestage_codegen(f"CAST({array(expressions)} AS array<double>)")


def case(branches: Iterable[tuple[str, str]], otherwise: str) -> str:
    """Build a CASE expression from ``(condition, result)`` pairs, defaulting to ``otherwise``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def without_wholestage_codegen(expression: str) -> str:
    """Wrap ``expression`` to exclude it from whole-stage code generation.

    With whole-stage codegen, an expression over dozens of features becomes a single Java method too
    large to JIT-compile and runs over ten times slower. Spark skips whole-stage codegen for a
    projection that contains a lambda, and splits its generated code into small methods instead.
    """
    return f"if(exists(array(true), always -> always), {expression}, NULL)"


def aliased_columns(
    expressions: Mapping[str, str] | None = None, /, **kwargs: str
) -> list[Column]:
    """Build columns for ``select`` or ``agg`` from a mapping of aliases to SQL expressions."""
    return [
        F.expr(f"{sql} AS {quoted(name)}")
        for name, sql in {**(expressions or {}), **kwargs}.items()
    ]
