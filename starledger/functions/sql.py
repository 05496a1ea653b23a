"""Helpers for writing column expressions as SQL strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def compute_once(**expressions: str) -> str:
    """Project one column per keyword argument behind an optimizer barrier, for ``selectExpr``.

    Spark inlines a regular column's expression into every downstream filter on it. These columns
    are produced by a generator instead, so an expensive expression is evaluated once per row.
    """
    fields = ", ".join(
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    )
    return f"inline(array(struct({fields})))"


def as_column(expression: Column | str) -> Column:
    """Convert a SQL string to a ``Column``, or return an existing ``Column`` unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def double_literal(value: float) -> str:
    """Build a double literal without losing precision."""
    return f"double('{value!r}')"


def floor_div(dividend: str, divisor: int) -> str:
    """Build an exact integer division that rounds towards negative infinity."""
    return f"(({dividend}) - pmod({dividend}, {divisor})) div {divisor}"


def full_match(text: str, pattern: str) -> str:
    """Build a full-string regex match. Unlike ``$``, the anchor rejects a trailing newline."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"
