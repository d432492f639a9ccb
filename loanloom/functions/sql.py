"""Helpers for safely quoting identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

import math
import numbers
from collections.abc import Iterable, Mapping

# Escape "$" so that data values never trigger ${variable} substitution.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a null, boolean, integer, double or string as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, numbers.Integral):
        return f"({value})" if value < 0 else str(value)
    if isinstance(value, numbers.Real):
        number = float(value)
        return f"({number!r}D)" if math.isfinite(number) else f"double('{number}')"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    raise TypeError(f"{type(value).__name__} values have no SQL constant")


def array(expressions: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(expressions)})"


def literal_array(values: Iterable[object], element_type: str = "string") -> str:
    """Build an array literal with the given element type."""
    return f"CAST({array(map(literal, values))} AS array<{element_type}>)"


def number_array(values: Iterable[float], element_type: str = "double") -> str:
    """Build a large numeric array that parses as one token and is constant-folded at plan time."""
    text = ",".join(map(str, values))
    return (
        f"CAST(split('{text}', ',') AS array<{element_type}>)"
        if text
        else literal_array((), element_type)
    )


def is_in(value: str, allowed: Iterable[object]) -> str:
    """Check whether ``value`` is one of the allowed literals; false for an empty list."""
    choices = ", ".join(map(literal, allowed))
    return f"({value} IN ({choices}))" if choices else "FALSE"


def decode(code: str, labels: Mapping[object, object], default: object = None) -> str:
    """Map a code to its label, using ``default`` for null or unmapped codes."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(label)}" for key, label in labels.items()
    )
    return f"CASE {code} {cases} ELSE {literal(default)} END"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` once per row.

    Spark would otherwise inline a column used inside a lambda and recompute it for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``{column name: expression}`` to a list of aliased select expressions."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]
