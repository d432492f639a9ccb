"""Arithmetic expressions that use only null for missing values and never raise when evaluated."""

from __future__ import annotations

from collections.abc import Sequence

from loanloom.functions.sql import literal

INFINITY = "double('inf')"
KJ_PER_KCAL = 4.184


def finite(value: str) -> str:
    """Cast the value to double, replacing NaN and positive or negative infinity with null."""
    # Spark orders NaN above infinity, so one comparison excludes all three.
    return f"IF(abs(double({value})) < {INFINITY}, double({value}), NULL)"


def null_if_sentinel(value: str, sentinel: object) -> str:
    """Replace the sentinel value with null."""
    return f"IF({value} = {literal(sentinel)}, NULL, {value})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide finite operands, returning null on division by zero or overflow."""
    return finite(f"try_divide({numerator}, {denominator})")


def divide_or_infinity(numerator: str, denominator: str) -> str:
    """Divide, returning infinity with the numerator's sign for x/0 and null for 0/0."""
    signed_infinity = f"nullif(signum({numerator}), 0) * {INFINITY}"
    return f"IF({denominator} = 0, {signed_infinity}, try_divide({numerator}, {denominator}))"


def divide_or_zero(numerator: str, denominator: str) -> str:
    """Divide, returning 0 on division by zero."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def percentage(count: str, total: str) -> str:
    """Return 100 * count / total for integer counts, rounded half up to two decimal places."""
    return f"(((20000 * {count} + {total}) DIV nullif(2 * {total}, 0)) / 100D)"


def positive_part(value: str) -> str:
    """Return the value if it is positive, otherwise 0 (including for null)."""
    return f"greatest({value}, 0D)"


def clip(value: str, low: str, high: str) -> str:
    """Clip the value to [low, high]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return f"IF({value} < {low}, {low}, IF({value} > {high}, {high}, {value}))"


def floored_log(value: str, floor: float = 0.01) -> str:
    """Return the natural logarithm, substituting ``floor`` for zero and negative inputs."""
    if not floor > 0:
        raise ValueError(f"the floor must be positive, got {floor}")
    finite_value = finite(value)
    return f"ln(IF({finite_value} <= 0, {literal(float(floor))}, {finite_value}))"


def weighted_sum(values: Sequence[str], weights: Sequence[float] | None = None) -> str:
    """Sum the values with optional weights, returning null if any value is missing."""
    weights = [1.0] * len(values) if weights is None else weights
    if len(weights) != len(values):
        raise ValueError(f"got {len(values)} columns but {len(weights)} weights")
    terms = (
        f"{literal(float(weight))} * {finite(value)}"
        for value, weight in zip(values, weights)
    )
    return f"({' + '.join(terms) or '0D'})"


def kj_to_kcal(kilojoules: str) -> str:
    """Convert energy from kJ to kcal."""
    return f"({finite(kilojoules)} / {literal(KJ_PER_KCAL)})"
