"""Vector algebra on ``array<double>`` columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from loanloom.functions.draws import gaussian
from loanloom.functions.numeric import finite
from loanloom.functions.sql import let, literal


def is_finite_vector(vector: str) -> str:
    """Check that the vector is non-null, non-empty and entirely finite; never returns null."""
    all_finite = f"forall({vector}, x -> {finite('x')} IS NOT NULL)"
    return f"coalesce(size({vector}) > 0 AND {all_finite}, FALSE)"


def add(vector: str, other: str | float) -> str:
    """Add a vector or scalar element-wise."""
    return _elementwise(vector, "+", other)


def subtract(vector: str, other: str | float) -> str:
    """Subtract a vector or scalar element-wise."""
    return _elementwise(vector, "-", other)


def multiply(vector: str, other: str | float) -> str:
    """Multiply by a vector or scalar element-wise."""
    return _elementwise(vector, "*", other)


def dot(left: str, right: str) -> str:
    """Compute the dot product."""
    return total(multiply(left, right))


def total(vector: str) -> str:
    """Sum the vector's elements."""
    return f"aggregate({vector}, 0D, (so_far, x) -> so_far + x)"


def norm(vector: str) -> str:
    """Compute the Euclidean (L2) norm."""
    return f"sqrt(aggregate({vector}, 0D, (so_far, x) -> so_far + x * x))"


def l2_normalize(vector: str) -> str:
    """Scale the vector to unit norm; its elements become null if its norm is 0."""
    # array_repeat keeps the norm outside the lambda, so it is computed only once.
    norms = f"array_repeat({norm(vector)}, size({vector}))"
    return f"zip_with({vector}, {norms}, (x, y) -> try_divide(x, y))"


def angle(left_unit: str, right_unit: str) -> str:
    """Compute the angle between unit vectors in radians; unlike ``acos``, precise near 0 and pi."""
    vector_diff = subtract("_left", "_right")
    vector_sum = add("_left", "_right")
    radians = f"2 * atan2({norm(vector_diff)}, {norm(vector_sum)})"
    return let("_left", left_unit, let("_right", right_unit, radians))


def get_element(vector: str, index: int) -> str:
    """Get the element at a 0-based index (negative counts from the end); null if out of range."""
    return f"get({vector}, {_resolve_index(vector, index)})"


def replace_element(vector: str, index: int, value: float) -> str:
    """Return the vector with one element replaced; null if the index is out of range."""
    position = _resolve_index(vector, index)
    replaced = (
        f"transform({vector}, (x, i) -> IF(i = {position}, {literal(float(value))}, x))"
    )
    return f"IF({position} BETWEEN 0 AND size({vector}) - 1, {replaced}, NULL)"


def select_elements(vector: str, indices: Sequence[int]) -> str:
    """Select the elements at the given indices, using as few slices as possible."""
    runs = [
        list(run)
        for _, run in groupby(enumerate(indices), lambda pair: pair[1] - pair[0])
    ]
    slices = [f"slice({vector}, {run[0][1] + 1}, {len(run)})" for run in runs]
    return f"concat({', '.join(slices)})" if slices else f"slice({vector}, 1, 0)"


def gaussian_vector(dimension: str, seed: int, key: str) -> str:
    """Generate an i.i.d. standard normal vector, uniform in direction; null for dimension 0."""
    element = gaussian("direction", seed, key, "axis")
    return f"IF({dimension} > 0, transform(sequence(1, {dimension}), axis -> {element}), NULL)"


def _elementwise(vector: str, operator: str, other: str | float) -> str:
    if not isinstance(other, str):
        return f"transform({vector}, x -> x {operator} {literal(float(other))})"
    return f"""IF(
        array_size({vector}) != array_size({other}),
        raise_error('vectors differ in length'),
        zip_with({vector}, {other}, (x, y) -> x {operator} y))"""


def _resolve_index(vector: str, index: int) -> str:
    if not isinstance(index, int):
        raise TypeError(f"an index is a whole number, got {index!r}")
    return str(index) if index >= 0 else f"(size({vector}) - {-index})"
