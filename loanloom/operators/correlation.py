"""Pearson correlation for all column pairs, using pairwise-complete observations.

MLlib's correlation does not support pairwise deletion of missing values, and one SQL aggregate
per pair would mean 50,000 aggregates for 300 columns. Instead, each task computes pairwise moments
for its partition with a few matrix products, and Spark merges the moments of each pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.functions.numeric import clip, finite
from loanloom.functions.sql import literal_array, literal
from loanloom.operators.aggregates import aggregate
from loanloom.operators.columns import FEATURES, with_columns
from loanloom.operators.matrices import iter_matrix_chunks
from loanloom.sizing import create_local_df

# A ratio of centered to raw sum of squares below this indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4
_MOMENTS_SCHEMA = "a int, b int, n double, mean_a double, mean_b double, aa double, bb double, ab double"


def compute_correlations(
    df: DataFrame,
    names: Sequence[str],
    absolute: bool = False,
    critical: float | None = None,
) -> DataFrame:
    """Compute pairwise correlations of ``features`` as (column_a, column_b, pair_count, r).

    Returns one row per ordered pair. r is null if the pair has fewer than two complete
    observations or either column is constant over them. ``absolute`` returns abs(r), and
    ``critical`` adds an ``is_critical`` flag for r at or above that threshold.
    """
    # An all-null row leaves the moments unchanged and ensures a result per pair for empty input.
    null_row_df = create_local_df(
        df.sparkSession, [([None] * len(names),)], f"{FEATURES} array<double>"
    )
    moments_df = _merge_moments(
        df.select(FEATURES)
        .union(null_row_df)
        .mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
    )
    correlation_expr = clip(finite("try_divide(ab, sqrt(aa) * sqrt(bb))"), "-1D", "1D")
    symmetric_pairs_expr = (
        "inline(array_distinct(array(struct(a, b), struct(b AS a, a AS b))))"
    )
    correlations_df = moments_df.selectExpr(
        symmetric_pairs_expr, "n", f"{correlation_expr} AS r"
    ).selectExpr(
        f"{literal_array(names)}[a] AS column_a",
        f"{literal_array(names)}[b] AS column_b",
        "bigint(n) AS pair_count",
        "abs(r) AS r" if absolute else "r",
    )
    if critical is None:
        return correlations_df
    return with_columns(
        correlations_df,
        {"is_critical": f"coalesce(r >= {literal(float(critical))}, FALSE)"},
    )


def _merge_moments(partial_moments_df: DataFrame) -> DataFrame:
    """Merge partial moments around the largest partition's means, which keeps zeros exact."""
    window_clause = "OVER (PARTITION BY a, b ORDER BY n DESC)"
    shifted_df = with_columns(
        partial_moments_df,
        {
            f"d{side}": f"mean_{side} - first(mean_{side}) {window_clause}"
            for side in "ab"
        },
    )
    moment_exprs = {
        x
        + y: f"sum({x}{y} + n * d{x} * d{y}) - try_divide(sum(n * d{x}) * sum(n * d{y}), sum(n))"
        for x, y in ("aa", "bb", "ab")
    }
    return aggregate(shifted_df, ["a", "b"], {"n": "sum(n)", **moment_exprs})


class _PairwiseMoments(NamedTuple):
    """Moment matrices; entry [a, b] describes column a over rows where a and b are both finite."""

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk_moments = map(_compute_chunk_moments, iter_matrix_chunks(batches))
    first = next(chunk_moments, None)
    if first is not None:
        count, mean, squares, products = reduce(_combine, chunk_moments, first)
        a, b = (index.astype(np.int32) for index in np.triu_indices(len(count)))
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": count[a, b],
                "mean_a": mean[a, b],
                "mean_b": mean[b, a],
                "aa": squares[a, b],
                "bb": squares[b, a],
                "ab": products[a, b],
            }
        )


def _compute_chunk_moments(values: np.ndarray) -> _PairwiseMoments:
    finite_mask = np.isfinite(values)
    weights = finite_mask.astype(np.float64)
    sorted_values = np.sort(np.where(finite_mask, values, np.nan), axis=0)
    medians = np.nan_to_num(
        sorted_values[finite_mask.sum(axis=0) // 2, np.arange(values.shape[1])]
    )
    centered = np.where(finite_mask, values - medians, 0.0)

    count = weights.T @ weights
    sums = centered.T @ weights
    raw_squares = np.square(centered).T @ weights
    offset = sums / np.maximum(count, 1)
    moments = _PairwiseMoments(
        count=count,
        mean=medians[:, None] + offset,
        squares=raw_squares - sums * offset,
        products=centered.T @ centered - sums * offset.T,
    )

    cancellation_mask = moments.squares < _CANCELLATION_THRESHOLD * raw_squares
    for a, b in zip(*np.nonzero(np.triu(cancellation_mask | cancellation_mask.T))):
        complete_mask = finite_mask[:, a] & finite_mask[:, b]
        moments.mean[a, b], x = _center_values(values[complete_mask, a])
        moments.mean[b, a], y = _center_values(values[complete_mask, b])
        moments.squares[a, b], moments.squares[b, a] = x @ x, y @ y
        moments.products[a, b] = moments.products[b, a] = x @ y
    return moments


def _center_values(values: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean and the centered values, which are exactly 0 for constant input."""
    shifted = values - values[0]
    return values[0] + shifted.mean(), shifted - shifted.mean()


def _combine(left: _PairwiseMoments, right: _PairwiseMoments) -> _PairwiseMoments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    count = left.count + right.count
    right_fraction = right.count / np.maximum(count, 1)
    delta = right.mean - left.mean
    weight = left.count * right_fraction
    return _PairwiseMoments(
        count=count,
        mean=np.where(left.count > 0, left.mean + delta * right_fraction, right.mean),
        squares=left.squares + right.squares + weight * delta * delta,
        products=left.products + right.products + weight * delta * delta.T,
    )
