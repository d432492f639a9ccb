"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all of a group's values in one task. This module instead uses a
histogram to find the bin containing each target rank, then refines only those bins in the next scan.
Values are counted map-side and never shuffled. Two scans suffice for millions of rows per group, and
each additional scan narrows the bins by a factor of several thousand.

The state between scans has one row per bin containing target ``_ranks``, with its row count
(``_size``), min and max (``_low``, ``_high``) and the group's count of lower values (``_before``).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanloom.functions.numeric import finite
from loanloom.functions.sql import array, literal, alias_expressions, quote
from loanloom.operators.aggregates import aggregate
from loanloom.operators.columns import with_columns
from loanloom.operators.joins import skew_aware_join
from loanloom.storage import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
MAX_SORT_ROWS = 100_000

_SUB_BINS = 4096
# Log-scale bins, 32 per power of two. The offset exceeds every exponent, so order is preserved.
# Use ln because Spark's log2 computes two logarithms per value, and bigint bin ids because
# integer-valued doubles collide in Spark's hash tables.
_INITIAL_BIN_EXPR = f"""bigint(signum(_value))
    * IF(_value = 0, 0, floor(32 * (ln(abs(_value)) / {literal(math.log(2))} + 1100)))"""
_BIN_AGGREGATES = {"_size": "count(1)", "_low": "min(_value)", "_high": "max(_value)"}
_MOMENT_COLUMNS = (
    "value_count",
    "mean_value",
    "squared_deviations",
    "min_value",
    "max_value",
)


def exact_summary(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float] = QUARTILES,
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Summarise a column's finite values per group, omitting groups that have none.

    Returns the group columns, value_count, mean_value, squared_deviations (from the mean),
    min_value, max_value and one column per quantile. Quantile p is linearly interpolated at
    position p * (n - 1) of the sorted values.
    """
    if not all(0 <= p <= 1 for p in quantiles.values()):
        raise ValueError("quantiles lie between 0 and 1")
    positions = {
        name: f"({literal(float(p))} * (value_count - 1))"
        for name, p in quantiles.items()
    }
    values_df = df.selectExpr(
        *map(quote, group_cols), f"{finite(quote(value_col))} AS _value"
    )
    values_df = values_df.filter("_value IS NOT NULL")

    bins_df = _compute_initial_bins(values_df, group_cols, list(positions.values()))
    is_last_scan = False
    while not is_last_scan:
        materialized_df = materialize(bins_df)
        is_last_scan = materialized_df.filter(
            f"_low < _high AND _size > {max_sort_rows}"
        ).isEmpty()
        bins_df = _refine_bins(values_df, group_cols, materialized_df, max_sort_rows)

    rank_map_agg = {"_at": "map_from_entries(collect_list(struct(_rank, _low)))"}
    ranks_df = with_columns(bins_df, {"_rank": "explode(_ranks)"})
    summary_df = aggregate(
        ranks_df,
        group_cols,
        {**{name: f"max({name})" for name in _MOMENT_COLUMNS}, **rank_map_agg},
    )
    quantile_exprs = {
        name: _interpolation_expr(position) for name, position in positions.items()
    }
    return summary_df.selectExpr(
        *map(quote, group_cols), *_MOMENT_COLUMNS, *alias_expressions(quantile_exprs)
    )


def _compute_initial_bins(
    values_df: DataFrame, group_cols: Sequence[str], positions: Sequence[str]
) -> DataFrame:
    """Return the histogram bins containing target ``_ranks``, each with its group's moments."""
    agg_exprs = {
        **_BIN_AGGREGATES,
        "_sum": "sum(_value)",
        "_variance": "var_pop(_value)",
    }
    bins_df = aggregate(
        with_columns(values_df, {"_bin": _INITIAL_BIN_EXPR}),
        [*group_cols, "_bin"],
        agg_exprs,
    )
    partition = f"PARTITION BY {', '.join(map(quote, group_cols))}"
    window_exprs = {
        "value_count": f"sum(_size) OVER ({partition})",
        "mean_value": f"sum(_sum) OVER ({partition}) / sum(_size) OVER ({partition})",
        "min_value": f"min(_low) OVER ({partition})",
        "max_value": f"max(_high) OVER ({partition})",
        "_before": f"sum(_size) OVER ({partition} ORDER BY _bin) - _size",
    }
    squared_deviations = "_size * (_variance + pow(_sum / _size - mean_value, 2))"
    ranks_expr = array(
        f"{round_fn}{position}"
        for position in positions
        for round_fn in ("floor", "ceil")
    )
    derived_exprs = {
        "mean_value": "IF(min_value = max_value, min_value, mean_value)",
        "squared_deviations": f"IF(min_value = max_value, 0, sum({squared_deviations}) OVER ({partition}))",
        "_ranks": f"array_distinct({ranks_expr})",
    }
    return _filter_bins_with_ranks(
        with_columns(with_columns(bins_df, window_exprs), derived_exprs), group_cols
    )


def _filter_bins_with_ranks(bins_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    ranks_in_bin = "filter(_ranks, r -> r >= _before AND r < _before + _size) AS _ranks"
    columns = [
        *map(quote, group_cols),
        *_MOMENT_COLUMNS,
        ranks_in_bin,
        "_before",
        *_BIN_AGGREGATES,
    ]
    return bins_df.selectExpr(*columns).filter("size(_ranks) > 0")


def _refine_bins(
    values_df: DataFrame,
    group_cols: Sequence[str],
    bins_df: DataFrame,
    max_sort_rows: int,
) -> DataFrame:
    """Narrow each unresolved bin to the sub-bins or exact values containing its target ranks."""
    candidates_df = skew_aware_join(
        values_df, bins_df.filter("_low < _high"), group_cols, match_nulls=True
    )
    sub_bin_expr = f"floor((_value - _low) / (_high - _low) * {_SUB_BINS})"
    binned_df = with_columns(
        candidates_df.filter("_value BETWEEN _low AND _high"),
        {"_bin": f"IF(_size <= {max_sort_rows}, _value, {sub_bin_expr})"},
    )
    sub_bins_df = aggregate(
        binned_df,
        [*group_cols, *_MOMENT_COLUMNS, "_ranks", "_before", "_bin"],
        _BIN_AGGREGATES,
    )
    window = f"PARTITION BY {', '.join(map(quote, group_cols))}, _before ORDER BY _bin"
    refined_df = with_columns(
        sub_bins_df, {"_before": f"_before + sum(_size) OVER ({window}) - _size"}
    )
    return bins_df.filter("_low = _high").union(
        _filter_bins_with_ranks(refined_df, group_cols)
    )


def _interpolation_expr(position: str) -> str:
    lower = f"_at[floor{position}]"
    upper = f"_at[ceil{position}]"
    return f"{lower} + ({upper} - {lower}) * ({position} - floor{position})"
