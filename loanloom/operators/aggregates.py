"""Aggregation of child rows by parent key.

The builders return ``{feature name: aggregate expression}``. Any number of these, including
filtered aggregates, can run in a single ``groupBy``. Every aggregate uses map-side partial
aggregation, so even a heavily skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import alias_expressions, quote
from loanloom.operators.columns import FEATURES, finite_vector, numeric_columns

AggregationSpec = Mapping[str, Sequence[str]]

# Nulls are ignored, except by "size", which counts them. An all-null group sums to 0.
_STATISTIC_TEMPLATES = {
    "min": "min({value}){rows}",
    "max": "max({value}){rows}",
    "mean": "avg({value}){rows}",
    "sum": "sum(coalesce({value}, 0)){rows}",
    "var": "var_samp({value}){rows}",
    "size": "sum(1L){rows}",
    "nunique": "IF(count(1){rows} > 0, count(DISTINCT {value}){rows}, NULL)",
}
_COUNT_BASED_TEMPLATES = {
    "min": "IF({known} > 0, double({ones} = {known}), NULL)",
    "max": "IF({known} > 0, double({ones} > 0), NULL)",
    "mean": "try_divide({ones}, {known})",
    "sum": "{ones}",
    "var": "try_divide({ones} * ({known} - {ones}), double({known}) * ({known} - 1))",
}


def build_aggregate(function: str, expr: str, where: str | None = None) -> str:
    """Build SQL that aggregates ``expr`` over rows matching ``where``; null if none match."""
    if function not in _STATISTIC_TEMPLATES:
        raise ValueError(
            f"unknown statistic {function!r}; choose from {', '.join(_STATISTIC_TEMPLATES)}"
        )
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return _STATISTIC_TEMPLATES[function].format(value=expr, rows=filter_clause)


def build_aggregates(
    spec: AggregationSpec, prefix: str = "", where: str | None = None
) -> dict[str, str]:
    """Expand ``{column: [function]}`` into aggregates named ``{prefix}{column}_{FUNCTION}``."""
    return {
        f"{prefix}{column}_{function.upper()}": build_aggregate(
            function, quote(column), where
        )
        for column, functions in spec.items()
        for function in functions
    }


def build_numeric_aggregates(
    df: DataFrame, keys: Sequence[str], functions: Sequence[str], prefix: str = ""
) -> dict[str, str]:
    """Build an aggregate for each function and each numeric non-key column."""
    return build_aggregates(
        {name: functions for name in numeric_columns(df) if name not in keys}, prefix
    )


def build_indicator_aggregates(
    indicators: Mapping[str, str],
    functions: Sequence[str] = ("mean",),
    prefix: str = "",
) -> dict[str, str]:
    """Build aggregates for ``{name: 0/1 expression}``, by default the mean (fraction of ones).

    All statistics derive from two counts, which shuffles far less than a buffer per statistic.
    """
    return {
        f"{prefix}{name}_{function.upper()}": statistic_from_counts(
            function, f"coalesce(sum({expr}), 0)", f"count({expr})"
        )
        for name, expr in indicators.items()
        for function in functions
    }


def statistic_from_counts(
    function: str, positive_count: str, non_null_count: str
) -> str:
    """Build SQL for a statistic of a 0/1 indicator from its positive and non-null counts."""
    return _COUNT_BASED_TEMPLATES[function].format(
        ones=f"double({positive_count})", known=non_null_count
    )


def aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute one column per aggregate."""
    return df.groupBy(*map(quote, keys)).agg(
        *map(F.expr, alias_expressions(aggregates))
    )


def aggregate_features(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Aggregate by non-null keys into a ``features`` array; non-finite results become null."""
    non_null_keys_df = df.filter(
        " AND ".join(f"{quote(key)} IS NOT NULL" for key in keys)
    )
    return aggregate(
        non_null_keys_df, keys, {FEATURES: finite_vector(aggregates.values())}
    )
