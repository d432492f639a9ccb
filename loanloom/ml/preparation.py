"""Imputation, scaling and column filtering based on statistics fitted on training data.

Every transform treats NaN and infinities as missing, and applies to all eligible columns unless
specific columns are given.
"""

from __future__ import annotations

import numbers
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, arrow_udf

from loanloom.functions.numeric import finite, floored_log
from loanloom.functions.sql import array, literal, quote
from loanloom.ml.base import Fitted, Learner
from loanloom.ml.summaries import summarise_features
from loanloom.operators.aggregates import aggregate
from loanloom.operators.columns import (
    FEATURES,
    categorical_columns,
    floating_columns,
    numeric_columns,
    assemble_features,
    require_columns,
    with_columns,
)
from loanloom.operators.matrices import to_list_array, to_matrix
from loanloom.operators.profile import category_counts
from loanloom.session import run_concurrently
from loanloom.sizing import collect_bounded

# In aggregated features, variation below this is floating-point noise from the summation order.
STDDEV_TOLERANCE = 1e-9


def _resolve_columns(
    df: DataFrame, requested: Sequence[str] | None, eligible: list[str]
) -> list[str]:
    if requested is None:
        return eligible
    require_columns(df, requested)
    return [column for column in requested if column in eligible]


@dataclass
class Imputer(Learner):
    """Learns exact medians for numeric columns (0 if all missing) and modes for categoricals."""

    columns: Sequence[str] | None = None

    def _fit(self, dataset: DataFrame) -> FillValues:
        numeric = _resolve_columns(dataset, self.columns, numeric_columns(dataset))
        categorical = _resolve_columns(
            dataset, self.columns, categorical_columns(dataset)
        )
        summaries, modes = run_concurrently(
            dataset.sparkSession,
            lambda: (
                summarise_features(assemble_features(dataset, numeric), len(numeric))
                if numeric
                else []
            ),
            lambda: _compute_modes(dataset, categorical) if categorical else {},
        )
        return FillValues(
            {name: s.median for name, s in zip(numeric, summaries)}, modes
        )


def _compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return each column's mode, skipping all-null columns; ties use the lowest-sorting value."""
    counts_df = category_counts({"table": df.selectExpr(*map(quote, columns))})
    aggregates = {"mode": "min(struct(-row_count, category)).category"}
    modes_df = aggregate(
        counts_df.filter("category IS NOT NULL"), ["column_name"], aggregates
    )
    return dict(sorted(collect_bounded(modes_df, "columns", len(columns))))


@dataclass
class FillValues(Fitted):
    """Imputes missing values. Numeric columns become doubles, since a median may be fractional."""

    medians: dict[str, float]
    modes: dict[str, str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dtypes = dict(dataset.dtypes)
        impute_exprs = {
            name: f"coalesce({finite(quote(name))}, {literal(median)})"
            for name, median in self.medians.items()
        }
        for name, mode in self.modes.items():
            impute_exprs[name] = (
                f"coalesce({quote(name)}, CAST({literal(mode)} AS {dtypes[name]}))"
            )
        return with_columns(dataset, impute_exprs)


@dataclass
class Standardizer(Learner):
    """Learns the mean and population standard deviation of each numeric column."""

    columns: Sequence[str] | None = None

    def _fit(self, dataset: DataFrame) -> Scales:
        columns = _resolve_columns(dataset, self.columns, numeric_columns(dataset))
        summaries = dict(
            zip(
                columns,
                summarise_features(
                    assemble_features(dataset, columns), len(columns), medians=False
                ),
            )
        )
        return Scales(
            means={
                name: summary.mean if summary.count else None
                for name, summary in summaries.items()
            },
            deviations={name: summary.deviation for name, summary in summaries.items()},
        )


@dataclass
class Scales(Fitted):
    """Standardizes columns using the fitted means and standard deviations.

    Constant columns are only centered. Columns with no training values become null.
    """

    means: dict[str, float | None]
    deviations: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_columns(dataset, {name: self._scaled(name) for name in self.means})

    def _scaled(self, name: str) -> str:
        mean = literal(self.means[name])
        scale = literal(self.deviations[name] or 1)
        return f"({finite(quote(name))} - {mean}) / {scale}"


@dataclass
class LogScale(Fitted):
    """Applies a natural log transform, substituting ``floor`` for zero and negative values."""

    columns: Sequence[str] | None = None
    floor: float = 0.01

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = _resolve_columns(dataset, self.columns, numeric_columns(dataset))
        return with_columns(
            dataset, {c: floored_log(quote(c), self.floor) for c in columns}
        )


def validate_missing_limit(limit: object) -> None:
    """Raise an error unless ``limit`` is a number in [0, 1]."""
    if isinstance(limit, bool) or not isinstance(limit, numbers.Real):
        raise TypeError(f"the missing-rate limit must be a number, got {limit!r}")
    if not 0 <= limit <= 1:
        raise ValueError(
            f"the missing-rate limit must lie between 0 and 1, got {limit}"
        )


@dataclass
class SparseColumnFinder(Learner):
    """Finds columns whose missing rate is strictly greater than ``limit``."""

    limit: float = 0.6
    columns: Sequence[str] | None = None

    def __post_init__(self) -> None:
        validate_missing_limit(self.limit)
        super().__post_init__()

    def _fit(self, dataset: DataFrame) -> SparseColumns:
        columns = _resolve_columns(dataset, self.columns, dataset.columns)
        float_columns = set(floating_columns(dataset))
        value_exprs = (
            finite(quote(name)) if name in float_columns else quote(name)
            for name in columns
        )
        null_flags_df = dataset.selectExpr(
            f"posexplode({array(f'{expr} IS NULL' for expr in value_exprs)})"
        )
        rates_df = aggregate(
            null_flags_df, ["pos"], {"rate": "count_if(col) / count(1)"}
        )
        missing_rates = dict(collect_bounded(rates_df, "columns", len(columns)))
        return SparseColumns(
            {name: missing_rates.get(i) for i, name in enumerate(columns)}, self.limit
        )


@dataclass
class SparseColumns(Fitted):
    """Drops columns that were sparse in training. Rates are ``None`` for an empty training set."""

    missing_rates: dict[str, float | None]
    limit: float

    @property
    def dropped(self) -> list[str]:
        return [
            name
            for name, rate in self.missing_rates.items()
            if (rate or 0) > self.limit
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.dropped)


@dataclass
class VectorPreparer(Learner):
    """Fits median imputation followed by standardization for a ``features`` array of any length."""

    names: Sequence[str]
    min_deviation: float = STDDEV_TOLERANCE

    def _fit(self, dataset: DataFrame) -> VectorPreparation:
        summaries, row_count = run_concurrently(
            dataset.sparkSession,
            lambda: summarise_features(dataset, len(self.names)),
            dataset.count,
        )
        imputed_summaries = [summary.filled_to(row_count) for summary in summaries]
        return VectorPreparation(
            names=list(self.names),
            medians=[summary.median for summary in imputed_summaries],
            means=[summary.mean for summary in imputed_summaries],
            deviations=[
                s.deviation if s.deviation >= self.min_deviation else 0.0
                for s in imputed_summaries
            ],
        )


@dataclass
class VectorPreparation(Fitted):
    """Imputes and standardizes ``features``; zero-variance features are only centered."""

    names: list[str]
    medians: list[float]
    means: list[float]
    deviations: list[float]

    def only(self, indices: Sequence[int]) -> VectorPreparation:
        """Return a model for an array containing only the features at ``indices``."""
        fields = self.names, self.medians, self.means, self.deviations
        return VectorPreparation(*([field[i] for i in indices] for field in fields))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        medians = np.array(self.medians, float)
        means = np.array(self.means, float)
        scales = np.array([stddev or 1.0 for stddev in self.deviations])

        # Use a vectorized UDF because Spark interprets array lambdas element by element.
        def impute_and_scale(features: pa.Array, sizes: pa.Array) -> pa.Array:
            non_null_rows = features.drop_null()
            if not len(non_null_rows):
                return pa.nulls(len(features), pa.list_(pa.float64()))
            matrix = to_matrix(non_null_rows)
            missing_mask = (
                non_null_rows.flatten().is_null().to_numpy(False).reshape(matrix.shape)
            )
            matrix = np.where(missing_mask, medians, matrix)
            matrix -= means
            matrix /= scales
            if not features.null_count:
                return to_list_array(matrix)
            null_row_mask = sizes.is_null().to_numpy(False)
            return to_list_array(matrix).take(
                pa.array(np.cumsum(~null_row_mask) - 1, mask=null_row_mask)
            )

        # Referencing the array twice stops Spark from inlining it into the UDF call, where nested
        # lambdas would fail.
        scaled_features = arrow_udf(impute_and_scale, "array<double>")(
            FEATURES, array_size(FEATURES)
        )
        return dataset.withColumn(FEATURES, scaled_features)
