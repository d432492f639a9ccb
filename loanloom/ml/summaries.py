"""Per-feature summary statistics of a ``features`` array column, used to fit transforms."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from loanloom.operators.aggregates import aggregate
from loanloom.operators.columns import explode_features
from loanloom.operators.quantiles import exact_summary
from loanloom.sizing import collect_bounded


@dataclass(frozen=True)
class FeatureSummary:
    """Summary statistics for the non-null values of one feature."""

    count: int = 0
    mean: float = 0.0
    squared_deviations: float = 0.0
    median: float = 0.0

    @property
    def deviation(self) -> float:
        """The population standard deviation; exactly 0 for a constant feature."""
        return math.sqrt(self.squared_deviations / self.count) if self.count else 0.0

    def filled_to(self, row_count: int) -> FeatureSummary:
        """Return the summary of ``row_count`` rows after median imputation, without a rescan."""
        if self.count == row_count:
            return self
        delta = self.median - self.mean
        missing_rate = (row_count - self.count) / row_count
        squared_deviations = (
            self.squared_deviations + self.count * missing_rate * delta * delta
        )
        return replace(
            self,
            count=row_count,
            mean=self.mean + missing_rate * delta,
            squared_deviations=squared_deviations,
        )


def summarise_features(
    df: DataFrame, num_features: int, medians: bool = True
) -> list[FeatureSummary]:
    """Return one summary per index of ``features``. Needs only one scan if ``medians`` is false."""
    exploded_df = explode_features(df).filter("value IS NOT NULL")
    if medians:
        summary_df = exact_summary(exploded_df, ["position"], "value", {"median": 0.5})
        stats_df = summary_df.drop("min_value", "max_value")
    else:
        is_constant = "min(value) = max(value)"
        moment_exprs = {
            "value_count": "count(1)",
            "mean_value": f"IF({is_constant}, min(value), avg(value))",
            "squared_deviations": f"IF({is_constant}, 0, var_pop(value) * count(1))",
        }
        stats_df = aggregate(exploded_df, ["position"], moment_exprs)
    summaries = {
        row[0]: FeatureSummary(*row[1:])
        for row in collect_bounded(stats_df, "features", num_features)
    }
    return [
        summaries.get(position, FeatureSummary()) for position in range(num_features)
    ]
