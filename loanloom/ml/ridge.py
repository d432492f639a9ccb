"""Ridge regression (linear regression with L2 regularization)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from loanloom.functions.sql import literal, quote
from loanloom.ml.base import Fitted, Learner
from loanloom.operators.columns import FEATURES, with_columns

PREDICTION = "prediction"


@dataclass
class Ridge(Learner):
    """Minimizes the mean squared error plus ``penalty`` times the sum of squared coefficients.

    The penalty applies to the coefficients of the standardized ``columns``. Features and ``label``
    must be finite. The intercept is not regularized, and the label is not scaled.
    """

    columns: Sequence[str]
    label: str
    penalty: float = 0.0

    def _fit(self, dataset: DataFrame) -> LinearForecast:
        [label_stddev] = dataset.selectExpr(f"stddev_pop({quote(self.label)})").first()
        if label_stddev is None:
            return LinearForecast(None, {})
        # Compensate for MLlib dividing regParam by the label's standard deviation.
        regression = LinearRegression(
            labelCol=self.label, regParam=self.penalty * label_stddev, solver="normal"
        )
        assembler = VectorAssembler(inputCols=list(self.columns), outputCol=FEATURES)
        model = regression.fit(
            assembler.transform(dataset.select(self.label, *self.columns))
        )
        coefficients = model.coefficients.toArray().tolist()
        return LinearForecast(model.intercept, dict(zip(self.columns, coefficients)))


@dataclass
class LinearForecast(Fitted):
    """Adds a ``prediction`` column, which is null if the training set was empty."""

    intercept: float | None
    slopes: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = [
            f"{literal(coefficient)} * {quote(name)}"
            for name, coefficient in self.slopes.items()
        ]
        prediction_expr = " + ".join([f"double({literal(self.intercept)})", *terms])
        return with_columns(dataset, {PREDICTION: prediction_expr})
