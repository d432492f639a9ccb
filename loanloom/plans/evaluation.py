"""Jobs that compute classification and regression metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.scores import predicted
from loanloom.functions.sql import quote
from loanloom.operators import metrics
from loanloom.operators.columns import with_columns
from loanloom.plans.folders import read_applications
from loanloom.schemas import AGENCY_SCORE, LABEL, PAYMENTS
from loanloom.sources.tables import read_credit_table


def classification_report(
    spark: SparkSession,
    data_dir: str,
    label: str = LABEL,
    score: str = AGENCY_SCORE,
    threshold: float = 0.5,
) -> DataFrame:
    """Report precision, recall, F1, F9 and support per class, with accuracy and averages."""
    return metrics.classification_report(
        _load_predictions(spark, data_dir, score, threshold), label, "PRED"
    )


def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    label: str = LABEL,
    score: str = AGENCY_SCORE,
    threshold: float = 0.5,
) -> DataFrame:
    """Count applications by actual and predicted class, including zero counts."""
    return metrics.confusion_matrix(
        _load_predictions(spark, data_dir, score, threshold), label, "PRED"
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, label: str = LABEL, score: str = AGENCY_SCORE
) -> DataFrame:
    """Evaluate a score at 100 thresholds for decision threshold tuning."""
    return metrics.threshold_sweep(
        read_applications(spark, data_dir, score), label, score
    )


def regression_report(
    spark: SparkSession,
    data_dir: str,
    truth: str = "AMT_PAYMENT",
    prediction: str = "AMT_INSTALMENT",
) -> DataFrame:
    """Compute regression metrics for scheduled instalments as predictions of the amounts paid."""
    return metrics.regression_report(
        read_credit_table(spark, data_dir, PAYMENTS), truth, prediction
    )


def _load_predictions(
    spark: SparkSession, data_dir: str, score: str, threshold: float
) -> DataFrame:
    applications = read_applications(spark, data_dir, score)
    return with_columns(applications, {"PRED": predicted(quote(score), threshold)})
