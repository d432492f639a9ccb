"""Deterministic sampling, train/test split and fold assignment jobs for applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.credit.publishing import report_class_counts
from loanloom.credit.tables import drop_unknown_gender
from loanloom.operators.sampling import assign_folds, sample_rows, split_rows
from loanloom.plans.folders import resolve_output_dir, read_applications
from loanloom.schemas import CLIENT_KEY, LABEL
from loanloom.storage import write_json, write_table


def sample_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``size`` applications without replacement, for quick experiments.

    If ``output_dir`` is set, the sample is written with all columns to ``sample.parquet``.
    """
    sample_df = sample_rows(read_applications(spark, data_dir), CLIENT_KEY, size, seed)
    if output_dir:
        sample_df = write_table(sample_df, f"{output_dir}/sample.parquet")
    return sample_df.selectExpr("draw_no", CLIENT_KEY, LABEL, "CODE_GENDER")


def sample_per_class(
    spark: SparkSession, data_dir: str, size: int = 1_000, seed: int = 0
) -> DataFrame:
    """Sample ``size`` applications per class, keeping all rows of any class that has fewer."""
    sample_df = sample_rows(
        read_applications(spark, data_dir), CLIENT_KEY, size, seed, per=[LABEL]
    )
    return sample_df.selectExpr(LABEL, "draw_no", CLIENT_KEY)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Randomly split the applications with a known gender into train and test sets.

    The class counts of both sets are logged and written to ``class_counts.json``.
    """
    applications_df = drop_unknown_gender(
        read_applications(spark, data_dir)
    ).selectExpr(CLIENT_KEY, LABEL)
    split_df = split_rows(applications_df, CLIENT_KEY, test_share, seed)
    report_dir = resolve_output_dir(spark, data_dir, output_dir)
    write_json(spark, f"{report_dir}/class_counts.json", report_class_counts(split_df))
    return split_df


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 3, seed: int = 0
) -> DataFrame:
    """Assign applications to cross-validation folds, stratified by label."""
    applications_df = read_applications(spark, data_dir).selectExpr(CLIENT_KEY, LABEL)
    return assign_folds(applications_df, CLIENT_KEY, LABEL, folds, seed)
