"""Data profiling jobs for the credit tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.credit.builder import FeatureBuilder
from loanloom.operators import profile
from loanloom.operators.columns import assemble_features
from loanloom.operators.correlation import compute_correlations
from loanloom.plans.folders import read_applications
from loanloom.schemas import (
    APPLICATIONS,
    CLIENT_KEY,
    CREDIT_TABLES,
    LABEL,
    PAYMENTS,
    TableSpec,
)
from loanloom.sources.tables import read_credit_tables
from loanloom.storage import tidy


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's data type, missing count and rate, and distinct count.

    Missing values count as one distinct value.
    """
    return profile.column_profile(read_credit_tables(spark, data_dir)).selectExpr(
        "table_name",
        "column_name",
        "data_type",
        "missing_count",
        "try_divide(missing_count, row_count) AS missing_rate",
        "distinct_count + least(missing_count, 1) AS distinct_count",
    )


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile very large tables in a single scan, using approximate distinct counts."""
    return profile.approximate_profile(read_credit_tables(spark, data_dir)).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "missing_count",
        "distinct_estimate + least(missing_count, 1) AS distinct_estimate",
    )


def missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of missing values in each of the seven tables."""
    return profile.missing_share(read_credit_tables(spark, data_dir))


def missing_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-value mask of each application."""
    return profile.compute_missing_mask(read_applications(spark, data_dir), CLIENT_KEY)


def missing_by_id_band(
    spark: SparkSession, data_dir: str, bands: int = 100
) -> DataFrame:
    """Compute each application column's missing rate per equal-width band of client IDs."""
    return profile.count_missing_by_band(
        read_applications(spark, data_dir), CLIENT_KEY, bands
    )


@tidy
def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the categories of every string column and of the label."""
    tables = read_credit_tables(spark, data_dir)
    columns_by_table = {table.name: table.text_columns for table in CREDIT_TABLES}
    columns_by_table[APPLICATIONS.name].append(LABEL)
    return profile.value_counts(
        {name: tables[name].selectExpr(*columns_by_table[name]) for name in tables}
    )


@tidy
def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sorted distinct values per application string column, for filter menus and legends."""
    text_df = read_applications(spark, data_dir).selectExpr(*APPLICATIONS.text_columns)
    distinct_df = profile.distinct_values({APPLICATIONS.name: text_df})
    return distinct_df.selectExpr("column_name", "value_no", "category")


@tidy
def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every numeric column of applications and payments, with exact quartiles."""
    return profile.numeric_summary(
        _read_numeric_columns(spark, data_dir, [APPLICATIONS, PAYMENTS])
    )


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the numeric columns of all seven tables in one scan, with approximate quartiles."""
    return profile.approximate_summary(
        _read_numeric_columns(spark, data_dir, CREDIT_TABLES)
    )


@tidy
def box_stats(
    spark: SparkSession,
    data_dir: str,
    group: str = "OCCUPATION_TYPE",
    value: str = "AMT_CREDIT",
) -> DataFrame:
    """Compute box plot statistics for the application column ``value``, grouped by ``group``."""
    return profile.box_plot_stats(read_applications(spark, data_dir), group, value)


@tidy
def correlation_matrix(
    spark: SparkSession, data_dir: str, absolute: bool = False
) -> DataFrame:
    """Correlate all numeric application columns, using pairwise complete observations."""
    columns = APPLICATIONS.numeric_columns
    return compute_correlations(
        assemble_features(read_applications(spark, data_dir), columns),
        columns,
        absolute,
    )


@tidy
def strong_feature_correlations(
    spark: SparkSession, data_dir: str, critical: float = 0.9
) -> DataFrame:
    """Find highly correlated pairs among the ratio features and history aggregates."""
    builder = FeatureBuilder.engineered()
    features_df = builder.transform(read_credit_tables(spark, data_dir))
    correlations_df = compute_correlations(
        features_df, builder.names, absolute=True, critical=critical
    )
    return correlations_df.filter("column_a < column_b AND is_critical").selectExpr(
        "column_a AS feature_a", "column_b AS feature_b", "pair_count", "r AS abs_r"
    )


def _read_numeric_columns(
    spark: SparkSession, data_dir: str, tables: Sequence[TableSpec]
) -> dict[str, DataFrame]:
    dataframes = read_credit_tables(spark, data_dir, tables)
    return {
        table.name: dataframes[table.name].selectExpr(*table.numeric_columns)
        for table in tables
    }
