"""Feature engineering jobs for the application and history tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loanloom.credit import recipe, shares
from loanloom.credit.builder import MAX_MISSING_RATE, FeatureBuilder, fit_on_train
from loanloom.credit.tables import IS_TRAIN, SPLIT
from loanloom.functions.numeric import finite
from loanloom.functions.sql import literal, alias_expressions
from loanloom.ml.preparation import VectorPreparer
from loanloom.operators.aggregates import (
    aggregate,
    aggregate_features,
    build_aggregates,
)
from loanloom.operators.columns import (
    FEATURES,
    nullify_non_finite,
    unpivot_features,
    assemble_features,
    expand_features,
)
from loanloom.operators.joins import union_all
from loanloom.plans.folders import (
    resolve_output_dir,
    read_applications,
    read_split_tables,
)
from loanloom.schemas import (
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_CARD_BALANCE,
    CLIENT_KEY,
    BUREAU_KEY,
    LABEL,
    LOAN_KEY,
    PAYMENTS,
    PREVIOUS_APPLICATIONS,
)
from loanloom.sources.tables import read_credit_table, read_credit_tables
from loanloom.storage import tidy, write_table


@tidy
def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the six history tables into one feature row per application.

    Saves the fitted categories as ``builder`` and each feature as a column of ``features.parquet``.
    Use ``get_exact_column`` to select columns whose names differ only in case.
    Returns the 312 features that need no fitted categories as one array, sorted by name in
    code-point order.
    """
    tables = read_credit_tables(spark, data_dir)
    output_path = resolve_output_dir(spark, data_dir, output_dir)
    builder = FeatureBuilder.fit(tables)
    builder.save(f"{output_path}/builder")
    wide_df = expand_features(builder.transform(tables, carry=[LABEL]), builder.names)
    saved_df = write_table(wide_df, f"{output_path}/features.parquet", dictionary=False)
    return assemble_features(
        saved_df, FeatureBuilder.engineered().names, keep=[CLIENT_KEY, LABEL]
    )


@tidy
def train_test_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_missing_rate: float = MAX_MISSING_RATE,
) -> DataFrame:
    """Write train and test feature tables, fitting the feature set on training data only.

    Returns the row count, missing count and mean of each selected feature per split.
    """
    builder, matrix, summary = fit_on_train(
        read_split_tables(spark, data_dir), max_missing_rate
    )
    output_path = resolve_output_dir(spark, data_dir, output_dir)
    feature_names = builder.names
    builder.save(f"{output_path}/builder")
    write_table(
        expand_features(matrix, feature_names),
        f"{output_path}/features.parquet",
        SPLIT,
        dictionary=False,
    )
    return summary


@tidy
def model_input_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build imputed, standardized feature arrays from the raw tables, fitting on training data.

    Saves the feature builder as ``builder`` and each feature's median, mean and standard deviation
    as ``preparation``.
    """
    builder, matrix, _ = fit_on_train(read_split_tables(spark, data_dir))
    preprocessor = VectorPreparer(builder.names).fit(matrix.filter(IS_TRAIN))
    output_path = resolve_output_dir(spark, data_dir, output_dir)
    builder.save(f"{output_path}/builder")
    preprocessor.save(f"{output_path}/preparation")
    return preprocessor.transform(matrix)


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``DAYS_EMPLOYED`` sentinel with null and add the five affordability ratios."""
    return read_applications(spark, data_dir).selectExpr(
        CLIENT_KEY, *alias_expressions(recipe.application_feature_expressions())
    )


def clean_previous_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set sentinel and non-finite values to null and add the requested-to-granted credit ratio."""
    return recipe.clean_previous(
        read_credit_table(spark, data_dir, PREVIOUS_APPLICATIONS)
    )


def payment_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction paid, shortfall, and days past or before due for each payment."""
    measures = {
        name: finite(expr)
        for name, expr in recipe.payment_measure_expressions().items()
    }
    payments = read_credit_table(spark, data_dir, PAYMENTS)
    return payments.selectExpr(
        LOAN_KEY, CLIENT_KEY, "NUM_INSTALMENT_NUMBER", *alias_expressions(measures)
    )


@tidy
def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month range, monthly record count and status shares for each bureau credit."""
    balances = read_credit_table(spark, data_dir, BUREAU_BALANCE)
    feature_group = recipe.BUREAU_MONTH_FEATURES
    month_stats = _aggregate_and_unpivot(
        feature_group.prepare(balances), BUREAU_KEY, feature_group.numeric_aggregates()
    )
    return month_stats.union(
        shares.compute_category_shares(feature_group, balances, BUREAU_KEY)
    )


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each client's credits at other lenders by segment: all, active and closed."""
    bureau, balances = read_credit_tables(
        spark, data_dir, [BUREAU, BUREAU_BALANCE]
    ).values()
    return _aggregate_by_segment(
        recipe.BUREAU_FEATURES, recipe.with_monthly_reports(bureau, balances, {})
    )


@tidy
def bureau_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly status shares per credit, then take their unweighted mean per client."""
    bureau, balances = read_credit_tables(
        spark, data_dir, [BUREAU, BUREAU_BALANCE]
    ).values()
    return shares.compute_bureau_status_shares(bureau, balances)


def previous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each client's previous applications by segment: all, approved and refused."""
    return _aggregate_by_segment(
        recipe.PREVIOUS_APPLICATION_FEATURES,
        read_credit_table(spark, data_dir, PREVIOUS_APPLICATIONS),
    )


def pos_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly balances and arrears of point-of-sale and cash loans per client."""
    return _aggregate_by_client(spark, data_dir, recipe.POS_CASH_FEATURES)


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate instalment payment amounts and timeliness per client."""
    return _aggregate_by_client(spark, data_dir, recipe.INSTALMENT_FEATURES)


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five aggregates of each monthly credit card measure per client, in long format."""
    card_balances = recipe.CREDIT_CARD_FEATURES.prepare(
        read_credit_table(spark, data_dir, CREDIT_CARD_BALANCE)
    )
    return _aggregate_and_unpivot(
        card_balances, CLIENT_KEY, recipe.CREDIT_CARD_FEATURES.numeric_aggregates()
    )


@tidy
def card_status_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five credit card aggregates of each status indicator per client."""
    return shares.compute_card_status_statistics(
        read_credit_table(spark, data_dir, CREDIT_CARD_BALANCE)
    )


@tidy
def history_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category shares per client for bureau, previous application and POS/cash records."""
    feature_groups = [
        recipe.BUREAU_FEATURES,
        recipe.PREVIOUS_APPLICATION_FEATURES,
        recipe.POS_CASH_FEATURES,
    ]
    return union_all(
        shares.compute_category_shares(
            group, read_credit_table(spark, data_dir, group.table)
        )
        for group in feature_groups
    )


def _aggregate_by_client(
    spark: SparkSession, data_dir: str, block: recipe.FeatureGroup
) -> DataFrame:
    history = block.prepare(read_credit_table(spark, data_dir, block.table))
    return nullify_non_finite(
        aggregate(history, [CLIENT_KEY], block.numeric_aggregates())
    )


def _aggregate_and_unpivot(
    rows: DataFrame, key: str, aggregate_exprs: Mapping[str, str]
) -> DataFrame:
    return unpivot_features(
        aggregate_features(rows, [key], aggregate_exprs), list(aggregate_exprs)
    )


def _aggregate_by_segment(block: recipe.FeatureGroup, history: DataFrame) -> DataFrame:
    """Aggregate in one pass to a row per client and segment prefix, with a column per statistic."""
    stat_names = list(build_aggregates(block.spec))
    map_entries = ", ".join(
        f"{literal(prefix.rstrip('_'))}, slice({FEATURES}, {index * len(stat_names) + 1}, {len(stat_names)})"
        for index, prefix in enumerate([block.prefix, *block.segments])
    )
    summary = aggregate_features(
        block.prepare(history), [CLIENT_KEY], block.numeric_aggregates()
    )
    return expand_features(
        summary.selectExpr(
            CLIENT_KEY, f"explode(map({map_entries})) AS (prefix, {FEATURES})"
        ),
        stat_names,
    )
