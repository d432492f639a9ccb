"""Compare every SQL-expressible job with its DuckDB reference, including on edge-case data."""

from __future__ import annotations

import pytest

from loanloom.plans import (
    dashboard,
    dashboard_sql,
    enrichment,
    enrichment_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    relations,
    relations_sql,
    vectors,
    vectors_sql,
)
from tests.support import assert_same_rows, get_physical_plan, run_duckdb_query

REFERENCE_SQL_BY_JOB = {
    features.feature_matrix: features_sql.ENGINEERED_FEATURE_ROWS,
    features.train_test_feature_tables: features_sql.SELECTED_FEATURES_BY_SPLIT,
    features.model_input_matrix: features_sql.STANDARDIZED_FEATURE_ROWS,
    features.application_features: features_sql.APPLICATION_RATIOS,
    features.clean_previous_applications: features_sql.CLEANED_PREVIOUS_APPLICATIONS,
    features.payment_lateness: features_sql.PAYMENT_LATENESS,
    features.bureau_balance_features: features_sql.BUREAU_BALANCE_STATISTICS,
    features.bureau_features: features_sql.BUREAU_STATISTICS,
    features.bureau_status_shares: features_sql.BUREAU_STATUS_SHARES,
    features.previous_features: features_sql.PREVIOUS_APPLICATION_STATISTICS,
    features.pos_features: features_sql.POS_CASH_STATISTICS,
    features.installment_features: features_sql.PAYMENT_STATISTICS,
    features.card_features: features_sql.CARD_STATISTICS,
    features.card_status_features: features_sql.CARD_STATUS_STATISTICS,
    features.history_category_shares: features_sql.HISTORY_CATEGORY_SHARES,
    relations.assemble_tables: relations_sql.DENORMALIZED_PAYMENTS,
    relations.cascade_subset: relations_sql.REFUSED_CLIENT_HISTORY_COUNTS,
    relations.pad_missing_histories: relations_sql.PADDED_HISTORIES,
    relations.move_column: relations_sql.BUREAU_WITH_ID_FIRST,
    preparation.category_vocabulary: preparation_sql.VOCABULARY,
    preparation.binary_encode: preparation_sql.BINARY_CODES,
    preparation.one_hot_encode: preparation_sql.ONE_HOT_INDICATORS,
    preparation.impute_missing: preparation_sql.IMPUTED_APPLICATIONS,
    preparation.standardize: preparation_sql.STANDARDIZED_APPLICATIONS,
    preparation.drop_sparse_columns: preparation_sql.MISSING_RATES,
    preparation.log_transform: preparation_sql.LOG_AMOUNTS,
    profiling.column_profile: profiling_sql.COLUMN_PROFILES,
    profiling.missing_share: profiling_sql.MISSING_SHARES,
    profiling.missing_map: profiling_sql.MISSING_MASKS,
    profiling.missing_by_id_band: profiling_sql.MISSING_RATES_BY_BAND,
    profiling.value_counts: profiling_sql.RANKED_CATEGORY_COUNTS,
    profiling.distinct_values: profiling_sql.SORTED_VALUES,
    profiling.numeric_summary: profiling_sql.APPLICATION_AND_PAYMENT_SUMMARIES,
    profiling.box_stats: profiling_sql.CREDIT_BOX_PLOTS_BY_OCCUPATION,
    profiling.correlation_matrix: profiling_sql.PAIRWISE_CORRELATIONS,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.threshold_sweep: evaluation_sql.METRICS_BY_THRESHOLD,
    evaluation.regression_report: evaluation_sql.PAYMENT_FORECAST_ERRORS,
    dashboard.dashboard_export: dashboard_sql.EXPORTED_COLUMN_PROFILES,
    dashboard.dashboard_report: dashboard_sql.VIEW_OVERVIEWS,
    dashboard.threshold_decision: dashboard_sql.DECISIONS,
    dashboard.cohort_members: dashboard_sql.REFUSED_WOMEN_WITH_PROPERTY,
    dashboard.cohort_summary: dashboard_sql.COHORT_SIZES,
    dashboard.cohort_confusion: dashboard_sql.COHORT_OUTCOMES,
    dashboard.cohort_class_means: dashboard_sql.COHORT_MEANS,
    dashboard.cohort_history_status: dashboard_sql.COHORT_STATUS_DISTRIBUTION,
    dashboard.client_lookup: dashboard_sql.CLIENT_CARDS,
    dashboard.client_vs_cohort: dashboard_sql.CLIENT_COHORT_COMPARISON,
    dashboard.client_history_status: dashboard_sql.CLIENT_STATUS_COUNTS,
    enrichment.geo_distance: enrichment_sql.SHOP_DISTANCES,
    enrichment.geo_value_map: enrichment_sql.CLIPPED_PRICES,
    enrichment.geo_category_map: enrichment_sql.CATEGORY_CELLS,
    enrichment.convert_energy: enrichment_sql.KILOCALORIES,
    enrichment.image_catalog: enrichment_sql.IMAGE_SIZES,
    enrichment.weighted_score: enrichment_sql.AGENCY_SCORE_SUMS,
    vectors.vector_arithmetic: vectors_sql.ELEMENTWISE_RESULTS,
    vectors.vector_similarity: vectors_sql.PRODUCTS_AND_ANGLES,
    vectors.vector_components: vectors_sql.SELECTED_COMPONENTS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_job_matches_sql(spark, given, job):
    result_df = job(spark, given)
    assert_same_rows(
        result_df.toArrow(), run_duckdb_query(REFERENCE_SQL_BY_JOB[job], given)
    )
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in get_physical_plan(result_df)


def test_dashboard_report_writes_detail_tables(spark, tiny, tmp_path):
    dashboard.dashboard_report(spark, tiny, str(tmp_path))
    build_view_query = (
        "SELECT view_id, c.* FROM dashboard_requests NATURAL JOIN ({}) c".format
    )
    gender_filter = "gender_option IN ('Tout', 'M', 'F')"
    detail_tables = {
        "view_means": (build_view_query(dashboard_sql.COHORT_MEANS), gender_filter),
        "view_history": (
            build_view_query(dashboard_sql.COHORT_STATUS_DISTRIBUTION),
            gender_filter,
        ),
        "client_cards": (dashboard_sql.CLIENT_CARDS, "TRUE"),
        "client_measures": (dashboard_sql.CLIENT_COHORT_COMPARISON, "TRUE"),
        "client_history": (dashboard_sql.CLIENT_STATUS_COUNTS, "TRUE"),
    }
    for name, (sql, predicate) in detail_tables.items():
        expected = run_duckdb_query(sql, tiny)
        written_df = spark.read.parquet(f"{tmp_path}/{name}.parquet").filter(predicate)
        assert_same_rows(written_df.select(expected.column_names).toArrow(), expected)


@parametrize_jobs
def test_large_table_plan_matches_sql_on_edge_case_data(
    spark, hostile, nothing_is_small, job
):
    assert_same_rows(
        job(spark, hostile).toArrow(),
        run_duckdb_query(REFERENCE_SQL_BY_JOB[job], hostile),
        1e-6,
    )
