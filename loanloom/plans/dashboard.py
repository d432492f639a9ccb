"""Dashboard jobs: data exports, cohort metrics and client lookups.

``score`` is the column used for decisions. It defaults to the external agency score in the raw
applications; pass ``SCORE`` when reading an export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.credit import cohorts
from loanloom.credit.publishing import export_dashboard, is_published, train_and_publish
from loanloom.credit.tables import drop_unknown_gender
from loanloom.functions.scores import f_beta
from loanloom.functions.sql import quote
from loanloom.ml.boosting import Boosting
from loanloom.operators.columns import with_columns
from loanloom.operators.metrics import OUTCOMES, threshold_sweep
from loanloom.operators.profile import column_profile
from loanloom.plans.folders import resolve_output_dir, read_applications
from loanloom.schemas import (
    AGENCY_SCORE,
    APPLICATIONS,
    CLIENT_KEY,
    LABEL,
    PREVIOUS_APPLICATIONS,
    SCORE,
)
from loanloom.sources.tables import read_credit_table, read_credit_tables, read_table
from loanloom.storage import materialize, tidy, write_tables

_COHORT_METRICS = (*cohorts.COHORT_METRICS_FROM_CONFUSION, *OUTCOMES)


@tidy
def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score: str = AGENCY_SCORE,
) -> DataFrame:
    """Export scored applications and their histories as CSV, then profile the written files."""
    tables = read_credit_tables(spark, data_dir)
    scored_df = with_columns(
        drop_unknown_gender(tables[APPLICATIONS.name]), {SCORE: quote(score)}
    )
    exports = export_dashboard(
        tables, scored_df, resolve_output_dir(spark, data_dir, output_dir)
    )
    return (
        column_profile(exports)
        .drop("data_type")
        .withColumnRenamed("table_name", "export_name")
    )


@tidy
def dashboard_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score: str = AGENCY_SCORE,
    views_dir: str | None = None,
) -> DataFrame:
    """Return the cohort size, refusal rate and confusion counts for each dashboard view.

    Also writes each view's means and previous application statuses, and its client's card, measures
    and statuses. ``data_dir`` may be a CSV export, with the views in ``views_dir``.
    """
    applications_df = read_applications(spark, data_dir, score)
    previous_df = read_credit_table(spark, data_dir, PREVIOUS_APPLICATIONS)
    views_df = _read_dashboard_requests(spark, views_dir or data_dir)
    overview_df, detail_tables = cohorts.build_view_tables(
        applications_df, previous_df, views_df, score
    )
    write_tables(detail_tables, resolve_output_dir(spark, data_dir, output_dir))
    return overview_df.select(
        cohorts.VIEW_ID, "total_count", *_COHORT_METRICS, CLIENT_KEY
    )


@tidy
def report_on_run(
    spark: SparkSession, data_dir: str, run_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute view metrics and a threshold sweep from a training run's exported scores.

    Does no training or scoring. Writes the ``dashboard_report`` detail tables and the full sweep.
    """
    if not is_published(spark, run_dir):
        raise FileNotFoundError(f"{run_dir} holds no finished training run")
    export_dir = f"{run_dir}/dashboard"
    applications_df = materialize(
        cohorts.select_cohort_columns(read_applications(spark, export_dir, SCORE))
    )
    previous_df = read_credit_table(spark, export_dir, PREVIOUS_APPLICATIONS)
    overview_df, detail_tables = cohorts.build_view_tables(
        applications_df, previous_df, _read_dashboard_requests(spark, data_dir)
    )
    detail_tables["threshold_sweep"] = threshold_sweep(applications_df, LABEL, SCORE)
    sweep_df = write_tables(
        detail_tables, resolve_output_dir(spark, data_dir, output_dir)
    )["threshold_sweep"]
    metric_exprs = [
        "double(threshold) AS threshold",
        *_COHORT_METRICS,
        f"{f_beta(9)} AS f9",
    ]
    view_metrics_df = overview_df.selectExpr(
        "'view' AS section",
        f"{cohorts.VIEW_ID} AS item_no",
        *metric_exprs,
        CLIENT_KEY,
        SCORE,
    )
    sweep_metrics_df = with_columns(
        sweep_df, cohorts.COHORT_METRICS_FROM_CONFUSION
    ).selectExpr("'sweep' AS section", "bigint(step_no) AS item_no", *metric_exprs)
    return view_metrics_df.unionByName(sweep_metrics_df, allowMissingColumns=True)


@tidy
def published_run_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Train with ``settings``, publish to the ``run`` subdirectory and report on the scores."""
    output_path = resolve_output_dir(spark, data_dir, output_dir)
    train_and_publish(
        read_credit_tables(spark, data_dir), f"{output_path}/run", None, settings
    )
    return report_on_run(spark, data_dir, f"{output_path}/run", output_path)


def threshold_decision(
    spark: SparkSession,
    data_dir: str,
    score: str = AGENCY_SCORE,
    threshold: float = 50.0,
) -> DataFrame:
    """Accept or refuse each application by comparing its score with a percentage threshold."""
    return cohorts.predict_decisions(
        read_applications(spark, data_dir, score), score, threshold
    )


def cohort_members(
    spark: SparkSession,
    data_dir: str,
    gender: str = "F",
    outcome: str = "Refusé",
    car: str = cohorts.ALL,
    realty: str = "Oui",
) -> DataFrame:
    """Select the applications that match four optional filters; 'Tout' disables a filter."""
    cohort_df = cohorts.filter_by_cohort(
        read_applications(spark, data_dir), gender, outcome, car, realty
    )
    return cohort_df.selectExpr(
        CLIENT_KEY, LABEL, "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"
    )


@tidy
def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort size and refusal rate for every combination of filters."""
    return cohorts.add_cohort_counts(
        read_applications(spark, data_dir), cohorts.build_all_cohorts(spark)
    )


def cohort_confusion(
    spark: SparkSession, data_dir: str, score: str = AGENCY_SCORE
) -> DataFrame:
    """Compute the confusion matrix for every cohort at each integer threshold from 0 to 100."""
    cohort_thresholds_df = cohorts.build_all_cohorts(spark).selectExpr(
        "*", "explode(sequence(0, 100)) AS threshold"
    )
    confusion_df = cohorts.compute_confusion_counts(
        read_applications(spark, data_dir, score), cohort_thresholds_df, score
    )
    return with_columns(confusion_df, {"threshold": "int(threshold)"})


@tidy
def cohort_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean amounts and ratios of accepted and refused applications in every cohort."""
    means_df = cohorts.compute_measure_means(read_applications(spark, data_dir))
    return cohorts.get_cohort_class_means(means_df, cohorts.build_all_cohorts(spark))


@tidy
def cohort_history_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of previous application statuses for every cohort."""
    applications_df, previous_df = read_credit_tables(
        spark, data_dir, [APPLICATIONS, PREVIOUS_APPLICATIONS]
    ).values()
    status_counts_df = cohorts.count_previous_statuses(previous_df)
    return cohorts.compute_status_distribution(
        applications_df, status_counts_df, cohorts.build_all_cohorts(spark)
    )


@tidy
def client_lookup(
    spark: SparkSession, data_dir: str, score: str = AGENCY_SCORE
) -> DataFrame:
    """Validate the client id entered in each view and return its outcome, score and attributes."""
    applications_df = read_applications(spark, data_dir, score)
    view_clients_df = cohorts.lookup_view_clients(
        applications_df, _read_dashboard_requests(spark, data_dir), score
    )
    return cohorts.client_cards(view_clients_df, score)


@tidy
def client_vs_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each viewed client's amounts and ratios with the means of the view's cohort."""
    applications_df = read_applications(spark, data_dir)
    view_clients_df = cohorts.lookup_view_clients(
        applications_df, _read_dashboard_requests(spark, data_dir)
    )
    return cohorts.client_measures(
        cohorts.compute_measure_means(applications_df), view_clients_df
    )


@tidy
def client_history_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each viewed client's previous applications by status."""
    applications_df, previous_df = read_credit_tables(
        spark, data_dir, [APPLICATIONS, PREVIOUS_APPLICATIONS]
    ).values()
    view_clients_df = cohorts.lookup_view_clients(
        applications_df, _read_dashboard_requests(spark, data_dir)
    )
    return cohorts.client_history(
        cohorts.count_previous_statuses(previous_df), view_clients_df
    )


def _read_dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_requests")
