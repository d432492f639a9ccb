"""Tests for dashboard metrics against hand-computed values for four applications."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.plans import dashboard
from tests.support import assert_rows_close, rows, write_credit_tables

APPLICATION_COLUMNS = (
    """SK_ID_CURR TARGET CODE_GENDER FLAG_OWN_CAR FLAG_OWN_REALTY EXT_SOURCE_2
    AMT_INCOME_TOTAL AMT_CREDIT""".split()
)
APPLICATIONS = [
    (1, 0, "F", "Y", "Y", 0.9, 100.0, 400.0),
    (2, 0, "F", "N", "Y", 0.3, 300.0, 0.0),
    (3, 1, "F", "N", "N", 0.5, 50.0, 100.0),
    (4, 0, "M", "Y", None, 0.1, None, 200.0),
]
PREVIOUS_APPLICATIONS = [
    (1, "Approved"),
    (1, "Refused"),
    (1, "Refused"),
    (3, "Approved"),
    (3, None),
    (9, "Lost"),
]
VIEW_COLUMNS = "view_id gender_option target_option car_option realty_option threshold client_id".split()
VIEWS = [
    (10, "Tout", "Tout", "Tout", "Tout", 50, " +1"),
    (11, "F", "Tout", "Non", "Tout", 51, "4"),
    (12, "M", "Refusé", "Tout", "Tout", 50, "9"),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("dashboard")
    write_credit_tables(
        data_dir,
        application_train=[dict(zip(APPLICATION_COLUMNS, row)) for row in APPLICATIONS],
        previous_application=[
            {"SK_ID_CURR": c, "NAME_CONTRACT_STATUS": s}
            for c, s in PREVIOUS_APPLICATIONS
        ],
    )
    views = pa.Table.from_pylist([dict(zip(VIEW_COLUMNS, row)) for row in VIEWS])
    pq.write_table(views, data_dir / "dashboard_requests.parquet")
    overview_df = dashboard.dashboard_report(
        spark, str(data_dir), str(data_dir / "out")
    )
    detail_dfs = {
        path.stem: spark.read.parquet(str(path))
        for path in (data_dir / "out").iterdir()
    }
    return {"overview": overview_df, **detail_dfs}


def test_refused_non_defaulter_counts_as_false_positive(report):
    assert rows(
        report["overview"], "view_id", "tn", "fp", "fn", "tp", "refused_pct"
    ) == [
        (10, 1, 2, 1, 0, 25.0),
        (11, 0, 1, 0, 1, 50.0),
        (12, 0, 0, 0, 0, None),
    ]


def test_means_ignore_nulls_and_division_by_zero(report):
    measure_filter = "measure_name IN ('AMT_INCOME_TOTAL', 'INCOME_CREDIT_PERC')"
    columns = ("view_id", "measure_name", "accepted_mean", "refused_mean")
    expected = [
        (10, "AMT_INCOME_TOTAL", 200.0, 50.0, 100.0),
        (10, "INCOME_CREDIT_PERC", 0.25, 0.5, 0.25),
        (11, "AMT_INCOME_TOTAL", 300.0, 50.0, None),
        (11, "INCOME_CREDIT_PERC", None, 0.5, None),
    ]
    assert (
        rows(report["client_measures"].filter(measure_filter), *columns, "client_value")
        == expected
    )
    means = rows(report["view_means"].filter(measure_filter), *columns)
    assert means == [row[:4] for row in expected] + [
        (12, row[1], None, None) for row in expected[:2]
    ]


def test_history_counts_non_null_statuses_of_cohort_members(report):
    columns = ("view_id", "NAME_CONTRACT_STATUS", "status_count")
    assert_rows_close(
        rows(report["view_history"], *columns, "status_share"),
        [(10, "Approved", 2, 0.5), (10, "Refused", 2, 0.5), (11, "Approved", 1, 1.0)],
    )
    assert rows(report["client_history"], *columns, "rank_no") == [
        (10, "Approved", 1, 2),
        (10, "Refused", 2, 1),
        (11, None, 0, 1),
    ]


def test_client_card_includes_client_outside_cohort(report):
    assert rows(report["client_cards"]) == [
        (10, "found", 1, 0.9, "Accepté", "Accepté", "Femme", "Oui", "Oui"),
        (11, "found", 4, 0.1, "Accepté", "Refusé", "Homme", "Oui", None),
        (12, "unknown", None, None, None, None, None, None, None),
    ]


def test_report_requires_finished_training_run(spark, tiny, tmp_path):
    with pytest.raises(FileNotFoundError, match="no finished training run"):
        dashboard.report_on_run(spark, tiny, str(tmp_path))
