"""Tests for feature definitions and the feature builder on handcrafted credit histories."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from loanloom.credit.tables import filter_to_applications, pad_history
from loanloom.operators.columns import disambiguate_names
from loanloom.plans import features, features_sql
from loanloom.sources.tables import read_credit_tables
from tests.support import (
    assert_same_rows,
    rows,
    run_duckdb_query,
    write_credit_tables,
)


def make_client_row(key: int, **values) -> dict:
    return {"SK_ID_CURR": key, "SK_ID_PREV": key, "TARGET": 0, **values}


@pytest.mark.parametrize("second", ["Closed", None])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (features.card_status_features, features_sql.CARD_STATUS_STATISTICS),
        (features.bureau_status_shares, features_sql.BUREAU_STATUS_SHARES),
        (features.bureau_balance_features, features_sql.BUREAU_BALANCE_STATISTICS),
        (features.history_category_shares, features_sql.HISTORY_CATEGORY_SHARES),
    ],
    ids=["cards", "clients", "credits", "histories"],
)
def test_category_shares_skip_binary_columns(spark, tmp_path, job, sql, second):
    statuses = list(enumerate(["Active", second, second]))
    history = [
        make_client_row(1, SK_ID_BUREAU=n, STATUS=s, NAME_CONTRACT_STATUS=s)
        for n, s in statuses
    ]
    tables = dict.fromkeys(
        ["bureau", "bureau_balance", "pos_cash_balance", "credit_card_balance"], history
    )
    input_dir = write_credit_tables(tmp_path, **tables)
    assert_same_rows(job(spark, input_dir).toArrow(), run_duckdb_query(sql, input_dir))


def test_history_category_shares_support_high_cardinality(spark, tmp_path):
    credits = [
        make_client_row(1 + n % 2, SK_ID_BUREAU=n, CREDIT_TYPE=f"type {n}")
        for n in range(25_000)
    ]
    shares_df = features.history_category_shares(
        spark, write_credit_tables(tmp_path, bureau=credits)
    )
    credit_type_df = shares_df.filter("startswith(feature, 'BURO_CREDIT_TYPE')")
    assert rows(credit_type_df.groupBy("SK_ID_CURR", "feature_value").count()) == [
        (key, share, 12_500) for key in (1, 2) for share in (0, 1 / 12_500)
    ]


def test_missing_table_or_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="application_train"):
        read_credit_tables(spark, str(tmp_path))
    input_dir = write_credit_tables(tmp_path)
    path = tmp_path / "bureau.parquet"
    pq.write_table(pq.read_table(path).drop_columns("CREDIT_TYPE"), path)
    with pytest.raises(ValueError, match="bureau lacks the columns CREDIT_TYPE"):
        read_credit_tables(spark, input_dir)


def test_filtering_and_padding_are_idempotent(spark, tiny):
    tables = read_credit_tables(spark, tiny)
    applications_df = tables["application_train"]
    selected_df = applications_df.filter("TARGET = 1")
    filtered = filter_to_applications(tables, selected_df)
    assert all(
        df.count() == filtered[name].count()
        for name, df in filter_to_applications(filtered, selected_df).items()
    )
    padded_df = pad_history(tables["bureau"], applications_df, "SK_ID_BUREAU")
    assert padded_df.dtypes[:-1] == tables["bureau"].dtypes
    assert tables["bureau"].count() < padded_df.count()
    assert (
        pad_history(padded_df, applications_df, "SK_ID_BUREAU").count()
        == padded_df.count()
    )
