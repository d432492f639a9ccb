"""Jobs that encode, impute, scale and drop columns using transformers fitted on training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.credit.tables import filter_training_rows, drop_unknown_gender
from loanloom.functions.sql import array, literal_array
from loanloom.ml.encoding import (
    CategoryCodes,
    CategoryEncoder,
    one_hot_encode_long,
    build_vocabulary,
)
from loanloom.ml.preparation import Imputer, LogScale, SparseColumnFinder, Standardizer
from loanloom.operators.columns import FEATURES, assemble_features
from loanloom.plans.folders import resolve_output_dir, read_applications
from loanloom.schemas import (
    APPLICATIONS,
    BUREAU,
    CLIENT_KEY,
    BUREAU_KEY,
    HISTORY_TABLES,
    LABEL,
)
from loanloom.sizing import create_local_df
from loanloom.sources.tables import read_credit_table, read_credit_tables
from loanloom.storage import tidy, write_table

ATTRIBUTES = [
    column for column in APPLICATIONS.columns if column not in (CLIENT_KEY, LABEL)
]


@tidy
def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each string column's categories and encoding, and save them as ``vocabulary.parquet``."""
    vocabulary = build_vocabulary(
        read_credit_tables(spark, data_dir), [table.name for table in HISTORY_TABLES]
    )
    return write_table(
        vocabulary,
        f"{resolve_output_dir(spark, data_dir, output_dir)}/vocabulary.parquet",
    )


@tidy
def binary_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode two-category columns as 0/1 in long format, flagging values unseen in training.

    If ``output_dir`` is set, also writes ``encoded.parquet`` with those columns encoded in place.
    """
    applications = read_applications(spark, data_dir)
    model = _encode(applications, CategoryEncoder(binary_only=True), output_dir)
    columns = model.binary_columns
    encoded_df = applications.selectExpr(
        CLIENT_KEY,
        f"{literal_array(columns)} AS column_name",
        f"CAST({array(map(model.binary_code, columns))} AS array<double>) AS code",
        f"CAST({array(map(model.is_unseen, columns))} AS array<boolean>) AS unseen",
    )
    return encoded_df.selectExpr(
        CLIENT_KEY, "inline(arrays_zip(column_name, code, unseen))"
    )


@tidy
def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode non-binary categorical columns in long format, using training categories.

    If ``output_dir`` is set, also writes the full encoded wide table as ``encoded.parquet``.
    """
    applications = read_applications(spark, data_dir)
    if output_dir:
        _encode(applications, CategoryEncoder(), output_dir)
    return one_hot_encode_long(
        applications,
        filter_training_rows(drop_unknown_gender(applications)),
        CLIENT_KEY,
    )


@tidy
def impute_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values with training medians and modes, saved as ``fill_values``.

    Returns the numeric columns as one array. If ``output_dir`` is set, also writes them as
    separate columns to ``filled.parquet``.
    """
    applications = read_applications(spark, data_dir)
    model = Imputer(ATTRIBUTES).fit(filter_training_rows(applications))
    model.save(f"{resolve_output_dir(spark, data_dir, output_dir)}/fill_values")
    imputed_df = _write_if_requested(
        model.transform(applications), output_dir, "filled"
    )
    assembled_df = assemble_features(
        imputed_df,
        APPLICATIONS.measures,
        keep=[CLIENT_KEY, LABEL, *APPLICATIONS.text_columns],
    )
    return assembled_df.withColumnRenamed(FEATURES, "numeric_values")


def standardize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize each numeric column using training statistics, saved as ``scales``.

    Returns the numeric columns as one array. If ``output_dir`` is set, also writes them as
    separate columns to ``scaled.parquet``.
    """
    applications = read_applications(spark, data_dir)
    model = Standardizer(APPLICATIONS.measures).fit(filter_training_rows(applications))
    model.save(f"{resolve_output_dir(spark, data_dir, output_dir)}/scales")
    scaled_df = _write_if_requested(model.transform(applications), output_dir, "scaled")
    return assemble_features(scaled_df, APPLICATIONS.measures, keep=[CLIENT_KEY])


def drop_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: float = 0.6,
) -> DataFrame:
    """Report each column's missing rate in the training data and whether it exceeds ``limit``.

    If ``output_dir`` is set, also writes all applications to ``dense.parquet``, dropping the
    columns that exceed the limit.
    """
    applications = read_applications(spark, data_dir)
    model = SparseColumnFinder(limit, ATTRIBUTES).fit(
        filter_training_rows(applications)
    )
    _write_if_requested(model.transform(applications), output_dir, "dense")
    dropped_columns = set(model.dropped)
    rows = [
        (name, rate, name in dropped_columns)
        for name, rate in model.missing_rates.items()
    ]
    return create_local_df(
        spark, rows, "column_name string, missing_rate double, dropped boolean"
    )


def log_transform(spark: SparkSession, data_dir: str, floor: float = 0.01) -> DataFrame:
    """Log-transform the skewed amount columns of the bureau table."""
    amount_columns = [column for column in BUREAU.columns if column.startswith("AMT_")]
    bureau = read_credit_table(spark, data_dir, BUREAU).selectExpr(
        BUREAU_KEY, *amount_columns
    )
    return LogScale(amount_columns, floor).transform(bureau)


def _encode(
    applications: DataFrame, encoder: CategoryEncoder, output_dir: str | None
) -> CategoryCodes:
    model = encoder.fit(filter_training_rows(drop_unknown_gender(applications)))
    if output_dir:
        model.save(f"{output_dir}/codes")
        write_table(model.transform(applications), f"{output_dir}/encoded.parquet")
    return model


def _write_if_requested(
    table: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    return write_table(table, f"{output_dir}/{name}.parquet") if output_dir else table
