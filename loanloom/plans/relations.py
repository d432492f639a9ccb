"""Jobs that join, filter and pad the credit tables and reorder their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.credit.tables import add_client_key, filter_to_applications, pad_history
from loanloom.functions.sql import literal
from loanloom.operators import columns
from loanloom.operators.aggregates import aggregate
from loanloom.operators.joins import union_all
from loanloom.plans.folders import resolve_output_dir
from loanloom.schemas import (
    APPLICATIONS,
    BUREAU,
    CLIENT_KEY,
    BUREAU_KEY,
    HISTORY_TABLES,
    LABEL,
    LOAN_KEY,
    PAYMENTS,
    PREVIOUS_APPLICATIONS,
)
from loanloom.sources.catalog import JoinBuilder
from loanloom.sources.tables import read_credit_table, read_credit_tables
from loanloom.storage import tidy, write_table, write_tables

PAYMENT_OVERVIEW_COLUMNS = """
    SK_ID_CURR_x TARGET NAME_CONTRACT_TYPE_x AMT_CREDIT_x
    SK_ID_PREV NAME_CONTRACT_TYPE_y AMT_CREDIT_y NAME_CONTRACT_STATUS
    SK_ID_CURR_y NUM_INSTALMENT_NUMBER DAYS_ENTRY_PAYMENT AMT_PAYMENT
""".split()


@tidy
def assemble_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join applications, previous applications and payments into one row per payment.

    Returns the overview columns. If ``output_dir`` is set, all columns are written to
    ``assembled.parquet``.
    """
    tables = read_credit_tables(
        spark, data_dir, [APPLICATIONS, PREVIOUS_APPLICATIONS, PAYMENTS]
    )
    builder = JoinBuilder(tables).start(APPLICATIONS.name)
    joined_df = (
        builder.join(PREVIOUS_APPLICATIONS.name, CLIENT_KEY)
        .join(PAYMENTS.name, LOAN_KEY)
        .table
    )
    if output_dir:
        joined_df = write_table(joined_df, f"{output_dir}/assembled.parquet")
    return columns.nullify_non_finite(joined_df.selectExpr(*PAYMENT_OVERVIEW_COLUMNS))


@tidy
def cascade_subset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    where: str = f"{LABEL} = 1",
) -> DataFrame:
    """Write the six history tables, filtered to the applications matching ``where``.

    Returns the row count per table and client.
    """
    tables = read_credit_tables(spark, data_dir)
    filtered_tables = filter_to_applications(
        tables, tables[APPLICATIONS.name].filter(where)
    )
    history_tables = {
        table.name: filtered_tables[table.name] for table in HISTORY_TABLES
    }
    written_tables = add_client_key(
        write_tables(history_tables, resolve_output_dir(spark, data_dir, output_dir))
    )
    keys_df = union_all(
        df.selectExpr(f"{literal(name)} AS table_name", CLIENT_KEY)
        for name, df in written_tables.items()
    )
    return aggregate(keys_df, keys_df.columns, {"row_count": "count(1)"})


@tidy
def pad_missing_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pad and write the bureau and previous application tables.

    Each table gets a placeholder row for every applicant with no records in it.
    """
    tables = read_credit_tables(
        spark, data_dir, [APPLICATIONS, BUREAU, PREVIOUS_APPLICATIONS]
    )
    output_columns = {
        BUREAU.name: (BUREAU_KEY, "CREDIT_ACTIVE"),
        PREVIOUS_APPLICATIONS.name: (LOAN_KEY, "NAME_CONTRACT_STATUS"),
    }
    padded_tables = {
        name: pad_history(tables[name], tables[APPLICATIONS.name], child_key)
        for name, (child_key, _) in output_columns.items()
    }
    written_tables = write_tables(
        padded_tables, resolve_output_dir(spark, data_dir, output_dir)
    )
    return union_all(
        written_tables[name].selectExpr(
            f"{literal(name)} AS table_name",
            CLIENT_KEY,
            f"{child_key} AS child_id",
            f"{status_column} AS status",
            "is_placeholder",
        )
        for name, (child_key, status_column) in output_columns.items()
    )


def move_column(
    spark: SparkSession, data_dir: str, column: str = BUREAU_KEY, position: int = 0
) -> DataFrame:
    """Move a column of the bureau table to ``position``, leaving the data unchanged."""
    return columns.move_column(
        read_credit_table(spark, data_dir, BUREAU), column, position
    )
