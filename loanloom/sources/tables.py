"""Read tables stored in a folder as ``<name>.parquet`` or ``<name>.csv``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql import alias_expressions, quote
from loanloom.operators.columns import require_columns
from loanloom.schemas import CREDIT_TABLES, LABEL, TableSpec
from loanloom.session import parallel_map
from loanloom.sources.csv_tables import read_csv
from loanloom.storage import exists, list_names

_FORMATS = ("parquet", "csv")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether ``folder`` contains a Parquet table with the given name."""
    return exists(spark, f"{folder}/{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table with its stored schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_credit_table(
    spark: SparkSession,
    folder: str,
    table: TableSpec,
    extra_columns: Sequence[str] = (),
    labelled: bool = True,
) -> DataFrame:
    """Read a credit table with its declared schema, followed by ``extra_columns`` as doubles.

    Raises an error if the table or a column is missing. The label column is optional when
    ``labelled`` is false.
    """
    path, file_format = _find_table(spark, folder, table)
    dtypes = {
        **table.types,
        **{name: "double" for name in extra_columns if name not in table.types},
    }
    df = (
        spark.read.parquet(path)
        if file_format == "parquet"
        else read_csv(spark, path, dtypes)
    )
    if not labelled and LABEL not in df.columns:
        dtypes.pop(LABEL, None)
    require_columns(df, dtypes, table.name)
    if df.dtypes == list(dtypes.items()):
        return df
    return df.selectExpr(
        *alias_expressions(
            {c: f"CAST({quote(c)} AS {dtype})" for c, dtype in dtypes.items()}
        )
    )


def read_credit_tables(
    spark: SparkSession,
    folder: str,
    tables: Sequence[TableSpec] = CREDIT_TABLES,
    labelled: bool = True,
) -> dict[str, DataFrame]:
    """Read credit tables in parallel with ``read_credit_table`` and return them keyed by name."""
    dfs = parallel_map(
        spark,
        lambda table: read_credit_table(spark, folder, table, labelled=labelled),
        tables,
    )
    return {table.name: df for table, df in zip(tables, dfs)}


def _find_table(spark: SparkSession, folder: str, table: TableSpec) -> tuple[str, str]:
    """Return a table's path and format, matching its name or export name case-insensitively."""
    if has_table(spark, folder, table.name):
        return f"{folder}/{table.name}.parquet", "parquet"
    entries = {entry.lower(): entry for entry in list_names(spark, folder)}
    for file_format in _FORMATS:
        for name in (table.name, table.export_name):
            if entry := entries.get(f"{name.lower()}.{file_format}"):
                return f"{folder}/{entry}", file_format
    raise FileNotFoundError(
        f"{folder} holds neither {table.name}.parquet nor {table.name}.csv"
    )
