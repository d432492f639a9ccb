"""Jobs for cataloging, schema inference and ingestion of delivered CSV files.

``data_dir`` either contains the ``csv_lines`` table or is the root of the delivery directories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from loanloom.operators.aggregates import aggregate
from loanloom.operators.profile import column_profile
from loanloom.plans.folders import resolve_output_dir
from loanloom.schemas import CREDIT_TABLES
from loanloom.sources.deliveries import describe_files, infer_types, read_lines
from loanloom.sources.ingestion import QUARANTINE, ingest
from loanloom.sources.tables import has_table, read_table
from loanloom.storage import tidy


@tidy
def load_data_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file as a named table, excluding index columns.

    Directories with unexpected files are rejected. Use ``Catalog`` to read a loaded file by
    directory and table name.
    """
    return describe_files(_read_delivery_lines(spark, data_dir))


@tidy
def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every CSV file from all of its lines."""
    return infer_types(_read_delivery_lines(spark, data_dir))


@tidy
def ingest_credit_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSVs into the seven typed tables, quarantine invalid rows and return column profiles."""
    store = ingest(
        _read_delivery_lines(spark, data_dir),
        data_dir,
        resolve_output_dir(spark, data_dir, output_dir),
    )
    profiles = column_profile(
        {table.name: store.read(table.name) for table in CREDIT_TABLES}
    )
    # Safe to broadcast: at most one row for each of the seven tables.
    rejected_counts = aggregate(
        store.read(QUARANTINE), ["table_name"], {"rejected": "count(1)"}
    )
    return profiles.join(broadcast(rejected_counts), "table_name", "left").selectExpr(
        "table_name",
        "column_name",
        "row_count AS loaded_rows",
        "coalesce(rejected, 0) AS rejected_rows",
        "missing_count",
        "distinct_count",
        "min_value",
        "max_value",
    )


def _read_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    if has_table(spark, data_dir, "csv_lines"):
        return read_table(spark, data_dir, "csv_lines")
    return read_lines(spark, data_dir)
