"""Helpers for reading job inputs and resolving output directories."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from loanloom.credit.tables import (
    CreditTables,
    replace_applications,
    drop_unknown_gender,
    with_holdout_split,
)
from loanloom.schemas import APPLICATIONS
from loanloom.sources.tables import read_credit_table, read_credit_tables
from loanloom.storage import new_unique_path, is_same_path

log = logging.getLogger(__name__)


def read_applications(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the applications table with any extra numeric columns, such as an exported score."""
    return read_credit_table(spark, data_dir, APPLICATIONS, extra_columns)


def read_split_tables(spark: SparkSession, data_dir: str) -> CreditTables:
    """Read the seven tables, drop unknown-gender applications and add the fixed holdout split."""
    tables = read_credit_tables(spark, data_dir)
    applications = with_holdout_split(drop_unknown_gender(tables[APPLICATIONS.name]))
    return replace_applications(tables, applications)


def resolve_output_dir(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    """Return ``output_dir`` if set, otherwise a new unique path under the shared directory.

    It must differ from ``data_dir``: outputs overwrite existing tables, and some have the same
    names as the input tables.
    """
    if output_dir and is_same_path(spark, data_dir, output_dir):
        raise ValueError(f"the output folder must not be the input folder {data_dir}")
    output_path = str(output_dir or new_unique_path(spark, "output"))
    log.info("writing to %s", output_path)
    return output_path
