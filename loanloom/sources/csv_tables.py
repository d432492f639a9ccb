"""Read and write tables as CSV with a header, using Spark's built-in CSV data source."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql import array, literal_array, is_in, quote
from loanloom.functions.text import parse_finite, parse_whole
from loanloom.operators.columns import nullify_non_finite, with_columns
from loanloom.session import parallel_map
from loanloom.sizing import collect_bounded
from loanloom.storage import exists, read_json, write_json

log = logging.getLogger(__name__)

# Tokens that represent a missing value in source files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")
# A leftover index column has an empty name or one that contains this marker.
INDEX_COLUMN_MARKER = "Unnamed"
# Limit file size because a multiline CSV file is not splittable and is read by a single task.
ROWS_PER_FILE = 1_000_000

_BASE_CSV_OPTIONS = {"header": "true", "escape": '"'}
_LOSSLESS_CSV_OPTIONS = {
    **_BASE_CSV_OPTIONS,
    "multiLine": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_SCHEMA_FILE = "_schema.json"
_PARSERS = {"bigint": parse_whole, "double": parse_finite}


def write_csv_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each table as part files under ``<folder>/<name>.csv`` and return the reloaded tables.

    Non-finite numbers and empty strings become null; all other values round-trip unchanged. An
    existing export with the same name is overwritten.
    """
    spark = next(iter(tables.values())).sparkSession

    def export_table(name: str) -> DataFrame:
        df = nullify_non_finite(tables[name])
        path = f"{folder}/{name}.csv"
        writer = df.write.options(
            **_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
        )
        writer.csv(path, mode="overwrite")
        write_json(spark, f"{path}/{_SCHEMA_FILE}", df.dtypes)
        return read_csv(spark, path)

    return dict(zip(tables, parallel_map(spark, export_table, tables)))


def is_export(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` was written by ``write_csv_tables``."""
    return exists(spark, f"{path}/{_SCHEMA_FILE}")


def read_csv(
    spark: SparkSession,
    path: str,
    dtypes: Mapping[str, str] | None = None,
    missing_tokens: Collection[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read a CSV file, or a folder of part files with identical headers.

    Output of ``write_csv_tables`` is read with its sidecar schema. For any other file, index
    columns are dropped, ``missing_tokens`` become null, and columns are strings unless listed in
    ``dtypes``. Unparseable values also become null, and numeric parse errors are counted in a
    logged warning.
    """
    if is_export(spark, path):
        columns = read_json(spark, f"{path}/{_SCHEMA_FILE}")
        schema = ", ".join(f"{quote(name)} {dtype}" for name, dtype in columns)
        return spark.read.options(**_LOSSLESS_CSV_OPTIONS).csv(path, schema)
    raw_df = drop_index_columns(spark.read.options(**_BASE_CSV_OPTIONS).csv(path))
    cast_exprs = {}
    for name in raw_df.columns:
        field, dtype = quote(name), (dtypes or {}).get(name, "string")
        value_expr = (
            _PARSERS[dtype](field)
            if dtype in _PARSERS
            else f"try_cast({field} AS {dtype})"
        )
        cast_exprs[name] = f"IF({is_in(field, missing_tokens)}, NULL, {value_expr})"
    if parse_errors := _count_parse_errors(raw_df, dtypes or {}, missing_tokens):
        log.warning(
            "unreadable values in %s are taken as missing: %s", path, parse_errors
        )
    return with_columns(raw_df, cast_exprs)


def _count_parse_errors(
    raw_df: DataFrame, dtypes: Mapping[str, str], missing_tokens: Collection[str]
) -> dict[str, int]:
    """Count the non-missing values in each numeric column that fail to parse as its type."""
    numeric_columns = [name for name in raw_df.columns if dtypes.get(name) in _PARSERS]
    if not numeric_columns:
        return {}
    cells_df = raw_df.selectExpr(
        f"posexplode_outer({array(map(quote, numeric_columns))}) AS (place, cell)"
    )
    cases = " ".join(
        f"WHEN '{dtype}' THEN {parse('cell')} IS NULL"
        for dtype, parse in _PARSERS.items()
    )
    is_invalid = f"CASE {literal_array(dtypes[name] for name in numeric_columns)}[place] {cases} END"
    invalid_df = cells_df.filter(
        f"NOT {is_in('cell', missing_tokens)} AND cell IS NOT NULL AND {is_invalid}"
    )
    error_counts = sorted(
        collect_bounded(invalid_df.groupBy("place").count(), "columns")
    )
    return {numeric_columns[index]: count for index, count in error_counts}


def drop_index_columns(df: DataFrame) -> DataFrame:
    """Drop leftover index columns, including unnamed ones that Spark auto-named (e.g. ``_c0``)."""
    return df.drop(
        *(
            c
            for c in df.columns
            if INDEX_COLUMN_MARKER in c or re.fullmatch(r"(_c\d+)?", c)
        )
    )
