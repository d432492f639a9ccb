"""Ingest delivered CSV files into the seven typed credit tables."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame

from loanloom.functions.sql import literal
from loanloom.functions.text import parse_finite, parse_whole
from loanloom.operators.columns import with_columns
from loanloom.operators.joins import skew_aware_join, lookup_join
from loanloom.schemas import CREDIT_TABLES, TableSpec
from loanloom.sizing import create_local_df, spread
from loanloom.sources.batches import BATCH_ID, BatchedTables
from loanloom.sources.cells import typed_rows
from loanloom.sources.deliveries import (
    FILE_KEYS,
    FILE_STEM,
    field_values_expr,
    extract_headers,
    join_headers,
)
from loanloom.storage import address, materialize, scratch_space

QUARANTINE = "quarantine"
LOADED_FILES = "loaded_files"
# Lineage column holding the full URI of each row's source file.
SOURCE_FILE = "source_file"


class IngestedTables(BatchedTables):
    """Tables populated by ``ingest``. Reads return only the latest load of each source file."""

    def read(self, table_name: str) -> DataFrame:
        """Return the current rows of a credit table (declared columns only) or the quarantine."""
        df = self.versions(table_name)
        if self.next_batch > 1:
            is_superseded = f"{BATCH_ID} < max({BATCH_ID}) OVER (PARTITION BY {SOURCE_FILE}) AS is_old"
            loads_df = self.versions(LOADED_FILES).selectExpr(
                SOURCE_FILE, BATCH_ID, is_superseded
            )
            df = lookup_join(
                df, loads_df.filter("is_old"), [SOURCE_FILE, BATCH_ID], "left_anti"
            )
        return df.drop(SOURCE_FILE, BATCH_ID)


def ingest(lines_df: DataFrame, source_dir: str, target_dir: str) -> IngestedTables:
    """Load the credit files in ``lines_df``, read from ``source_dir``, into ``target_dir``.

    Columns are matched by name. Lines with too many fields or an unparseable number are
    quarantined with a reason. Files are tracked by full URI and content fingerprint, so reloading
    an unchanged file is idempotent and a modified file replaces its previous rows.
    """
    spark = lines_df.sparkSession
    store = IngestedTables(spark, target_dir)
    with scratch_space(spark):
        files_df = _match_credit_files(lines_df, address(spark, source_dir))
        if store.next_batch:
            loaded_df = store.latest(LOADED_FILES, [SOURCE_FILE])
            files_df = files_df.join(
                loaded_df, [SOURCE_FILE, "fingerprint"], "left_anti"
            )
        files_df = materialize(files_df)
        # Parse and validate the lines once; each table then reads only its own partition.
        validated_df = materialize(
            _validate_lines(lines_df, files_df), partition_by="table_name"
        )
        tables = {
            table.name: _select_valid_rows(validated_df, table)
            for table in CREDIT_TABLES
        }
        tables[QUARANTINE] = validated_df.filter("reason IS NOT NULL").drop("cells")
        tables[LOADED_FILES] = files_df.select(SOURCE_FILE, "fingerprint")
        store.append(store.next_batch, tables)
    return store


def _match_credit_files(lines_df: DataFrame, root_uri: str) -> DataFrame:
    """Match files to credit tables by name and find each declared column's index in the header."""
    schemas_df = create_local_df(
        lines_df.sparkSession,
        [
            (table.name, table.columns, list(table.types.values()))
            for table in CREDIT_TABLES
        ],
        "table_name string, columns array<string>, types array<string>",
    )
    root_literal = literal(unquote(root_uri))
    metadata_exprs = {
        "table_name": f"lower({FILE_STEM})",
        SOURCE_FILE: f"concat_ws('/', {root_literal}, nullif(folder, ''), file_name)",
    }
    headers_df = extract_headers(
        lines_df, {"fingerprint": "bit_xor(xxhash64(line_no, line_text))"}
    )
    indices_expr = "transform(columns, name -> int(array_position(header, name)) - 1)"
    matched_df = skew_aware_join(
        with_columns(headers_df, metadata_exprs), schemas_df, ["table_name"]
    )
    return with_columns(matched_df, {"places": indices_expr}).drop("columns")


def _validate_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Parse valid lines into ``cells`` in schema order; keep raw text and a reason for rejects."""
    is_invalid = f"""cell IS NOT NULL AND CASE type
        WHEN 'bigint' THEN {parse_whole("cell")} IS NULL
        WHEN 'double' THEN {parse_finite("cell")} IS NULL
    END"""
    reason_expr = f"""CASE
        WHEN size(fields) > size(header) THEN 'too_many_fields'
        WHEN array_contains(zip_with(cells, types, (cell, type) -> {is_invalid}), TRUE)
            THEN 'bad_number'
    END"""
    records_df = join_headers(spread(lines_df), files_df).filter("line_no > header_no")
    aligned_df = with_columns(records_df, {"cells": field_values_expr("places")})
    return with_columns(aligned_df, {"reason": reason_expr}).selectExpr(
        SOURCE_FILE,
        *FILE_KEYS,
        "line_no",
        "reason",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
        "IF(reason IS NULL, cells, NULL) AS cells",
        "table_name",
    )


def _select_valid_rows(validated_df: DataFrame, table: TableSpec) -> DataFrame:
    valid_df = validated_df.filter(
        f"table_name = {literal(table.name)} AND reason IS NULL"
    )
    return typed_rows(valid_df, table, keep=[SOURCE_FILE]).select(
        *table.columns, SOURCE_FILE
    )
