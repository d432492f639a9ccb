"""Serialize each applicant's rows from all seven tables as a JSON bundle."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.numeric import finite
from loanloom.functions.sql import literal_array, literal, alias_expressions
from loanloom.operators.aggregates import aggregate
from loanloom.operators.joins import skew_aware_join, semi_join_parents, union_all
from loanloom.operators.matrices import CHUNK_ROWS, SMALL_BATCH_CONFIG
from loanloom.schemas import (
    APPLICATIONS,
    CLIENT_KEY,
    CREDIT_TABLES,
    HISTORY_TABLES,
    TableSpec,
)
from loanloom.session import defaults
from loanloom.storage import (
    list_names,
    materialize,
    move_file,
    new_scratch_dir,
    scratch_space,
)

ROWS_PER_DOCUMENT = 20_000
# Limit file size because a compressed file is read by a single task.
DOCUMENTS_PER_FILE = 10_000

_TAB = literal("\t")
_FIRST_COLUMN_PATTERN = literal(r'":\{"\w++":\{([^}]*+)')
_NULL_CELL_PATTERN = literal('":null(?<=[0-9]":null)')
_SINGLE_PART_EXPRS = ("1L AS parts", "0L AS part")
_IS_APPLICATION = f"table_no = {CREDIT_TABLES.index(APPLICATIONS)}"


def to_bundles(
    tables: Mapping[str, DataFrame], rows_per_document: int = ROWS_PER_DOCUMENT
) -> DataFrame:
    """Build a JSON ``document`` for each application. Every table must include the client key.

    A client with more than ``rows_per_document`` rows is split into documents of about that size.
    Each repeats the application and includes ``"part": {"number": i, "of": n}``.
    """
    return _assemble_documents(
        _pieces(_assign_document_parts(_serialize_rows(tables), rows_per_document))
    )


def to_unsplit_bundles(
    tables: Mapping[str, DataFrame], rows_per_part: int = ROWS_PER_DOCUMENT
) -> DataFrame:
    """Build exactly one ``document`` per application, regardless of history size.

    Intended for a small number of applications. Tasks sort and serialize parts of about
    ``rows_per_part`` rows; only the serialized text is concatenated.
    """
    parts_df = _pieces(
        _assign_document_parts(materialize(_serialize_rows(tables)), rows_per_part)
    )
    sorted_parts_expr = f"sort_array(collect_list(struct(part, {', '.join(t.name for t in CREDIT_TABLES)})))"
    concat_exprs = {
        table.name: f"""transform(sequence(0, {len(table.columns) - 1}),
            j -> array_join(transform(pieces, piece -> nullif(piece.{table.name}[j], '')), ','))"""
        for table in HISTORY_TABLES
    }
    concat_exprs[APPLICATIONS.name] = f"pieces[0].{APPLICATIONS.name}"
    grouped_df = aggregate(parts_df, [CLIENT_KEY], {"pieces": sorted_parts_expr})
    return _assemble_documents(
        grouped_df.selectExpr(
            CLIENT_KEY, *_SINGLE_PART_EXPRS, *alias_expressions(concat_exprs)
        )
    )


def write_bundle_lines(
    bundles_df: DataFrame, path: str, compression: str = "gzip"
) -> None:
    """Write the documents as JSON Lines, overwriting any existing export."""
    writer = bundles_df.select("document").write.option(
        "maxRecordsPerFile", DOCUMENTS_PER_FILE
    )
    with defaults(bundles_df.sparkSession, SMALL_BATCH_CONFIG):
        writer.mode("overwrite").text(path, compression)


def write_bundle_files(bundles_df: DataFrame, root: str) -> None:
    """Write each document to ``<root>/<folder>/data.json``, overwriting any existing file.

    Intended for a small number of documents.
    """
    spark = bundles_df.sparkSession
    with scratch_space(spark):
        staging_dir = new_scratch_dir(spark, parent=root)
        bundles_df.select("folder", "document").write.partitionBy("folder").text(
            staging_dir
        )
        for entry in list_names(spark, staging_dir):
            if folder := entry.partition("folder=")[2]:
                [part_file] = list_names(spark, f"{staging_dir}/{entry}")
                move_file(
                    spark,
                    f"{staging_dir}/{entry}/{part_file}",
                    f"{root}/{folder}/data.json",
                )


def count_exported_rows(spark: SparkSession, path: str) -> DataFrame:
    """Count each client's rows per history table and null cells in ``write_bundle_lines`` output.

    Uses pattern matching instead of parsing the JSON. Every pattern contains an unescaped quote
    and a colon, which can only match the end of a key. Assumes each table's first column holds
    integers.
    """
    application_expr = f"substring_index(value, {literal(json.dumps(HISTORY_TABLES[0].bundle_key) + ':')}, 1)"
    matches_df = spark.read.text(path).selectExpr(
        f"regexp_extract_all(value, {_FIRST_COLUMN_PATTERN}) AS firsts",
        f"regexp_count({application_expr}, {_NULL_CELL_PATTERN}) AS in_application",
        f"regexp_count(value, {_NULL_CELL_PATTERN}) AS in_all",
    )
    first_columns = {
        table: f"firsts[{table_no}]" for table_no, table in enumerate(CREDIT_TABLES)
    }
    counts_df = matches_df.selectExpr(
        f"try_cast(substring_index({first_columns[APPLICATIONS]}, ':', -1) AS bigint) AS {CLIENT_KEY}",
        *alias_expressions(
            {
                table.name: f"regexp_count({first_columns[table]}, ':')"
                for table in HISTORY_TABLES
            }
        ),
        "in_application",
        "in_all",
    )
    row_count_exprs = {table.name: f"sum({table.name})" for table in HISTORY_TABLES}
    null_count_expr = "max(in_application) + sum(in_all - in_application)"
    return aggregate(
        counts_df, [CLIENT_KEY], {**row_count_exprs, "missing_cells": null_count_expr}
    )


def _serialize_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all tables into one DataFrame of client key, ``table_no`` and serialized ``cells``.

    ``cells`` is a string of tab-separated JSON values, far cheaper to shuffle than an array.
    """
    return union_all(
        tables[table.name].selectExpr(
            CLIENT_KEY,
            f"{table_no} AS table_no",
            f"concat_ws({_TAB}, {', '.join(starmap(_json_value_expr, table.types.items()))}) AS cells",
        )
        for table_no, table in enumerate(CREDIT_TABLES)
    )


def _pieces(df: DataFrame) -> DataFrame:
    """Return one row per client and part, with each table serialized by ``_serialize_columns``."""
    collect_exprs = {
        table.name: f"collect_list(cells) FILTER (WHERE table_no = {table_no})"
        for table_no, table in enumerate(CREDIT_TABLES)
    }
    parts_df = aggregate(df, [CLIENT_KEY, "part", "parts"], collect_exprs)
    sorted_df = parts_df.filter(f"size({APPLICATIONS.name}) > 0").selectExpr(
        CLIENT_KEY,
        "part",
        "parts",
        *alias_expressions({name: f"sort_array({name})" for name in collect_exprs}),
    )
    layouts = {
        table.name: (len(table.columns), table is APPLICATIONS)
        for table in CREDIT_TABLES
    }

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(CHUNK_ROWS):
                tables = [
                    _serialize_columns(chunk, name, *layout)
                    for name, layout in layouts.items()
                ]
                yield pa.record_batch(
                    [*chunk.columns[: -len(tables)], *tables], chunk.column_names
                )

    key_ddl = sorted_df.drop(*layouts).schema.toDDL()
    return sorted_df.mapInArrow(
        serialize_batches,
        ", ".join([key_ddl, *(f"{t} array<string>" for t in layouts)]),
    )


def _assemble_documents(parts_df: DataFrame) -> DataFrame:
    part_metadata_expr = """IF(parts > 1, concat('"part":{"number":', part + 1, ',"of":', parts, '}'), NULL)"""
    members = ", ".join([*map(_json_table_expr, CREDIT_TABLES), part_metadata_expr])
    return parts_df.selectExpr(
        CLIENT_KEY, f"concat('{{', concat_ws(',', {members}), '}}') AS document"
    )


def _assign_document_parts(df: DataFrame, rows_per_document: int) -> DataFrame:
    """Add ``parts`` (the client's document count) and ``part`` (the row's document index)."""
    part_counts_df = aggregate(
        df, [CLIENT_KEY], {"parts": f"ceil(count(1) / {rows_per_document})"}
    )
    large_clients_df = materialize(part_counts_df.filter("parts > 1"))
    # Unlike an inner join, a semi join is pushed down to the scans, ahead of serialization.
    large_client_rows_df = semi_join_parents(df, large_clients_df, [CLIENT_KEY])
    # Row IDs spread even duplicate rows across parts. Materialize them, as a retry may change them.
    numbered_df = skew_aware_join(
        large_client_rows_df, large_clients_df, [CLIENT_KEY]
    ).selectExpr("*", "monotonically_increasing_id() AS serial")
    part_expr = f"IF({_IS_APPLICATION}, sequence(0, parts - 1), array(pmod(xxhash64(serial), parts)))"
    multipart_df = (
        materialize(numbered_df)
        .selectExpr("*", f"explode({part_expr}) AS part")
        .drop("serial")
    )
    single_part_df = skew_aware_join(df, large_clients_df, [CLIENT_KEY], "left_anti")
    return single_part_df.selectExpr("*", *_SINGLE_PART_EXPRS).union(multipart_df)


def _json_value_expr(column: str, kind: str) -> str:
    if kind == "string":
        # ``to_json`` needs a complex type, so wrap the string in an array and trim the brackets.
        return f"btrim(to_json(array({column})), '[]')"
    return f"coalesce(string({finite(column) if kind == 'double' else column}), 'null')"


def _serialize_columns(
    batch: pa.RecordBatch, table_name: str, num_columns: int, is_repeated: bool
) -> pa.Array:
    """Serialize each column of ``table_name`` as ``label:value`` pairs, per document part.

    Row labels are unique across a client's parts, unless the table ``is_repeated`` in every part.
    """
    row_counts = batch[table_name].value_lengths().to_numpy()
    offsets = np.append(0, row_counts.cumsum())
    parent_indices = np.arange(len(batch)).repeat(row_counts)
    labels = np.arange(len(parent_indices)) - offsets[parent_indices]
    if not is_repeated:
        labels = (
            labels * batch["parts"].to_numpy()[parent_indices]
            + batch["part"].to_numpy()[parent_indices]
        )
    keys = pc.binary_join_element_wise('"', pa.array(labels).cast(pa.string()), '"', "")
    cells = pc.split_pattern(
        batch[table_name].flatten().cast(pa.string()), "\t"
    ).flatten()
    columns = []
    for column_index in range(num_columns):
        values = cells.take(np.arange(column_index, len(cells), num_columns))
        members = pa.ListArray.from_arrays(
            offsets, pc.binary_join_element_wise(keys, values, ":")
        )
        columns.append(pc.binary_join(members, ","))
    indices_by_part = (
        np.arange(num_columns * len(batch)).reshape(num_columns, -1).T.ravel()
    )
    serialized = pa.concat_arrays(columns).take(indices_by_part)
    return pa.ListArray.from_arrays(np.arange(len(batch) + 1) * num_columns, serialized)


def _json_table_expr(table: TableSpec) -> str:
    """Build SQL that formats ``_serialize_columns`` output as ``"key":{column:{label:value}}``."""
    prefixes = literal_array(f"{json.dumps(name)}:{{" for name in table.columns)
    columns_expr = f"zip_with({prefixes}, {table.name}, (name, cells) -> concat(name, cells, '}}'))"
    key = literal(json.dumps(table.bundle_key))
    return f"concat({key}, ':{{', array_join({columns_expr}, ','), '}}')"
