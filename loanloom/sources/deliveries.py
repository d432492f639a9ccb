"""Process folders of delivered CSV files as a single DataFrame of raw lines.

The DataFrame has the columns folder, file_name, line_no and line_text. Each file has its own
header, so there is no common schema; reading raw lines lets one query plan handle any number of
files. Empty lines are skipped, and a file's first non-empty line is its header.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql import is_in, let, literal, alias_expressions
from loanloom.functions.text import split_csv_line, is_decimal, parse_integer
from loanloom.operators.aggregates import aggregate
from loanloom.operators.columns import with_columns, with_exact_names
from loanloom.operators.joins import (
    skew_aware_join,
    lookup_join,
    materialize_unless_small,
)
from loanloom.sizing import collect_bounded, create_local_df
from loanloom.sources.csv_tables import INDEX_COLUMN_MARKER, MISSING_TOKENS
from loanloom.sources.files import CHUNK_BYTES, list_files, read_chunks
from loanloom.storage import materialize

FILE_KEYS = ("folder", "file_name")
IS_CSV = "endswith(lower(file_name), '.csv')"
FILE_STEM = "substring_index(file_name, '.', 1)"

_IS_RECORD = "line_no > header_no AND size(fields) <= size(header)"


def read_lines(
    spark: SparkSession,
    root: str,
    entries: Collection[str] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read the lines of all files under ``root``, optionally limited to top-level ``entries``.

    Files are read regardless of name or extension. ``folder`` is relative to ``root``, and an
    empty file yields one empty line. Large files are read in chunks, with line numbers offset by
    the line counts of the preceding chunks.
    """
    files_df = list_files(spark, root)
    if entries is not None:
        files_df = files_df.filter(is_in("substring_index(path, '/', 1)", entries))
    chunks_df = materialize(read_chunks(files_df, root, chunk_bytes))
    offset_expr = "sum(size) OVER (PARTITION BY path ORDER BY start) - size AS earlier"
    line_counts_df = chunks_df.selectExpr("path", "start", "size(lines) AS size")
    with_offsets_df = lookup_join(
        chunks_df,
        line_counts_df.selectExpr("path", "start", offset_expr),
        ["path", "start"],
    )
    explode_expr = "posexplode(IF(start = 0 AND size(lines) = 0, array(''), lines)) AS (place, line_text)"
    return with_offsets_df.selectExpr(
        "regexp_replace(path, '/?[^/]*$', '') AS folder",
        "substring_index(path, '/', -1) AS file_name",
        "earlier",
        explode_expr,
    ).selectExpr(*FILE_KEYS, "earlier + place + 1 AS line_no", "line_text")


def extract_headers(
    lines_df: DataFrame, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each CSV file's ``header`` fields, their line number and any ``extra_aggs``.

    ``header`` and its line number, ``header_no``, are null for a file with only empty lines.
    """
    non_empty_line_no = "IF(line_text = '', NULL, line_no)"
    header_expr = split_csv_line(f"min_by(line_text, {non_empty_line_no})")
    header_aggs = {"header_no": f"min({non_empty_line_no})", "header": header_expr}
    return aggregate(
        lines_df.filter(IS_CSV), FILE_KEYS, {**header_aggs, **(extra_aggs or {})}
    )


def join_headers(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Join non-empty CSV lines (headers included) to their file's header and parse ``fields``."""
    joined_df = lookup_join(
        lines_df.filter(f"{IS_CSV} AND line_text != ''"), headers_df, FILE_KEYS
    )
    return with_columns(joined_df, {"fields": split_csv_line("line_text")})


def describe_files(lines_df: DataFrame) -> DataFrame:
    """Summarize each file's table name, status, kept and dropped columns, and line counts.

    Lines with more fields than the header count as ``bad_lines``. A non-CSV file has status
    'stray' and causes the CSV files in its folder to be marked 'refused'.
    """
    field_count_expr = (
        f"IF({IS_CSV} AND line_text != '', size({split_csv_line('line_text')}), NULL)"
    )
    field_counts_df = aggregate(
        with_columns(lines_df, {"width": field_count_expr}),
        [*FILE_KEYS, "width"],
        {"lines": "count(1)", "first": "min(struct(line_no, line_text))"},
    )
    files_df = aggregate(
        field_counts_df,
        FILE_KEYS,
        {
            "header": split_csv_line("min(IF(width IS NULL, NULL, first)).line_text"),
            "widths": "collect_list(struct(width, lines))",
        },
    )
    header_expr = "coalesce(header, array())"
    data_columns_expr = f"filter({header_expr}, name -> name != '' AND NOT contains(name, {literal(INDEX_COLUMN_MARKER)}))"
    line_count_template = (
        "aggregate(widths, 0L, (n, w) -> n + IF(w.width {} size(header), w.lines, 0))"
    )
    summary_exprs = {
        "column_names": f"array_join({data_columns_expr}, ',')",
        "dropped_columns": f"size({header_expr}) - size({data_columns_expr})",
        "row_count": f"greatest({line_count_template.format('<=')} - 1, 0)",
        "bad_lines": line_count_template.format(">"),
    }
    rejected_folders_df = (
        lines_df.filter(f"NOT {IS_CSV}")
        .selectExpr("folder", "TRUE AS has_stray")
        .distinct()
    )
    return lookup_join(files_df, rejected_folders_df, ["folder"], "left").selectExpr(
        *FILE_KEYS,
        f"{FILE_STEM} AS table_name",
        f"IF({IS_CSV}, IF(has_stray, 'refused', 'loaded'), 'stray') AS status",
        *alias_expressions(
            {
                name: f"IF(has_stray, NULL, {expr})"
                for name, expr in summary_exprs.items()
            }
        ),
    )


def infer_types(
    lines_df: DataFrame, missing_tokens: Collection[str] = MISSING_TOKENS
) -> DataFrame:
    """Return column_no, column_name, inferred_type and missing_count for each file's columns.

    Uses every data line except those with too many fields. Integer and boolean columns with
    missing values are inferred as 'double' and 'string' respectively.
    """
    cells_df = join_headers(lines_df, extract_headers(lines_df)).selectExpr(
        *FILE_KEYS,
        f"IF({_IS_RECORD}, fields, NULL) AS record",
        "posexplode_outer(header) AS (column_no, column_name)",
    )
    values_df = with_columns(
        cells_df, {"value": field_value_expr("record", "column_no", missing_tokens)}
    )
    return aggregate(
        values_df,
        [*FILE_KEYS, "column_no", "column_name"],
        _type_inference_aggregates("count(record)"),
    )


def parse_table(
    lines_df: DataFrame, missing_tokens: Collection[str] = MISSING_TOKENS
) -> DataFrame:
    """Parse one table's files into a DataFrame, inferring types and dropping index columns.

    Columns are matched across files by name. Lines with too few fields are padded with nulls, and
    lines with too many are dropped.
    """
    headers_df = materialize_unless_small(
        extract_headers(lines_df).filter("header IS NOT NULL")
    )
    column_names, layouts_df = _merge_headers(headers_df)
    records_df = join_headers(
        lines_df, skew_aware_join(headers_df, layouts_df, ["header"])
    ).filter(_IS_RECORD)
    aligned_df = records_df.selectExpr(
        f"{field_values_expr('places', missing_tokens)} AS cells"
    )
    values_df = aligned_df.selectExpr("posexplode_outer(cells) AS (place, value)")
    dtypes_df = aggregate(
        values_df, ["place"], _type_inference_aggregates("count(1)")
    ).drop("missing_count")
    dtypes = dict(collect_bounded(dtypes_df, "columns"))
    cast_exprs = (
        f"CAST(cells[{i}] AS {dtypes.get(i, 'string')})"
        for i in range(len(column_names))
    )
    return with_exact_names(aligned_df.selectExpr(*cast_exprs), column_names)


def field_value_expr(
    fields: str, index: str, missing_tokens: Collection[str] = MISSING_TOKENS
) -> str:
    """Build SQL for the field at ``index``, or null if it is absent or in ``missing_tokens``."""
    field = f"get({fields}, {index})"
    return f"IF({is_in(field, missing_tokens)}, NULL, {field})"


def field_values_expr(
    indices: str, missing_tokens: Collection[str] = MISSING_TOKENS
) -> str:
    """Build SQL that selects a line's ``fields`` by an array of indices, where -1 yields null."""
    values_expr = f"transform({indices}, place -> {field_value_expr('line', 'place', missing_tokens)})"
    return let("line", "fields", values_expr)


def _type_inference_aggregates(row_count_expr: str) -> dict[str, str]:
    """Build aggregates for the type and missing count of ``value``, given a row count aggregate."""
    dtype_expr = f"""CASE
        WHEN {row_count_expr} = 0 THEN 'string'
        WHEN count({parse_integer("value")}) = {row_count_expr} THEN 'bigint'
        WHEN count_if({is_decimal("value")}) = count(value) THEN 'double'
        WHEN count_if(lower(value) IN ('true', 'false')) = {row_count_expr} THEN 'boolean'
        ELSE 'string'
    END"""
    return {
        "inferred_type": dtype_expr,
        "missing_count": f"{row_count_expr} - count(value)",
    }


def _merge_headers(headers_df: DataFrame) -> tuple[list[str], DataFrame]:
    """Return column names in first-seen order and their indices (``places``) per unique header."""
    distinct_headers_df = aggregate(
        headers_df, ["header"], {"file_name": "min(file_name)"}
    )
    indices_by_header = {
        tuple(header): {
            (name, header[:i].count(name)): i for i, name in enumerate(header)
        }
        for header, _ in sorted(
            collect_bounded(distinct_headers_df, "headers"), key=lambda row: row[::-1]
        )
    }
    all_columns = dict.fromkeys(
        column for indices in indices_by_header.values() for column in indices
    )
    data_columns = [
        (name, occurrence)
        for name, occurrence in all_columns
        if name and INDEX_COLUMN_MARKER not in name
    ]
    layouts = [
        (header, [indices.get(c, -1) for c in data_columns])
        for header, indices in indices_by_header.items()
    ]
    schema = "header array<string>, places array<int>"
    return [name for name, _ in data_columns], create_local_df(
        headers_df.sparkSession, layouts, schema
    )
