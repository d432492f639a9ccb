"""Tests for CSV ingestion from line tables and directories, checked against Python's ``csv``."""

from __future__ import annotations

import csv
import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.plans import deliveries
from loanloom.schemas import CREDIT_TABLES
from loanloom.sources.catalog import JoinBuilder, Catalog
from loanloom.sources.deliveries import read_lines
from loanloom.sources.ingestion import IngestedTables, ingest
from loanloom.sources.tables import read_table
from tests.plain_bundles import number
from tests.support import assert_rows_close, read_rows, rows

NULL_MARKERS = {None, "", "NA", "N/A", "NaN", "nan", "NULL", "null"}

# Synthetic files with deliberate data quality issues.
MESSY_CSV_FILES = {
    ("odd + é", "types.v1.CSV"): [
        "",
        ',Unnamed: 0,whole,gappy,real,flag,some flag,"a ""b"", c",none,huge,whole',
        '0,0,+1,1,1e3,TRUE,true,"x,y",NA,9223372036854775808,a',
        "",
        '1,1,-2,"",.5,false,, 1,null,1,b',
        "2,2,3,3,3,False",
        "3,3,x,x,x,x,x,x,x,x,x,",
    ],
    ("odd + é", "header only.csv"): ["a,b"],
    ("odd + é", "blank.csv"): ["", ""],
    ("odd + é", "nothing.csv"): [""],
    ("odd + é", "Bureau_Balance.csv"): [
        "STATUS,extra,SK_ID_BUREAU,MONTHS_BALANCE",
        'XNA,x,1,"-2.0"',
        'XNA,x,1,"-2.0"',
        '"NA",x,1e1',
        " ",
        "C,x,1.5,0",
        "C,x, 1,0",
        "C,x,1,0,",
        "STATUS,extra,SK_ID_BUREAU,MONTHS_BALANCE",
    ],
    ("odd + é", "Bureau_Balance.late.csv"): ["SK_ID_BUREAU", "7"],
    ("spoiled", "installments_payments.csv"): [
        "AMT_PAYMENT,amt_instalment",
        "1e999,1",
        "inf,1",
        "-0.0,x",
    ],
    ("spoiled", "notes.txt"): ["a,b"],
    ("hidden stray", "_notes.txt"): ["a,b"],
    ("hidden stray", "table.csv"): ["a", "1"],
    ("_hidden", "_extra.csv"): ["a", "1"],
    ("_hidden", ".dotted.csv"): ["a", "1"],
    ("_hidden", "bureau.csv"): ["SK_ID_BUREAU", "8"],
}


@pytest.fixture(scope="module")
def files(given) -> dict[tuple[str, str], list[str]]:
    lines_by_file = defaultdict(list)
    for row in sorted(read_rows(given, "csv_lines"), key=lambda row: row["line_no"]):
        lines_by_file[row["folder"], row["file_name"]].append(row["line_text"])
    return lines_by_file | MESSY_CSV_FILES


@pytest.fixture(scope="module")
def as_lines(files, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("lines")
    columns = ["folder", "file_name", "line_no", "line_text"]
    lines = [
        dict(zip(columns, (*file, *line)))
        for file in files
        for line in enumerate(files[file], 1)
    ]
    pq.write_table(pa.Table.from_pylist(lines[::-1]), data_dir / "csv_lines.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def as_folders(files, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("folders")
    for (folder, name), lines in files.items():
        (root / folder).mkdir(exist_ok=True)
        content = "" if lines == [""] else "".join(f"{line}\r\n" for line in lines)
        (root / folder / name).write_text(content, newline="")
    return str(root)


@pytest.fixture(params=["as_lines", "as_folders"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def parse_csv_lines(lines: list[str]) -> tuple[list[str], list[list], int]:
    """Return the header, valid rows padded with ``None``, and the count with too many fields."""
    header, *records = list(csv.reader(filter(None, lines))) or [[]]
    valid_records = [
        r + [None] * (len(header) - len(r)) for r in records if len(r) <= len(header)
    ]
    return header, valid_records, len(records) - len(valid_records)


def is_csv(file_name: str) -> bool:
    return file_name.lower().endswith(".csv")


def test_chunked_file_read_matches_line_table(spark, as_lines, as_folders):
    lines_df = read_lines(spark, as_folders, chunk_bytes=700)
    assert rows(lines_df) == rows(read_table(spark, as_lines, "csv_lines"))


def test_lists_files_with_status_and_shape(spark, files, source):
    rejected_folders = {folder for folder, name in files if not is_csv(name)}
    expected = []
    for (folder, name), lines in files.items():
        header, records, malformed_count = parse_csv_lines(lines)
        named_columns = [
            column for column in header if column and "Unnamed" not in column
        ]
        summary = (
            "loaded",
            ",".join(named_columns),
            len(header) - len(named_columns),
            len(records),
            malformed_count,
        )
        if folder in rejected_folders:
            summary = ("refused" if is_csv(name) else "stray", None, None, None, None)
        expected.append((folder, name, name.split(".")[0], *summary))
    assert rows(deliveries.load_data_folders(spark, source)) == sorted(expected)


def infer_column_type(values: list) -> str:
    non_null = [value for value in values if value not in NULL_MARKERS]
    is_complete = values and non_null == values
    if is_complete and all(
        re.fullmatch(r"[+-]?\d+", v) and -(2**63) <= int(v) < 2**63 for v in non_null
    ):
        return "bigint"
    if values and all(number(value) is not None for value in non_null):
        return "double"
    return (
        "boolean"
        if is_complete and {v.lower() for v in non_null} <= {"true", "false"}
        else "string"
    )


def test_types_are_inferred_from_all_lines(spark, files, source):
    expected = []
    for file, lines in files.items():
        header, records, _ = parse_csv_lines(lines if is_csv(file[1]) else [])
        for index, column in enumerate(header):
            values = [record[index] for record in records]
            expected.append(
                (
                    *file,
                    index,
                    column,
                    infer_column_type(values),
                    sum(v in NULL_MARKERS for v in values),
                )
            )
    assert rows(deliveries.infer_csv_schema(spark, source)) == sorted(expected)


def cast_field(field: str | None, dtype: str) -> object:
    if field in NULL_MARKERS or dtype == "string":
        return None if field in NULL_MARKERS else field
    value = number(field)
    if (
        value is None
        or not math.isfinite(value)
        or dtype == "bigint"
        and value != int(value)
    ):
        raise ValueError(field)
    return int(value) if dtype == "bigint" else float(value)


def loaded(files: dict, table) -> tuple[list[tuple], int]:
    valid_rows, rejected_count = [], 0
    for (_, name), lines in files.items():
        if is_csv(name) and name.lower().split(".")[0] == table.name:
            header, records, malformed_count = parse_csv_lines(lines)
            rejected_count += malformed_count
            for fields in (dict(zip(header, record)) for record in records):
                try:
                    valid_rows.append(
                        tuple(
                            cast_field(fields.get(column), dtype)
                            for column, dtype in table.types.items()
                        )
                    )
                except ValueError:
                    rejected_count += 1
    return valid_rows, rejected_count


def test_ingestion_casts_valid_rows_and_quarantines_invalid_rows(
    spark, files, source, tmp_path
):
    summary = rows(deliveries.ingest_credit_csv(spark, source, str(tmp_path)))
    store = IngestedTables(spark, str(tmp_path))
    expected = []
    for table in CREDIT_TABLES:
        valid_rows, rejected_count = loaded(files, table)
        assert store.read(table.name).dtypes == list(table.types.items())
        assert Counter(rows(store.read(table.name))) == Counter(valid_rows)
        for index, (column, dtype) in enumerate(table.types.items()):
            values = [row[index] for row in valid_rows if row[index] is not None]
            min_max = [
                float(agg(values)) if values and dtype != "string" else None
                for agg in (min, max)
            ]
            counts = (
                len(valid_rows),
                rejected_count,
                len(valid_rows) - len(values),
                len(set(values)),
            )
            expected.append((table.name, column, *counts, *min_max))
    assert_rows_close(summary, expected)
    quarantine_df = store.read("quarantine").filter("folder = 'odd + é'")
    lines = MESSY_CSV_FILES["odd + é", "Bureau_Balance.csv"]
    reasons = {6: "bad_number", 7: "bad_number", 8: "too_many_fields", 9: "bad_number"}
    assert rows(quarantine_df, "line_no", "reason", "line_text") == [
        (line_no, reason, lines[line_no - 1]) for line_no, reason in reasons.items()
    ]


def test_incremental_ingestion_loads_only_new_files(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "tables")
    landing_dir.mkdir()
    for name, bureau_id in {
        "bureau_balance.csv": 1,
        "bureau_balance.more.csv": 2,
    }.items():
        (landing_dir / name).write_text(f"SK_ID_BUREAU\n{bureau_id}\noops\n")
        deliveries.ingest_credit_csv(spark, str(landing_dir), output_dir)
    summary_df = deliveries.ingest_credit_csv(spark, str(landing_dir), output_dir)
    assert summary_df.count() == 218
    assert rows(summary_df.filter("distinct_count > 0")) == [
        ("bureau_balance", "SK_ID_BUREAU", 2, 2, 0, 2, 1.0, 2.0)
    ]


def test_ingestion_tracks_files_by_full_path_and_replaces_modified_files(
    spark, tmp_path
):
    landing_dir = tmp_path / "inbox"

    def write_and_ingest(month: str, content: str, root: str) -> tuple[list[int], int]:
        (landing_dir / month).mkdir(parents=True, exist_ok=True)
        (landing_dir / month / "bureau_balance.csv").write_text(content)
        store = ingest(
            read_lines(spark, str(landing_dir / root)),
            str(landing_dir / root),
            f"{tmp_path}/out",
        )
        id_rows = rows(store.read("bureau_balance"), "SK_ID_BUREAU")
        return [bureau_id for (bureau_id,) in id_rows], store.read("quarantine").count()

    assert write_and_ingest(
        "jan é", "\ufeffSK_ID_BUREAU\n1\n2\noops", root="jan é"
    ) == ([1, 2], 1)
    assert write_and_ingest("feb é", "SK_ID_BUREAU\n3\n", root="feb é") == (
        [1, 2, 3],
        1,
    )
    assert write_and_ingest("jan é", "SK_ID_BUREAU\n1\n7\n", root="") == ([1, 3, 7], 0)
    assert write_and_ingest("feb é", "", root="") == ([1, 7], 0)


@pytest.fixture(params=["lines", "folder"])
def open_catalog(request, spark, as_lines, as_folders):
    if request.param == "lines":
        return lambda folder: Catalog.of_lines(
            read_table(spark, as_lines, "csv_lines"), folder
        )
    return lambda folder: Catalog.of_folder(spark, f"{as_folders}/{folder}")


def test_catalog_returns_typed_tables_by_name(open_catalog):
    catalog = open_catalog("odd + é")
    assert list(catalog) == [
        "Bureau_Balance",
        "blank",
        "header only",
        "nothing",
        "types",
    ]
    assert catalog["types"].columns[-4:] == ['a "b", c', "none", "huge", "whole~2"]
    assert rows(catalog["types"], "whole", "gappy", "flag", "`some flag`") == [
        (-2, None, False, None),
        (1, 1.0, True, "true"),
        (3, 3.0, False, None),
    ]
    assert catalog["nothing"].columns == [] and catalog["header only"].count() == 0
    assert len(rows(catalog["Bureau_Balance"])) == 8
    with pytest.raises(KeyError, match="no table 'bureau'"):
        catalog["bureau"]


def test_unexpected_file_raises_with_file_name(open_catalog):
    with pytest.raises(ValueError, match="notes.txt"):
        open_catalog("spoiled")


def test_unsupported_extension_raises(spark, as_folders):
    with pytest.raises(ValueError, match="cannot read .doc"):
        Catalog.of_folder(spark, as_folders, "doc")


def test_join_builder_preserves_all_columns_and_requires_main_table(spark, tiny):
    builder = JoinBuilder(Catalog.of_folder(spark, tiny, "parquet"))
    joined = builder.start("application_train").join(
        "previous_application", "SK_ID_CURR"
    )
    assert (
        len(set(joined.join("installments_payments", "SK_ID_PREV").table.columns))
        == 165
    )
    with pytest.raises(RuntimeError, match="main table"):
        builder.join("bureau", "SK_ID_CURR")
    with pytest.raises(KeyError):
        joined.join("unknown", "SK_ID_CURR")
