"""Reference bundle parser based on ``json``, and synthetic edge-case bundles for tests."""

from __future__ import annotations

import json
import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanloom.schemas import CREDIT_TABLES, TableSpec
from tests.support import NAN

_NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def load(body: str | None) -> object:
    """Parse a JSON body, reading unquoted NaN as ``None``. Return ``None`` for invalid JSON."""
    try:
        return json.loads(
            body, parse_float=Decimal, parse_constant={"NaN": None}.__getitem__
        )
    except (TypeError, ValueError, KeyError):
        return None


def number(value: object) -> Decimal | None:
    """Parse a number or numeric string as a ``Decimal``. Return ``None`` if it is not numeric."""
    return Decimal(str(value)) if _NUMBER_PATTERN.fullmatch(str(value)) else None


def get_validation_status(body: str | None) -> str:
    """Return the first validation error for a request body, or ``"ok"`` if it is valid."""
    bundle = load(body)
    if not isinstance(bundle, dict):
        return "malformed"
    if not all(
        isinstance(bundle.get(table.bundle_key), dict) for table in CREDIT_TABLES
    ):
        return "missing_table"
    columns = [
        (bundle[table.bundle_key].get(name), dtype)
        for table in CREDIT_TABLES
        for name, dtype in table.types.items()
        if name != "TARGET"
    ]
    if not all(isinstance(cells, dict) for cells, _ in columns):
        return "missing_column"
    if not all(
        _is_castable(value, dtype)
        for cells, dtype in columns
        for value in cells.values()
    ):
        return "bad_value"
    first_id = next(iter(bundle["application.csv"]["SK_ID_CURR"].values()), None)
    return "no_application" if first_id in (None, "NaN") else "ok"


def parse_table_rows(body: str, table: TableSpec) -> dict[str, dict]:
    """Return one table's rows from a valid bundle, keyed by row label."""
    columns = load(body)[table.bundle_key]
    rows_by_label: dict[str, dict] = {}
    for name, dtype in table.types.items():
        cells = columns.get(name)
        for label, value in cells.items() if isinstance(cells, dict) else ():
            rows_by_label.setdefault(label, dict.fromkeys(table.columns))[name] = (
                _cast_value(value, dtype)
            )
    return rows_by_label


def _is_castable(value: object, dtype: str) -> bool:
    if dtype == "string" or value in (None, "NaN"):
        return True
    parsed = number(value)
    return parsed is not None and (
        dtype == "double" or -(2**63) <= parsed == int(parsed) < 2**63
    )


def _cast_value(value: object, dtype: str) -> object:
    if dtype == "string":
        compact_json = json.dumps(value, separators=(",", ":"), default=float)
        return value if isinstance(value, str | None) else compact_json
    parsed = number(value)
    return (
        None if parsed is None else int(parsed) if dtype == "bigint" else float(parsed)
    )


def make_bundle(**overrides: object) -> dict:
    """Build a minimal valid bundle, then apply the per-table column ``overrides``."""
    tables = {
        table.name: {name: {} for name in table.columns} for table in CREDIT_TABLES
    }
    tables["application_train"]["SK_ID_CURR"] = {"0": 1}
    for name, columns in overrides.items():
        tables[name] = tables[name] | columns if isinstance(columns, dict) else columns
    return {table.bundle_key: tables[table.name] for table in CREDIT_TABLES}


def make_edge_case_bodies() -> list[str | None]:
    """Build request bodies with passing and failing cases for every validation rule."""
    valid_body = json.dumps(make_bundle())
    bodies = [
        None,
        "",
        "null",
        "[]",
        '"{}"',
        "{}",
        f"[{valid_body}]",
        valid_body[:-1],
        f" \n{valid_body}\t",
    ]
    bodies += [
        valid_body + suffix
        for suffix in (" x", valid_body, f",{valid_body}", "]", "}", ',{"_seal":1}]')
    ]
    bodies += [
        valid_body.replace('"0": 1', cell)
        for cell in ("'0': 1", '"0": 01', '"0": 1,', '"0": -NaN')
    ]
    numeric_cases = (
        "3.0000000000000001",
        "1e-400",
        "1e400",
        f"{2**63 - 1}.0",
        f"{2**53 + 1}.0",
        "-1E2",
    )
    for column in ("CNT_CHILDREN", "AMT_CREDIT"):
        template = json.dumps(
            make_bundle(application_train={column: {"0": "?"}}) | {"note": ": 1e1,"}
        )
        bodies += [
            template.replace(placeholder, literal)
            for literal in numeric_cases
            for placeholder in ("?", '"?"')
        ]
    applications = [
        {"SK_ID_CURR": cells}
        for cells in (
            {},
            {"0": None, "1": 2},
            {"0": NAN},
            {"9": 5, "1": None, "0": 6},
            {"0": "7"},
        )
    ]
    applications += [
        {"CNT_CHILDREN": {"0": v}} for v in (3.0, "3e0", 3.5, 2**63, -(2**63), True, "")
    ]
    applications += [
        {"AMT_CREDIT": {"0": v}} for v in ("1.5", " 1", [1], {}, float("inf"), 1e-320)
    ]
    applications += [{"AMT_CREDIT": cells} for cells in (None, [], "{}", 1)]
    applications += [
        {"TARGET": cells} for cells in (None, "x", {"0": "yes"}, {"0": 1, "4": "0"})
    ]
    statuses = ["NaN", NAN, 'a "NaN", \\', "é\n😀", "", 0, True, {"a": [1, None]}]
    bundles = [make_bundle(application_train=columns) for columns in applications]
    bundles += [make_bundle(bureau=table) for table in (None, [], "{}")]
    bundles += [
        make_bundle(
            bureau_balance={
                "STATUS": dict(enumerate(statuses)),
                "MONTHS_BALANCE": {"3": -1, "x": 2},
            }
        ),
        make_bundle(bureau={"note": [1, {"SK_ID_CURR": "x"}]})
        | {"_seal": "x", "Bureau.csv": 1},
    ]
    return bodies + [json.dumps(bundle) for bundle in bundles]


def write_requests(path: Path, requests: list[tuple[int, str | None]]) -> None:
    """Write (request id, body) pairs as one Parquet file."""
    schema = pa.schema(
        {"request_id": pa.int64(), "sent_at": pa.timestamp("us"), "body": pa.string()}
    )
    rows = [
        {"request_id": request_id, "sent_at": datetime(2030, 1, 1), "body": body}
        for request_id, body in requests
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
