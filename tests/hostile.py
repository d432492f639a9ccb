"""Generate a deliberately corrupted copy of the sample dataset using synthetic edge cases."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanloom.schemas import CREDIT_TABLES
from tests.support import INF, NAN

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "xna",
    "XNA ",
    "NA",
    "NaN",
    "Tout",
    'say "no", twice',
    "it's `a`.b\\c",
    "${env:HOME}",
    "two\nlines\r\nand\ra return",
    "[é]",
    "￿",
    "😀",
]
EDGE_CASE_DOUBLES = [None, NAN, INF, -INF, 0.0, -0.0, -1.5, 365243.0]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 64,
    [1.0],
    [1.0, 2.0],
    [NAN] * 64,
    [None, 1.0, INF],
]
EDGE_CASE_CLIENT_IDS = [
    None,
    "",
    " \t",
    "+",
    "-0",
    "1e7",
    "٣",
    "9" * 40,
    "0" * 300 + "{}",
    "\t+{}\n",
    "{} 1",
]

_NON_NULL_COLUMNS = {"SK_ID_CURR", "SK_ID_BUREAU", "SK_ID_PREV", "TARGET", "goods_id"}
_BINARY_CATEGORY_COLUMNS = {
    "FLAG_OWN_CAR",
    "EMERGENCYSTATE_MODE",
    "FLAG_LAST_APPL_PER_CONTRACT",
}
_TABLES_ALLOWING_DUPLICATES = {
    "bureau_balance",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
}


def write_edge_case_copy(source_dir: str, output_dir: Path) -> str:
    """Write a copy of the dataset with edge cases injected and return its directory."""
    rng = random.Random(7)
    credit_table_names = [table.name for table in CREDIT_TABLES]
    other_table_names = [
        "financed_goods",
        "image_files",
        "embeddings",
        "dashboard_requests",
    ]
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet")
        for name in credit_table_names + other_table_names
    }
    rows = {name: table.to_pylist() for name, table in tables.items()}
    hot_client_id = next(
        row["SK_ID_CURR"] for row in rows["application_train"] if row["TARGET"]
    )

    for name in [*credit_table_names, "financed_goods"]:
        for row in rows[name]:
            _inject_edge_cases(row, tables[name].schema, rng)
            if (
                name != "application_train"
                and "SK_ID_CURR" in row
                and rng.random() < 1 / 3
            ):
                row["SK_ID_CURR"] = hot_client_id
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows[name] += rows[name][:1] * (len(rows[name]) // 2)
    for row, vector in zip(rows["embeddings"][::9], EDGE_CASE_VECTORS * 3):
        row.update(embedding=vector, label=rng.choice([None, 99, row["label"]]))
    for row, id_template in zip(rows["dashboard_requests"], EDGE_CASE_CLIENT_IDS * 2):
        row.update(
            client_id=id_template and id_template.format(hot_client_id),
            threshold=rng.choice([-200, 0, 29, 57, 101, 10**12]),
            gender_option=rng.choice(["Tout", "F", "xna", "nobody"]),
            car_option=rng.choice(["Oui", "oui", ""]),
        )
    for row, length in zip(rows["image_files"], (0, 8, 32, 33)):
        row["content"] = row["content"][:length]

    for name, table in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows[name], table.schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _inject_edge_cases(row: dict, schema: pa.Schema, rng: random.Random) -> None:
    values_by_type = {
        pa.string(): EDGE_CASE_TEXTS,
        pa.float64(): EDGE_CASE_DOUBLES,
        pa.int64(): [None, 0, 365243],
    }
    for field in schema:
        if (
            field.name not in _NON_NULL_COLUMNS | _BINARY_CATEGORY_COLUMNS
            and rng.random() < 0.06
        ):
            row[field.name] = rng.choice(values_by_type[field.type])
