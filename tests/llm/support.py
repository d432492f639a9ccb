"""Helpers for building small test corpora. All texts, addresses and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.sizing import create_local_df

DOCUMENTS_DDL = "doc_id bigint, text string"
EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t ",
    "!!! 123",
    "one",
    "Two  spaces,\ttab,\r\nline end \n\n and\xa0no-break\u2003spaces. ",
    "ΣΊΣΥΦΟΣ İstanbul straße e\u0301 ǅ \ufeffmark \x00 \x1c \x85",
    "漢字かな交じり文。😀 emoji 👩\u200d👩\u200d👧 don't we'll 3.14",
    "before \n <|endoftext|> after<|startoftext|><|ENDOFTEXT|> a</w>",
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_local_df(spark, list(enumerate(texts)), DOCUMENTS_DDL)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a random word sequence unique to the seed."""
    rng = random.Random(seed)
    letters = (
        rng.choices("ghiklmnoprstuw", k=rng.randint(3, 8)) for _ in range(num_words)
    )
    return " ".join(map("".join, letters))


def make_dirty_documents(
    spark: SparkSession, text: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Create documents with duplicate rows, a null ID, a null text and conflicting column names."""
    columns = (*extra_columns, "_spare", "_SPARE_key", "row_key", "id", "odd.name")
    rows = [(1, text), (1, text), (None, text), (1, None)]
    return create_local_df(spark, rows, DOCUMENTS_DDL).selectExpr(
        "*", *(f"'x' AS `{name}`" for name in columns)
    )


def collect_by_id(df: DataFrame, column: str) -> dict:
    """Collect a column into a dict keyed by doc_id, converting structs to tuples."""
    table = df.selectExpr("doc_id", f"{column} AS value").toArrow()
    return dict(
        zip(
            table["doc_id"].to_pylist(),
            map(_struct_to_tuple, table["value"].to_pylist()),
        )
    )


def _struct_to_tuple(value: object) -> object:
    if isinstance(value, list):
        return list(map(_struct_to_tuple, value))
    return tuple(value.values()) if isinstance(value, dict) else value
