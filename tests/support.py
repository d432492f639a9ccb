"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loanloom.schemas import APPLICATIONS, CREDIT_TABLES, TableSpec

NAN, INF = math.nan, math.inf

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}


def get_data_dir(scale: str) -> str:
    """Return the test data directory for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configs, resetting them to their defaults on exit."""
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changed:
            spark.conf.unset(key)


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dictionaries, without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_credit_table(table: TableSpec, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow credit table from partial rows, filling omitted columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_credit_tables(data_dir: Path, **rows: Sequence[Mapping]) -> str:
    """Write all seven credit tables as Parquet. Tables not named in ``rows`` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in CREDIT_TABLES:
        pq.write_table(
            make_credit_table(table, rows.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sorted(_to_tuples(table), key=_sort_key)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-7
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert (
            not pa.types.is_primitive(field.type) or field.type == expected_field.type
        ), field.name
    assert_rows_close(_to_tuples(actual), _to_tuples(expected), tolerance)


def assert_rows_close(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert rows match in any order, with floats within 1e-9 relative or ``tolerance`` absolute."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _is_close(
            row, expected_row, tolerance
        ), f"{row} instead of {expected_row}"


def compute_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC with label 0 as the positive class. Tied pairs count as half."""
    is_pos = np.asarray(labels) == 0
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[is_pos].sum() - is_pos.sum() * (is_pos.sum() + 1) / 2) / (
        is_pos.sum() * (~is_pos).sum()
    )


def impute_and_standardize(values: np.ndarray) -> np.ndarray:
    """Impute missing and infinite values with column medians, then standardize each column."""
    pdf = pd.DataFrame(values).replace([INF, -INF], NAN)
    imputed = pdf.fillna(pdf.dropna(axis=1, how="all").median()).fillna(0).to_numpy()
    stddev = imputed.std(axis=0)
    return (imputed - imputed.mean(axis=0)) / np.where(stddev < 1e-9, INF, stddev)


def load_standardized_applications(
    data_dir: str,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Load the ids, labels and standardized numeric features of all applications, without Spark."""
    pdf = pd.read_parquet(f"{data_dir}/{APPLICATIONS.name}.parquet")
    features = impute_and_standardize(pdf[APPLICATIONS.measures].to_numpy(float))
    return pdf["SK_ID_CURR"].to_numpy(), pdf["TARGET"].to_numpy(), features


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    exact = [(v is not None, v) for v in row if not isinstance(v, (float, list))]
    rounded = [
        (math.isnan(v), float(f"{v:.6g}") if v == v else 0)
        for v in row
        if isinstance(v, float)
    ]
    return [(is_not_null, type(v).__name__, v) for is_not_null, v in exact], rounded


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected
