"""Size checks for broadcasts and for results collected to the driver."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_STATE_ROWS = 1_000_000
SMALL_TABLE_BYTES = 10 * 2**20
SMALL_TABLE_CONFIG_KEY = "spark.loanloom.smallTableBytes"

# Logical plan leaf nodes whose size is known (files and local rows) rather than estimated.
_KNOWN_SIZE_RELATIONS = ("LogicalRelation", "LocalRelation")


def get_source_bytes(df: DataFrame) -> float:
    """Return the total size in bytes of the sources of ``df``, or infinity if any size is unknown.

    The optimizer's output size estimate is not an upper bound, because it assumes that every
    array has one element.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = 0
    for index in range(leaves.size()):
        leaf = leaves.apply(index)
        if leaf.nodeName() not in _KNOWN_SIZE_RELATIONS:
            return math.inf
        total_bytes += int(leaf.stats().sizeInBytes())
    return total_bytes


def is_small(df: DataFrame) -> bool:
    """Return whether the source size of ``df`` is within the session's small-table threshold."""
    threshold = df.sparkSession.conf.get(SMALL_TABLE_CONFIG_KEY, str(SMALL_TABLE_BYTES))
    return get_source_bytes(df) <= int(threshold)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before an expensive operation.

    Large DataFrames already have enough partitions and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if is_small(df) else df


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_STATE_ROWS
) -> list[Row]:
    """Collect ``df``, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of known size from a few local rows, such as fitted state or settings."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
