"""Distributed row numbering that avoids sorting a whole table or group in one task.

Rows are partitioned into ordered buckets. Each bucket is sorted independently, and its row numbers
are offset by the total size of the preceding buckets.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from loanloom.operators.aggregates import aggregate
from loanloom.operators.joins import skew_aware_join
from loanloom.sizing import collect_bounded, is_small, create_local_df
from loanloom.storage import materialize

BUCKET = "_bucket"


def add_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based bigint row number per group. Intended for a few groups of any size."""
    if is_small(df):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return df.withColumn(output_col, row_number.cast("bigint"))
    # Range boundaries are resampled on every evaluation, so materialize the buckets before use.
    bucketed_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        BUCKET, spark_partition_id()
    )
    return add_bucketed_row_number(
        materialize(bucketed_df), group_cols, [BUCKET], order_by, output_col
    ).drop(BUCKET)


def add_bucketed_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    first: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``bucket_cols`` and then ``order_by``.

    If set, ``first`` limits the rows per group, and buckets past the limit are never shuffled.
    """
    partition_cols = [*group_cols, *bucket_cols]
    bucket_sizes_df = aggregate(df, partition_cols, {"_rows": "count(1)"})
    running_counts: Counter = Counter()
    offsets = []
    for *bucket_key, row_count in sorted(
        collect_bounded(bucket_sizes_df, "buckets"), key=_nulls_last_key
    ):
        group_key = tuple(bucket_key[: len(group_cols)])
        if first is None or running_counts[group_key] < first:
            offsets.append((*bucket_key, running_counts[group_key]))
        running_counts[group_key] += row_count
    offsets_df = create_local_df(df.sparkSession, offsets, bucket_sizes_df.schema)
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    joined_df = skew_aware_join(df, offsets_df, partition_cols, match_nulls=True)
    numbered_df = joined_df.withColumn(output_col, row_number + col("_rows")).drop(
        "_rows"
    )
    return (
        numbered_df if first is None else numbered_df.filter(col(output_col) <= first)
    )


def _nulls_last_key(row: Sequence) -> list[tuple]:
    return [(value is None, value) for value in row]
