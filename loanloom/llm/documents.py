"""Helpers for adding result columns to document DataFrames and taking bounded samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    expr,
    row_number,
    struct,
    xxhash64,
)

from loanloom.functions.sql import quote
from loanloom.operators.joins import lookup_join
from loanloom.sizing import MAX_STATE_ROWS, collect_bounded, get_source_bytes
from loanloom.storage import materialize

ID, TEXT = "doc_id", "text"
TEXT_OR_EMPTY = f"coalesce({TEXT}, '')"
# Identifies rows even with null or duplicate ids. Rows with the same id and text share a key.
ROW_KEY = f"named_struct('id', bigint({ID}), 'text_hash', xxhash64({TEXT_OR_EMPTY}))"

_BYTES_PER_CORE = 4 * 2**20
_SAMPLES_PER_RANGE = 64


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the source files are too small for one split per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if get_source_bytes(df) < num_cores * _BYTES_PER_CORE
        else df
    )


def add_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, overwriting any column with the same name."""
    temp_name = unused_column_name(docs)
    packed_df = docs.withColumn(temp_name, struct_col)
    fields = packed_df.schema[temp_name].dataType.names
    return packed_df.withColumns({name: col(temp_name)[name] for name in fields}).drop(
        temp_name
    )


def join_array_column(
    docs: DataFrame, arrays_df: DataFrame, column_name: str
) -> DataFrame:
    """Left join an array column on ``row_key``, filling unmatched rows with an empty array."""
    temp_name = unused_column_name(docs)
    lookup_df = arrays_df.select(struct("row_key", column_name).alias(temp_name))
    keyed_df = docs.withColumn(f"{temp_name}key", expr(ROW_KEY))
    joined_df = keyed_df.join(
        lookup_df, col(f"{temp_name}key") == col(temp_name)["row_key"], "left"
    )
    filled_df = joined_df.withColumn(
        column_name, coalesce(col(temp_name)[column_name], array())
    )
    return filled_df.drop(temp_name, f"{temp_name}key")


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is not a prefix of any existing column name."""
    name = "_spare"
    while any(column.lower().startswith(name) for column in df.columns):
        name += "_"
    return name


def sample_texts(df: DataFrame, group_col: str, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per group by hash, as (group, text) rows.

    Each group's distinct count gives an approximate hash threshold, so only about twice the sample
    size is materialized, regardless of duplicates. The exact cutoff is then computed from the
    hashes alone, which keeps the texts distributed across all tasks.
    """
    hashed_df = df.selectExpr(quote(group_col), TEXT, f"xxhash64({TEXT}) AS draw")
    counts_df = hashed_df.groupBy(quote(group_col)).agg(
        count_distinct("draw").alias("group_texts")
    )
    is_candidate = f"(draw / pow(2, 64) + 0.5) * group_texts <= {2 * sample_size + 30}"
    candidates_df = materialize(
        lookup_join(hashed_df, counts_df, [group_col]).filter(is_candidate).distinct()
    )
    hash_rank = row_number().over(Window.partitionBy(quote(group_col)).orderBy("draw"))
    ranked_df = (
        candidates_df.select(quote(group_col), "draw")
        .distinct()
        .withColumn("place", hash_rank)
    )
    sampled_df = lookup_join(
        candidates_df,
        ranked_df.filter(f"place <= {sample_size}"),
        [group_col, "draw"],
        "left_semi",
    )
    return sampled_df.select(quote(group_col), TEXT)


def compute_range_boundaries(
    df: DataFrame, sort_cols: Sequence[str], num_ranges: int
) -> list[Row]:
    """Return ascending keys that split ``df`` into at most ``num_ranges`` similar-sized ranges."""
    keys_df = df.select(*sort_cols)
    sample_size = min(num_ranges * _SAMPLES_PER_RANGE, MAX_STATE_ROWS // 4)
    sampled_df = keys_df.filter(
        xxhash64(*sort_cols) % max(1, keys_df.count() // sample_size) == 0
    )
    sample = sorted(collect_bounded(sampled_df.distinct(), "sampled keys"))
    boundary_indices = {len(sample) * i // num_ranges for i in range(1, num_ranges)} - {
        0
    }
    return [sample[index] for index in sorted(boundary_indices)]
