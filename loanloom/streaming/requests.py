"""Exactly-once scoring and ingestion of streaming requests."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanloom.credit.scoring import CreditModel
from loanloom.functions.sql import array, literal_array, literal
from loanloom.operators.aggregates import aggregate
from loanloom.operators.joins import union_all
from loanloom.schemas import APPLICATIONS, CREDIT_TABLES, LABEL, REQUEST_KEY
from loanloom.sizing import create_local_df
from loanloom.sources.batches import BatchedTables
from loanloom.sources.bundle_reader import (
    invalid_requests,
    parse_requests,
    partial_requests,
    typed_tables,
)
from loanloom.storage import new_scratch_dir, scratch_space, write_table
from loanloom.streaming.runner import start

RESPONSES = "responses"
INVALID_REQUESTS = "invalid_requests"
PARTIAL_REQUESTS = "partial_requests"


def score_requests(
    requests: DataFrame,
    model_dir: str,
    store: BatchedTables,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each request and append the result to ``responses``. The model is loaded once."""
    model = CreditModel.load(model_dir)
    return _process_requests(
        requests,
        store,
        lambda parsed_df: {RESPONSES: model.answer(parsed_df)},
        interval,
    )


def ingest_requests(
    requests: DataFrame, store: BatchedTables, interval: str | None = None
) -> StreamingQuery:
    """Append each valid request's rows to the seven typed tables."""
    return _process_requests(requests, store, typed_tables, interval)


def count_ingested_rows(store: BatchedTables) -> DataFrame:
    """Return row_count and missing_cells per ingested request and table, including empty tables."""
    zero_counts_df = store.read(APPLICATIONS.name).selectExpr(
        REQUEST_KEY,
        f"explode({literal_array(table.name for table in CREDIT_TABLES)}) AS table_name",
        "0 AS is_row",
        "0 AS gaps",
    )
    count_dfs = [zero_counts_df]
    for table in CREDIT_TABLES:
        null_flags = array(
            f"{column} IS NULL" for column in table.columns if column != LABEL
        )
        count_dfs.append(
            store.read(table.name).selectExpr(
                REQUEST_KEY,
                f"{literal(table.name)} AS table_name",
                "1 AS is_row",
                f"size(array_remove({null_flags}, FALSE)) AS gaps",
            )
        )
    agg_exprs = {"row_count": "sum(is_row)", "missing_cells": "sum(gaps)"}
    return aggregate(union_all(count_dfs), [REQUEST_KEY, "table_name"], agg_exprs)


def _process_requests(
    requests: DataFrame,
    store: BatchedTables,
    transform: Callable[[DataFrame], Mapping[str, DataFrame]],
    interval: str | None,
) -> StreamingQuery:
    """Parse deduplicated requests; store ``transform``'s output and any invalid or partial ones."""

    def build_output_tables(parsed_df: DataFrame) -> dict[str, DataFrame]:
        error_tables = {
            INVALID_REQUESTS: invalid_requests(parsed_df),
            PARTIAL_REQUESTS: partial_requests(parsed_df),
        }
        return {**transform(parsed_df), **error_tables}

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(store.spark):
            path = new_scratch_dir(store.spark)
            schema = write_table(
                parse_requests(batch_df), path, dictionary=False
            ).schema
            # Read with the caller's session, since AQE is disabled in the streaming session.
            parsed_df = store.spark.read.schema(schema).parquet(path)
            store.append(batch_id, build_output_tables(parsed_df))

    deduplicated_df = requests.select(REQUEST_KEY, "body").dropDuplicates([REQUEST_KEY])
    if store.next_batch == 0:
        empty_df = create_local_df(
            store.spark, [], parse_requests(deduplicated_df).schema
        )
        store.declare(
            {name: df.schema for name, df in build_output_tables(empty_df).items()}
        )
    return start(deduplicated_df, store, append_batch, interval=interval)
