"""Streaming jobs that watch a directory for new Parquet files and resume from their checkpoint.

Each job processes the available files and exits, or keeps running if given a trigger ``interval``
such as '1 minute'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.credit.scoring import all_outcomes
from loanloom.schemas import PAYMENTS, REQUESTS_DDL
from loanloom.sources.batches import BatchedTables
from loanloom.streaming import payments, requests
from loanloom.streaming.runner import FILES_PER_BATCH, read_parquet_stream


def stream_payment_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each client's payment features into a stored table and return that table."""
    store = BatchedTables(spark, output_dir)
    stream = read_parquet_stream(spark, data_dir, PAYMENTS.ddl, files_per_batch)
    payments.upsert_payment_features(stream, store, interval).awaitTermination()
    return payments.read_payment_features(store)


def ingest_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each valid request once into seven typed tables; count its rows and nulls in each."""
    store = BatchedTables(spark, output_dir)
    stream = read_parquet_stream(spark, data_dir, REQUESTS_DDL, files_per_batch)
    requests.ingest_requests(stream, store, interval).awaitTermination()
    return requests.count_ingested_rows(store)


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Score each request once with a saved model and return all results so far."""
    store = BatchedTables(spark, output_dir)
    stream = read_parquet_stream(spark, data_dir, REQUESTS_DDL, files_per_batch)
    requests.score_requests(stream, model_dir, store, interval).awaitTermination()
    return all_outcomes(
        store.read(requests.RESPONSES), store.read(requests.INVALID_REQUESTS)
    )
