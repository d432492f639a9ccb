"""Incremental per-client feature aggregation over a payment stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanloom.credit.recipe import INSTALMENT_FEATURES
from loanloom.functions.numeric import finite
from loanloom.operators.aggregates import aggregate
from loanloom.schemas import CLIENT_KEY
from loanloom.sources.batches import BatchedTables
from loanloom.streaming.runner import deduplicate_stream, start

PAYMENT_FEATURES = "payment_features"

_VERSION_COLUMN = "NUM_INSTALMENT_VERSION"


def upsert_payment_features(
    payments: DataFrame, store: BatchedTables, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts features for the clients updated in each micro-batch."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        store.upsert(batch_id, PAYMENT_FEATURES, updates_df, [CLIENT_KEY])

    features = _aggregate_payment_stream(payments)
    store.declare({PAYMENT_FEATURES: features.schema})
    return start(features, store, upsert_batch, "update", interval)


def read_payment_features(store: BatchedTables) -> DataFrame:
    """Return the latest stored features, one row per client."""
    return store.latest(PAYMENT_FEATURES, [CLIENT_KEY])


def _aggregate_payment_stream(payments: DataFrame) -> DataFrame:
    """Compute the batch job's aggregates over a stream, with fixed-size state per client.

    Streaming does not support distinct counts, and collecting a set would grow the state row.
    Instead, schedule versions are deduplicated, unioned in as rows with null amounts, and counted.
    """
    prepared_df = INSTALMENT_FEATURES.prepare(payments).select(
        CLIENT_KEY, *INSTALMENT_FEATURES.spec
    )
    # Adding 0 normalizes -0.0 to 0.0, so both have the same deduplication key.
    versions = prepared_df.selectExpr(CLIENT_KEY, f"{_VERSION_COLUMN} + 0D AS version")
    distinct_versions = deduplicate_stream(versions, versions.columns)
    events = prepared_df.selectExpr("*", "TRUE AS is_payment").unionByName(
        distinct_versions, allowMissingColumns=True
    )
    agg_exprs = {
        name: finite(sql)
        for name, sql in INSTALMENT_FEATURES.numeric_aggregates().items()
    }
    agg_exprs[f"{INSTALMENT_FEATURES.prefix}{_VERSION_COLUMN}_NUNIQUE"] = (
        "count(version)"
    )
    agg_exprs[f"{INSTALMENT_FEATURES.prefix}COUNT"] = "count(is_payment)"
    return aggregate(events, [CLIENT_KEY], agg_exprs)
