"""Helpers for reading file streams and committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.session import defaults
from loanloom.sources.batches import BatchedTables

FILES_PER_BATCH = 1000
# Keys can recur at any time, so state is never evicted. RocksDB keeps it off the heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory, limiting the number of files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream of narrow rows whose keys may be heavily skewed."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    # Streaming dropDuplicates has no map-side step, so all of a hot key's rows would go to one task.
    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def start(
    stream: DataFrame,
    store: BatchedTables,
    commit_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``commit_batch`` for each micro-batch not yet in ``store``.

    By default, the query processes the available data and stops. With a trigger ``interval`` such
    as '1 minute', it keeps polling. The checkpoint is stored with the tables, so a restart resumes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= store.next_batch:
            commit_batch(batch_df, batch_id)
        elif batch_id == store.next_batch - 1:
            # Stopped between the sink and checkpoint commits: replay only to advance the state.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the tables in {store.folder} are ahead of their checkpoint"
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with defaults(stream.sparkSession, ROCKSDB_STATE_CONFIG):
        return writer.option(
            "checkpointLocation", f"{store.folder}/_checkpoint"
        ).start()
