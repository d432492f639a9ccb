"""Parquet tables written incrementally in numbered batches, with exactly-once semantics.

Each batch is written to the ``batch_id=<n>`` partition of every table, then committed by replacing
a small progress file. Readers only see batches up to the last committed one, so an interrupted
write is never visible and a retry overwrites the same partitions.

A writer only deletes superseded partitions that it wrote itself. Those left by earlier runs are
never read again after compaction; ``superseded`` lists them for external cleanup.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.functions.sql import quote
from loanloom.session import parallel_map
from loanloom.sizing import create_local_df
from loanloom.storage import (
    exists,
    list_names,
    move_file,
    read_json,
    delete_dir,
    write_json,
)

BATCH_ID = "batch_id"


class BatchedTables:
    """Tables at ``<folder>/<name>`` that are committed together. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._progress_file = f"{folder}/_progress.json"
        self._written: dict[str, int] = {}

    @property
    def next_batch(self) -> int:
        """The ID following the last committed batch, or 0 if none has been committed."""
        return self._progress()["last"] + 1

    def declare(self, schemas: Mapping[str, StructType]) -> None:
        """Register schemas so that the tables can be read as empty before their first batch."""
        if not exists(self.spark, self._progress_file):
            self._record(0, -1, schemas)

    def append(self, batch_id: int, tables: Mapping[str, DataFrame]) -> None:
        """Append a batch of rows to each table."""
        self._commit(batch_id, tables, self._progress()["first"])

    def upsert(
        self,
        batch_id: int,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        merge_every: int = 16,
    ) -> None:
        """Upsert rows by key into the folder's only table; read the result with ``latest``.

        Each batch writes only its own rows. Every ``merge_every`` batches the table is compacted
        into a full snapshot, so readers never scan more batches than that. Compacted batches are
        retained until the next compaction because in-flight reads may still need them.
        """
        progress = self._progress()
        if progress["last"] - progress["first"] + 1 < merge_every:
            self.append(batch_id, {name: rows})
        else:
            updates_df = rows.selectExpr("*", f"{batch_id}L AS {BATCH_ID}")
            merged_df = _get_latest_records(
                self.versions(name).unionByName(updates_df), keys
            )
            self._commit(batch_id, {name: merged_df}, first=batch_id)
            for path in [
                p
                for p, written_batch_id in self._written.items()
                if written_batch_id < progress["first"]
            ]:
                delete_dir(self.spark, path)
                del self._written[path]

    def read(self, name: str) -> DataFrame:
        """Return all committed rows of a table."""
        return self.versions(name).drop(BATCH_ID)

    def latest(self, name: str, keys: Sequence[str]) -> DataFrame:
        """Return the most recently committed row for each key."""
        return _get_latest_records(self.versions(name), keys)

    def versions(self, name: str) -> DataFrame:
        """Return all committed rows of a table, including the ``batch_id`` partition column."""
        progress = self._progress()
        if name not in progress["schemas"]:
            raise KeyError(f"{self.folder} has no table {name}")
        schema = StructType.fromJson(progress["schemas"][name]).add(BATCH_ID, "long")
        if progress["last"] < 0:
            return create_local_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        return df.filter(
            f"{BATCH_ID} BETWEEN {progress['first']} AND {progress['last']}"
        )

    def superseded(self, name: str) -> list[str]:
        """List a table's partition paths that were superseded by compaction but not yet deleted."""
        table_path = f"{self.folder}/{name}"
        first_batch_id = self._progress()["first"]
        batch_ids = (
            entry.partition(f"{BATCH_ID}=")[2]
            for entry in list_names(self.spark, table_path)
        )
        return [
            f"{table_path}/{BATCH_ID}={batch_id}"
            for batch_id in batch_ids
            if batch_id and int(batch_id) < first_batch_id
        ]

    def _progress(self) -> dict:
        if exists(self.spark, self._progress_file):
            return read_json(self.spark, self._progress_file)
        return {"first": 0, "last": -1, "schemas": {}}

    def _commit(
        self, batch_id: int, tables: Mapping[str, DataFrame], first: int
    ) -> None:
        dfs_by_path = {
            f"{self.folder}/{name}/{BATCH_ID}={batch_id}": df
            for name, df in tables.items()
        }
        parallel_map(
            self.spark,
            lambda path: dfs_by_path[path].write.parquet(path, "overwrite"),
            dfs_by_path,
        )
        self._written.update(dict.fromkeys(dfs_by_path, batch_id))
        self._record(first, batch_id, {name: df.schema for name, df in tables.items()})

    def _record(self, first: int, last: int, schemas: Mapping[str, StructType]) -> None:
        json_schemas = {name: schema.jsonValue() for name, schema in schemas.items()}
        temp_path = f"{self._progress_file}.pending"
        write_json(
            self.spark,
            temp_path,
            {"first": first, "last": last, "schemas": json_schemas},
        )
        move_file(self.spark, temp_path, self._progress_file)


def _get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quote, keys))} ORDER BY {BATCH_ID} DESC)"
    return (
        rows.selectExpr("*", f"{row_number_expr} AS _age")
        .filter("_age = 1")
        .drop("_age", BATCH_ID)
    )
