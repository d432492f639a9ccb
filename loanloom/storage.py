"""Hadoop file system utilities and durable storage for intermediate results.

Intermediate results are stored under ``spark.checkpoint.dir``, so they survive executor loss.
"""

from __future__ import annotations

import atexit
import functools
import json
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from loanloom.session import parallel_map

_ROOT_LOCK = threading.Lock()
_SCRATCH_PATHS: ContextVar[list[str]] = ContextVar("scratch")


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _ROOT_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_temp_root(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_temp_root(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="loanloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_unique_path(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the shared root."""
    return (
        f"{(parent or get_shared_root(spark)).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate results created within this context."""
    scratch_paths: list[str] = []
    token = _SCRATCH_PATHS.set(scratch_paths)
    try:
        yield
    finally:
        _SCRATCH_PATHS.reset(token)
        for path in scratch_paths:
            delete_dir(spark, path)


def tidy[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a step to delete any of its intermediate results that its output does not read.

    Cleanup of the rest is deferred to the enclosing step or ``scratch_space``.
    """

    @functools.wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_space(SparkSession.active()):
            result = step(*args, **kwargs)
            scratch_paths = _SCRATCH_PATHS.get()
            source_paths = _get_source_paths(result)
            referenced = [
                path
                for path in scratch_paths
                if any(_is_in_scratch_dir(source, path) for source in source_paths)
            ]
            scratch_paths[:] = [
                path for path in scratch_paths if path not in referenced
            ]
        _SCRATCH_PATHS.get([]).extend(referenced)
        return result

    return wrapper


def _get_source_paths(df: DataFrame) -> set[str]:
    """Return the directory, file and checkpoint paths read by the plan and its subqueries."""
    plan = df._jdf.queryExecution().analyzed()
    paths = set()
    for subplan in (plan, *_items(plan.subqueriesAll())):
        for leaf in _items(subplan.collectLeaves()):
            if leaf.nodeName() == "LogicalRelation":
                paths.update(
                    root.toString() for root in _get_root_paths(leaf.relation())
                )
            elif leaf.nodeName() == "LogicalRDD":
                paths.update(_items(leaf.rdd().getCheckpointFile().toList()))
    return paths


def _get_root_paths(relation) -> list:
    is_file_based = relation.getClass().getSimpleName() == "HadoopFsRelation"
    return _items(relation.location().rootPaths()) if is_file_based else []


def _items(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def _is_in_scratch_dir(source: str, scratch_dir: str) -> bool:
    # A scratch directory's basename is unique, so it matches however the path is qualified.
    return scratch_dir.rpartition("/")[2] in source.split("/")


def new_scratch_dir(spark: SparkSession, parent: str | None = None) -> str:
    """Return a new directory path, to be cleaned up by the enclosing ``scratch_space``, if any."""
    scratch_dir = new_unique_path(spark, "scratch", parent)
    _SCRATCH_PATHS.get([]).append(scratch_dir)
    return scratch_dir


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table to truncate its lineage and provide size statistics."""
    return write_table(
        df, new_scratch_dir(df.sparkSession), partition_by, dictionary=False
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve partitions and row order and provide no size statistics.

    Rows are serialized whole, which suits long arrays that Parquet would encode per element.
    """
    get_shared_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _SCRATCH_PATHS.get([]).append(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def checkpoint_rdd(spark: SparkSession, rdd: RDD) -> None:
    """Checkpoint an RDD in place to truncate its lineage. Call before any job uses the RDD."""
    get_shared_root(spark)
    rdd.checkpoint()
    rdd.count()
    _SCRATCH_PATHS.get([]).append(rdd.getCheckpointFile())


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, dictionary: bool = True
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a DataFrame that reads it.

    Disabling ``dictionary`` encoding nearly halves the write time for computed doubles.
    """
    writer = df.write.option("parquet.enable.dictionary", dictionary)
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the tables to ``<output_dir>/<name>.parquet`` in parallel and read them back."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = parallel_map(
        spark,
        lambda name: write_table(tables[name], f"{output_dir}/{name}.parquet"),
        tables,
    )
    return dict(zip(tables, written_dfs))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small single-line JSON document, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    (first_fs, first_path), (second_fs, second_path) = _resolve_hadoop_path(
        spark, first
    ), _resolve_hadoop_path(spark, second)
    return first_fs.makeQualified(first_path).equals(
        second_fs.makeQualified(second_path)
    )


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def address(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI, which resolves the same on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(directory)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within one file system, creating parent directories and overwriting ``target``."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(hadoop.Path(source), target_path, options)


def delete_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory, which the caller must have created during this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
