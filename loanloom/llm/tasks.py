"""Shared helpers for Python tasks: per-worker model caching, size-limited batches and file I/O."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.llm.documents import TEXT_OR_EMPTY, add_struct_fields
from loanloom.sources.files import resolve_uri

SLICE_BYTES = 4 * 2**20
_ROWS_PER_BATCH = 512
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def cache_per_worker[Source, Built](
    spark: SparkSession, build: Callable[[Source], Built], source: Source
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a loader that tasks call to get ``build(source)``.

    ``source`` must be plain data of bounded size. The result is cached in the broadcast value, so
    each Python worker builds it once and releases it when it moves to another job.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def load() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
            del cache["source"]
        return cache["built"]

    return load


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of at most ``SLICE_BYTES``; an oversized value gets its own slice.

    Workers are reused across tasks, so unused Arrow memory is released to the OS after each slice.
    """
    stack = [(0, len(values))] if len(values) else []
    while stack:
        start, stop = stack.pop()
        if stop - start == 1 or values[start:stop].nbytes <= SLICE_BYTES:
            yield slice(start, stop)
            pa.default_memory_pool().release_unused()
        else:
            stack += [((start + stop) // 2, stop), (start, (start + stop) // 2)]


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-limited slices of its input.

    Also sets a small Arrow batch size limit on the session unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 3 * SLICE_BYTES // 2)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch)
        )

    return arrow_udf(run, return_type)


def text_analysis_column(
    load_analyzer: Callable[[], Callable[[str], tuple]], schema: str
) -> Column:
    """Return a struct column, typed by ``schema``, with the analyzer's output for each full text."""
    struct_type = pa.struct(arrow_schema(schema))

    def analyze_texts(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(load_analyzer(), texts.to_pylist())), struct_type)

    return make_arrow_udf(analyze_texts, schema)(expr(TEXT_OR_EMPTY))


def add_text_analysis(
    docs: DataFrame, load_analyzer: Callable[[], Callable[[str], tuple]], schema: str
) -> DataFrame:
    """Add the fields of ``text_analysis_column`` as top-level columns."""
    return add_struct_fields(docs, text_analysis_column(load_analyzer, schema))


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, transferred in Arrow batches."""
    struct_type = pa.struct(arrow_schema(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(
            func(_batches_to_tuples(batches)), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, struct_type))

    return df.mapInArrow(run, schema)


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            columns = batch.slice(start, _ROWS_PER_BATCH).columns
            yield from zip(*(column.to_pylist() for column in columns))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``uri`` on success."""
    filesystem, path = resolve_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(f"{path}.partial", compression=None) as stream:
        yield stream
    filesystem.move(f"{path}.partial", path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped for zero-copy reads."""
    filesystem, path = resolve_uri(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else filesystem.open_input_file(path)
