"""List and read the files under a folder as DataFrames.

Spark's file listing skips empty files and names starting with ``_`` or ``.``, so tasks list and
read through PyArrow file systems instead. The listing is never collected to the driver.
"""

from __future__ import annotations

import codecs
import itertools
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.operators.joins import union_all
from loanloom.session import get_shuffle_partitions
from loanloom.sizing import create_local_df
from loanloom.storage import absolute_path, address, exists, materialize

CHUNK_BYTES = 8 * 2**20

_LOOKAHEAD_BYTES = 4096
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_BATCH = 64


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a full URI from ``address`` to a PyArrow file system and path for use in a task."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def list_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """List the relative ``path`` and ``size`` of every file under ``root``, breadth-first."""
    if not exists(spark, root):
        raise FileNotFoundError(root)

    def list_entries(
        filesystem: fs.FileSystem, base_path: str, path: str
    ) -> Iterator[tuple]:
        for entry in filesystem.get_file_info(
            fs.FileSelector(f"{base_path}/{path}".rstrip("/"))
        ):
            is_folder = entry.type == fs.FileType.Directory
            yield f"{path}/{entry.base_name}".lstrip("/"), entry.size, is_folder

    level_dfs = []
    folders_df = create_local_df(spark, [("",)], "path string")
    while not level_dfs or recursive and not folders_df.isEmpty():
        schema = "path string, size bigint, is_folder boolean"
        level_dfs.append(
            materialize(
                _flat_map_files(
                    folders_df, root, list_entries, schema, _ENTRIES_PER_BATCH
                )
            )
        )
        folders_df = _repartition_work(level_dfs[-1].where("is_folder").select("path"))
    return union_all(level_dfs).where("size IS NOT NULL").drop("is_folder")


def read_files(
    files_df: DataFrame, root: str, max_bytes: int | None = None
) -> DataFrame:
    """Return each file's ``path`` and ``content``, reading only the first ``max_bytes`` if set."""

    def read_file(
        filesystem: fs.FileSystem, base_path: str, path: str
    ) -> Iterator[tuple]:
        with filesystem.open_input_file(f"{base_path}/{path}") as file:
            yield path, file.read(max_bytes)

    schema = "path string, content binary"
    return _flat_map_files(
        _repartition_work(files_df.select("path")),
        root,
        read_file,
        schema,
        _FILES_PER_BATCH,
    )


def read_chunks(
    files_df: DataFrame, root: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read text files in chunks aligned to line boundaries.

    Each row has the ``path``, the chunk's ``start`` byte offset and the ``lines`` that begin in it.
    """

    def read_chunk(
        filesystem: fs.FileSystem, base_path: str, path: str, start: int
    ) -> Iterator[tuple]:
        with filesystem.open_input_file(f"{base_path}/{path}") as file:
            aligned_start = _find_line_start(file, start)
            aligned_end = _find_line_start(file, start + chunk_bytes)
            content = file.read_at(aligned_end - aligned_start, aligned_start)
        text = content if start else content.removeprefix(codecs.BOM_UTF8)
        yield path, start, [line.decode(errors="replace") for line in text.splitlines()]

    offsets_expr = (
        f"explode(sequence(0L, greatest(size - 1, 0), {chunk_bytes})) AS start"
    )
    schema = "path string, start bigint, lines array<string>"
    return _flat_map_files(
        _repartition_work(files_df.selectExpr("path", offsets_expr)),
        root,
        read_chunk,
        schema,
        1,
    )


def relative_path_expr(df: DataFrame, root: str, uri_expr: str) -> str:
    """Build SQL that decodes a percent-encoded file URI into a path relative to ``root``."""
    path_expr = f"regexp_replace({uri_expr}, '^[^/]+:(//[^/]*)?', '')"
    prefix = absolute_path(df.sparkSession, root).rstrip("/") + "/"
    return f"substring(url_decode(replace({path_expr}, '+', '%2B')), {len(prefix) + 1})"


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after byte ``offset``, or the file size if none exists."""
    if offset == 0:
        return 0
    for start in range(offset - 1, file.size(), _LOOKAHEAD_BYTES):
        if (newline_index := file.read_at(_LOOKAHEAD_BYTES, start).find(b"\n")) >= 0:
            return start + newline_index + 1
    return file.size()


def _repartition_work(df: DataFrame) -> DataFrame:
    """Repartition small but I/O-heavy work items so that they run in parallel."""
    spark = df.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *df.columns)


def _flat_map_files(
    df: DataFrame,
    root: str,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Apply ``func(filesystem, base_path, *row)`` to each row of ``df`` and flatten the results."""
    uri = address(df.sparkSession, root)
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_uri(uri)
        input_rows = (row.values() for batch in batches for row in batch.to_pylist())
        results = (
            result for row in input_rows for result in func(filesystem, base_path, *row)
        )
        for rows in itertools.batched(results, batch_size):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, struct_type))

    return df.mapInArrow(process_batches, schema)
