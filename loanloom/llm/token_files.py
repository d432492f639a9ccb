"""Store token ids as fixed-length sequences in Arrow files that a trainer can memory-map.

Each file is an Arrow IPC stream with one sequence per row: ``input_ids`` and ``attention_mask`` as
fixed-size lists, plus the ``doc_ids`` and ``doc_ends`` of the documents that end in it. Documents
can span sequences, and only a file's last sequence is padded. All batches but the last have the
same row count and the manifest stores their offsets, so reading any sequence takes one seek. Only
files listed in the manifest are valid; failed tasks may leave orphaned files.
"""

from __future__ import annotations

import itertools
import json
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from loanloom.llm.documents import ID, TEXT, TEXT_OR_EMPTY
from loanloom.llm.tasks import (
    arrow_schema,
    create_file,
    open_file,
    cache_per_worker,
    iter_slices,
    map_partition_rows,
)
from loanloom.llm.vocabulary import CachingWordEncoder, read_tokenizer
from loanloom.operators.joins import skew_aware_join
from loanloom.session import get_shuffle_partitions
from loanloom.sizing import collect_bounded, create_local_df
from loanloom.storage import address, materialize, tidy, write_table

MANIFEST = "manifest.parquet"

_MANIFEST_SCHEMA = "file_no int, file string, n_tokens long, n_sequences long, batch_offsets array<long>"

type Document = tuple[int | None, np.ndarray]


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file layout settings. ``end_id`` terminates each document and is also the pad token."""

    end_id: int = 0
    sequence_length: int = 2048
    sequences_per_batch: int = 256


@tidy
def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    layout: TokenFileLayout = TokenFileLayout(),
) -> DataFrame:
    """Tokenize texts in ascending id order, write one file per task and return the saved manifest.

    The manifest has file_no, file, n_tokens, n_sequences, batch_offsets and ``start``, the token
    count of all preceding files. Token ids are 16-bit if the vocabulary fits, otherwise 32-bit.
    Null or empty text is encoded as just the end id. Every row is written: null ids sort last and
    duplicate ids are ordered by text hash. Other columns are ignored, and empty input produces an
    empty manifest.
    """
    spark = docs.sparkSession
    root = address(docs.sparkSession, folder)
    definition = read_tokenizer(spark, tokenizer_path)
    max_token_id = max(
        layout.end_id, *Tokenizer.from_str(json.dumps(definition)).get_vocab().values()
    )
    dtype = np.uint16 if max_token_id < 2**16 else np.uint32
    load_encoder = cache_per_worker(spark, _build_library_encoder, definition)
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = _pack_documents(
            _encode_documents(batches, load_encoder), layout, dtype
        )
        if (first := next(packed, None)) is not None:
            partition_id = TaskContext.get().partitionId()
            filename = f"tokens-{partition_id:06}-{uuid.uuid4().hex[:12]}.arrows"
            stats = _write_stream(
                f"{root}/{filename}", first.schema, itertools.chain([first], packed)
            )
            yield pa.RecordBatch.from_pylist(
                [{"file_no": partition_id, "file": filename, **stats}], schema
            )

    texts_df = docs.selectExpr(f"bigint({ID}) AS {ID}", f"{TEXT_OR_EMPTY} AS {TEXT}")
    sort_keys = (col(ID).asc_nulls_last(), xxhash64(TEXT))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files_df = materialize(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    token_counts = sorted(
        collect_bounded(files_df.select("file_no", "n_tokens"), "token files")
    )
    token_offsets = itertools.accumulate(
        (row.n_tokens for row in token_counts), initial=0
    )
    offset_rows = [
        (row.file_no, offset) for row, offset in zip(token_counts, token_offsets)
    ]
    offsets_df = create_local_df(spark, offset_rows, "file_no int, start long")
    return write_table(
        skew_aware_join(files_df, offsets_df, ["file_no"]), f"{folder}/{MANIFEST}"
    )


def _build_library_encoder(definition: dict) -> CachingWordEncoder:
    tokenizer = Tokenizer.from_str(json.dumps(definition))

    def encode(texts: list[str]) -> list[list[int]]:
        # Encode one text at a time: the batch methods start threads that compete with Spark tasks.
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    return CachingWordEncoder(definition, encode)


def _encode_documents(
    batches: Iterable[pa.RecordBatch], load_encoder: Callable[[], CachingWordEncoder]
) -> Iterator[Document]:
    for batch in batches:
        for row_slice in iter_slices(batch[TEXT]):
            encoded = load_encoder()(batch[TEXT][row_slice])
            doc_tokens = np.split(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
            )
            yield from zip(batch[ID][row_slice].to_pylist(), doc_tokens)


def _pack_documents(
    documents: Iterable[Document], layout: TokenFileLayout, dtype: type
) -> Iterator[pa.RecordBatch]:
    """Pack documents into fixed-size batches. The last batch may be smaller."""
    capacity = layout.sequence_length * layout.sequences_per_batch
    tokens = np.full(capacity, layout.end_id, dtype)
    n_tokens = 0
    doc_ids_by_end = {}
    for doc_id, ids in documents:
        remaining = np.append(ids, layout.end_id)
        while len(remaining):
            if n_tokens == capacity:
                yield _build_record_batch(tokens, n_tokens, doc_ids_by_end, layout)
                tokens = np.full(capacity, layout.end_id, dtype)
                n_tokens = 0
                doc_ids_by_end = {}
            chunk = remaining[: capacity - n_tokens]
            remaining = remaining[capacity - n_tokens :]
            tokens[n_tokens : n_tokens + len(chunk)] = chunk
            n_tokens += len(chunk)
        doc_ids_by_end[n_tokens] = doc_id
    if n_tokens:
        yield _build_record_batch(tokens, n_tokens, doc_ids_by_end, layout)


def _build_record_batch(
    tokens: np.ndarray,
    n_tokens: int,
    doc_ids_by_end: dict[int, int | None],
    layout: TokenFileLayout,
) -> pa.RecordBatch:
    seq_len = layout.sequence_length
    padded_len = n_tokens + -n_tokens % seq_len
    end_indices = np.fromiter(doc_ids_by_end, np.int32) - 1
    offsets = np.searchsorted(end_indices, np.arange(0, padded_len + 1, seq_len))
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(tokens[:padded_len], seq_len),
        "attention_mask": pa.FixedSizeListArray.from_arrays(
            np.arange(padded_len) < n_tokens, seq_len
        ),
        "doc_ids": pa.ListArray.from_arrays(
            offsets, pa.array(doc_ids_by_end.values(), pa.int64())
        ),
        "doc_ends": pa.ListArray.from_arrays(offsets, end_indices % seq_len + 1),
    }
    return pa.record_batch(
        columns, metadata={"batch_rows": str(layout.sequences_per_batch)}
    )


def _write_stream(
    uri: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> dict:
    offsets, n_tokens, n_sequences = [], 0, 0
    with create_file(uri) as file, pa.ipc.new_stream(file, schema) as stream:
        for batch in batches:
            stream.write_batch(batch)
            offsets.append(file.tell() - pa.ipc.get_record_batch_size(batch))
            n_tokens += batch["attention_mask"].values.true_count
            n_sequences += len(batch)
    return {"n_tokens": n_tokens, "n_sequences": n_sequences, "batch_offsets": offsets}


class SequenceFile:
    """Random-access reader for a token file, using its ``batch_offsets`` from the manifest."""

    def __init__(self, uri: str, batch_offsets: Sequence[int]):
        self._file = open_file(uri)
        self._offsets = batch_offsets
        self._schema = pa.ipc.open_stream(self._file).schema

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask (zero-copy views for local files)."""
        batch_index, row = divmod(index, int(self._schema.metadata[b"batch_rows"]))
        self._file.seek(self._offsets[batch_index])
        batch = pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self._schema)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's doc_id, global token offset ``start`` and input_ids (with end id)."""
    return _scan_token_files(
        spark, folder, lambda ids: (ids.astype(np.int32),), "input_ids array<int>"
    )


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_documents``, but return n_tokens and ids_crc32 (of 32-bit ids), not input_ids."""
    return _scan_token_files(
        spark,
        folder,
        lambda ids: (len(ids), zlib.crc32(ids.astype("<u4"))),
        "n_tokens bigint, ids_crc32 bigint",
    )


def _scan_token_files(
    spark: SparkSession,
    folder: str,
    extract_fields: Callable[[np.ndarray], tuple],
    fields_ddl: str,
) -> DataFrame:
    root = address(spark, folder)

    def read_partition(files: Iterator[tuple[str, int]]) -> Iterator[tuple]:
        for filename, start in files:
            for doc_id, ids in _unpack_documents(f"{root}/{filename}"):
                yield doc_id, start, *extract_fields(ids)
                start += len(ids)

    manifest_df = spark.read.parquet(f"{folder}/{MANIFEST}")
    files_df = manifest_df.repartitionById(
        get_shuffle_partitions(spark), "file_no"
    ).select("file", "start")
    return map_partition_rows(
        files_df, read_partition, f"{ID} bigint, start bigint, {fields_ddl}"
    )


def _unpack_documents(uri: str) -> Iterator[Document]:
    pending_chunks: list[np.ndarray] = []
    with open_file(uri) as file:
        for batch in pa.ipc.open_stream(file):
            sequences, doc_ends = batch["input_ids"], batch["doc_ends"]
            row_indices = doc_ends.value_parent_indices().to_numpy()
            end_offsets = (
                row_indices * sequences.type.list_size + doc_ends.flatten().to_numpy()
            )
            *final_chunks, remainder = np.split(
                sequences.flatten().to_numpy(), end_offsets
            )
            for doc_id, final_chunk in zip(
                batch["doc_ids"].flatten().to_pylist(), final_chunks
            ):
                yield doc_id, np.concatenate([*pending_chunks, final_chunk])
                pending_chunks = []
            pending_chunks.append(remainder)
