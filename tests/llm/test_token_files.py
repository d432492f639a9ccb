"""Tests for token file round trips, layout and random access."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanloom.llm import jobs
from loanloom.llm.token_files import (
    TokenFileLayout,
    SequenceFile,
    read_documents,
    write_token_files,
)
from loanloom.llm.vocabulary import get_tokenizer_uri
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dirty_documents,
)
from tests.support import read_rows, rows, settings

TEXTS = (
    *EDGE_CASE_TEXTS,
    generate_text(1, 2_000),
    *(" a" * size for size in range(40)),
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_uri(jobs.BYTE_TOKENIZER)


def expected_documents(tokenizer_uri, texts, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_uri.removeprefix("file:"))
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
    return list(
        zip(
            itertools.count(),
            itertools.accumulate(map(len, token_ids), initial=0),
            token_ids,
        )
    )


@pytest.mark.parametrize(
    ("end_id", "id_type"), [(0, pa.uint16()), (70_000, pa.uint32())]
)
def test_documents_and_individual_sequences_round_trip(
    spark, path, tmp_path, end_id, id_type
):
    output_dir = tmp_path / "token files é"
    docs = documents(spark, TEXTS).repartition(3)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        manifest = write_token_files(
            docs, path, str(output_dir), TokenFileLayout(end_id, 8, 3)
        )
    expected = expected_documents(path, TEXTS, end_id)
    assert rows(read_documents(spark, str(output_dir))) == expected

    files = manifest.orderBy("file_no").collect()
    token_stream = []
    assert len(files) > 1
    for entry in files:
        sequences = SequenceFile(
            (output_dir / entry.file).as_uri(), entry.batch_offsets
        )
        allocated_before = pa.total_allocated_bytes()
        reversed_sequences = [sequences[i] for i in reversed(range(entry.n_sequences))]
        assert pa.total_allocated_bytes() <= allocated_before
        assert {
            (len(ids), len(mask), ids.type) for ids, mask in reversed_sequences
        } == {(8, 8, id_type)}
        assert entry.start == len(token_stream)
        for ids, mask in reversed(reversed_sequences):
            token_stream += ids.filter(mask).tolist()
    assert token_stream == [token for *_, ids in expected for token in ids]


def test_handles_dirty_and_empty_input(spark, path, tmp_path):
    docs = make_dirty_documents(spark, "!", ["file", "start"])
    output_dir = str(tmp_path)
    write_token_files(docs, path, output_dir)
    stored_rows = read_documents(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [1, 1, 1, None]
    assert sorted(row.input_ids for row in stored_rows) == [[0], [0, 0], [0, 0], [0, 0]]
    assert write_token_files(docs.limit(0), path, output_dir).isEmpty()
    assert read_documents(spark, output_dir).isEmpty()


def test_export_tokens_job_reports_offset_and_checksum_per_document(spark, path, tiny):
    docs = sorted(read_rows(tiny, "documents"), key=lambda doc: doc["doc_id"])
    tokenized_docs = expected_documents(path, [doc["text"] for doc in docs], 0)
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc, (_, start, ids) in zip(docs, tokenized_docs)
    ]
    assert rows(jobs.export_tokens(spark, tiny)) == expected
