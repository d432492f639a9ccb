"""Test the backtracking BPE encoder and offset table against the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import json
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from loanloom.llm import jobs, vocabulary
from loanloom.llm.bpe import BytePairCodec, OffsetTable, text_encoder, tokenize
from loanloom.llm.vocabulary import (
    CachingWordEncoder,
    read_tokenizer,
    get_tokenizer_uri,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_dirty_documents,
)
from tests.support import read_rows, rows


@pytest.fixture(scope="module", params=[jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def definition(spark, request):
    return read_tokenizer(spark, get_tokenizer_uri(request.param))


def reference_encode(definition, texts):
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def reference_decode(definition, token_ids):
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    return [tokenizer.decode(ids, skip_special_tokens=False) for ids in token_ids]


def random_texts():
    rng = random.Random(0)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    fragments = [
        *"aabEeéßΣ\u0301.,.,'s'1<漢😀     \n\n\n",
        *whitespace,
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    mixed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4_000)
    ]
    code_points = [
        code for code in range(0, sys.maxunicode, 37) if not 0xD800 <= code < 0xE000
    ]
    char_runs = [char * size for char in "a=.é" for size in (2, 3, 5, 31, 64, 2_001)]
    long_word = "".join(rng.choices("etaoinshr", k=100_000))
    return [
        *EDGE_CASE_TEXTS[1:],
        *mixed_texts,
        " ".join(map(chr, code_points)),
        *char_runs,
        long_word,
    ]


def test_encode_and_decode_match_reference(definition):
    texts = random_texts()
    expected = reference_encode(definition, texts)
    encoded = text_encoder(definition)(pa.array(["cut off", *texts])[1:])
    assert encoded.to_pylist() == expected
    decoded = OffsetTable(definition).decode(encoded[1:]).to_pylist()
    assert decoded == reference_decode(definition, expected[1:])


def test_decoding_random_ids_matches_reference(definition):
    token_ids = np.random.default_rng(0).integers(0, 400, (300, 6)).tolist()
    decoded = OffsetTable(definition).decode(pa.array(token_ids))
    assert decoded.to_pylist() == reference_decode(definition, token_ids)


def test_cache_eviction_does_not_change_token_ids(definition, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_REMEMBERED_WORDS", 20)
    texts = ["", *random_texts()[:300]]
    encode = text_encoder(definition)
    assert [encode(pa.array([text]))[0].as_py() for text in texts] == reference_encode(
        definition, texts
    )


def test_unknown_pre_tokenizer_receives_unsplit_texts(definition):
    unknown_definition = {**definition, "pre_tokenizer": None}
    encode = CachingWordEncoder(
        unknown_definition, lambda texts: [[len(text)] for text in texts]
    )
    assert encode(pa.array(["a b, c", ""])).to_pylist() == [[6], []]


def test_rejects_unsupported_model(spark, definition, tmp_path):
    path = tmp_path / "dropout.json"
    path.write_text(
        json.dumps({**definition, "model": {**definition["model"], "dropout": 0.1}})
    )
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(spark, str(path))


def test_handles_dirty_and_empty_input(spark):
    codec = BytePairCodec(spark, get_tokenizer_uri(jobs.BYTE_TOKENIZER))
    docs = make_dirty_documents(spark, "Hi!", ["input_ids", "decoded"])
    result = tokenize(docs, codec)
    assert result.columns == docs.columns
    assert rows(result, "doc_id", "decoded") == [
        (None, "Hi!"),
        (1, ""),
        (1, "Hi!"),
        (1, "Hi!"),
    ]
    assert tokenize(docs.limit(0), codec).isEmpty()
    round_trip_col = codec.decode(codec.encode(col("text")))
    decoded_df = documents(spark, EDGE_CASE_TEXTS).withColumn("text", round_trip_col)
    assert collect_by_id(decoded_df, "text") == {
        doc_id: text or "" for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_job_hashes_token_ids_and_decoded_texts(spark, tiny):
    definition = read_tokenizer(spark, get_tokenizer_uri(jobs.WORD_TOKENIZER))
    docs = read_rows(tiny, "documents")
    token_ids = reference_encode(definition, [doc["text"] for doc in docs])
    expected = [
        (
            doc["doc_id"],
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc, ids, text in zip(
            docs, token_ids, reference_decode(definition, token_ids)
        )
    ]
    assert rows(jobs.encode_and_decode(spark, tiny)) == sorted(expected)
