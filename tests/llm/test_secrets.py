"""Tests for secret detection and redaction. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from loanloom.llm import jobs
from loanloom.llm.secrets import HIGH_CONFIDENCE_KINDS, find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_dirty_documents,
)
from tests.support import read_rows, rows

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUp0123456789/NotARealSecret+xyz"
LINKED_SECRET_CASES = {
    f"😀 {FAKE_ACCESS_KEY_ID} then {FAKE_SECRET_KEY}": ["access", "opaque"],
    FAKE_SECRET_KEY: [],
    f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}": ["access"],
    f"{FAKE_ACCESS_KEY_ID}{' ' * 200}{FAKE_SECRET_KEY}": ["access", "opaque"],
    f"{FAKE_ACCESS_KEY_ID}{' ' * 201}{FAKE_SECRET_KEY}": ["access", "opaque"],
    f"login=me{' ' * 200}{FAKE_SECRET_KEY}": ["account", "opaque"],
    f"login=me{' ' * 201}{FAKE_SECRET_KEY}": [],
    f"{FAKE_SECRET_KEY}{' ' * 200}{FAKE_ACCESS_KEY_ID}": ["opaque", "access"],
    "Server=db.example.test;Uid=made_up;Pwd=abc123": ["host", "account", "passcode"],
    "user: made_up visits https://example.test/ from 192.0.2.1": [],
    "pin=1234 at 192.0.2.1": [],
    "192.0.2.1:22 password=made-up": ["address", "assign"],
    "login=me token=abc": ["account", "passcode"],
    "https://example.test/" + "0123456789abcdef" * 2: ["hex"],
}


def expected_high_confidence_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = (
        [
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.ASCII)
            if len(m[2]) >= 6
        ],
        [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    )
    sorted_spans = sorted(
        (m.start(), i, m.end())
        for i, matches in enumerate(matches_by_kind)
        for m in matches
    )
    return [
        (start, end, HIGH_CONFIDENCE_KINDS[kind_index])
        for start, kind_index, end in sorted_spans
    ]


def test_high_confidence_spans_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = "token PassWord api_key ſecret = = : ' \" AKIA 01234567 89ABCDEF abcdef01 é 😀".split()
    texts = [
        "".join(rng.choices([*fragments, "x", " ", "\n"], k=300)) for _ in range(300)
    ]
    texts += ["token=token = abcdefgh", *EDGE_CASE_TEXTS]
    spans_by_id = collect_by_id(find_secrets(documents(spark, texts)), "secrets")
    assert {kind for spans in spans_by_id.values() for *_, kind in spans} >= set(
        HIGH_CONFIDENCE_KINDS
    )
    for doc_id, text in enumerate(texts):
        assert [
            s for s in spans_by_id[doc_id] if s[2] in HIGH_CONFIDENCE_KINDS
        ] == expected_high_confidence_spans(text or "")


def test_low_confidence_candidates_require_linked_match_in_scope(spark):
    kinds = collect_by_id(
        find_secrets(documents(spark, LINKED_SECRET_CASES)), "secrets.kind"
    )
    assert {
        text: kinds[doc_id] for doc_id, text in enumerate(LINKED_SECRET_CASES)
    } == LINKED_SECRET_CASES


def test_high_confidence_match_confirms_candidates_in_same_paragraph(spark):
    # All of these credentials are fake.
    padding = " " * 5_000
    hex_token = "0123456789abcdef" * 2
    aws_credentials = f"{FAKE_ACCESS_KEY_ID}\naws_session_token = {'madeUp' * 100}\naws_secret_access_key = {FAKE_SECRET_KEY}"
    expected = {
        aws_credentials: "*\naws_session_*\naws_secret_access_*",
        f"{FAKE_SECRET_KEY}{padding}{FAKE_ACCESS_KEY_ID}": f"*{padding}*",
        f"login=me{padding}password=made-up{padding}192.0.2.1": f"*{padding}*{padding}*",
        f"{FAKE_ACCESS_KEY_ID}{padding}pin=1234 at 192.0.2.1": f"*{padding}* at *",
        f"https://example.test/{hex_token}{padding}{hex_token}": f"*{padding}*",
        f"https://example.test/{hex_token}/x/{hex_token}": "https://example.test/*/x/*",
        f"{FAKE_ACCESS_KEY_ID}{padding}\n\n{FAKE_SECRET_KEY}": f"*{padding}\n\n{FAKE_SECRET_KEY}",
    }
    redacted = collect_by_id(redact_secrets(documents(spark, expected), "*"), "text")
    assert redacted == dict(enumerate(expected.values()))


def test_redacts_all_credentials_in_long_paragraph(spark):
    text = "é user=made_up password=0123456789abcdef0123456789 " * 5_000
    assert collect_by_id(redact_secrets(documents(spark, [text]), "*"), "text") == {
        0: "é * * " * 5_000
    }


@pytest.mark.usefixtures("nothing_is_small")
def test_handles_dirty_and_empty_input(spark):
    docs = make_dirty_documents(
        spark,
        "a secret: made-up",
        ["secrets", "start", "s", "wide", "covered", "items"],
    )
    redacted_df = redact_secrets(docs, "*")
    assert redacted_df.columns == docs.columns
    assert rows(redacted_df, "doc_id", "text") == [
        (None, "a *"),
        (1, None),
        (1, "a *"),
        (1, "a *"),
    ]
    assert redact_secrets(docs.limit(0)).isEmpty()


def test_scan_secrets_job_counts_and_hashes_high_confidence_spans(spark, given):
    expected = []
    for doc in read_rows(given, "documents"):
        spans = expected_high_confidence_spans(doc["text"])
        counts = (
            sum(kind == name for *_, kind in spans) for name in HIGH_CONFIDENCE_KINDS
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        expected.append(
            (doc["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert rows(jobs.scan_secrets(spark, given).drop("spans")) == sorted(expected)
