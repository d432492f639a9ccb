"""Load tokenizer files and encode texts with a word-level cache."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from loanloom.storage import read_json

TOKEN_LIST_TYPE = pa.list_(pa.int32())
MAX_REMEMBERED_WORDS = 1_500_000
MAX_CACHE_BYTES = 96 * 2**20

# The pre-tokenizer pattern that keeps words, single digits and punctuation, and drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Byte class flags. All UTF-8 whitespace starts with a byte <= 0x20 or one of the lead bytes below.
_SPACE, _MARK, _LETTER, _SOLID = 1, 2, 4, 8
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_ENCODE_BATCH_SIZE = 10_000


def get_tokenizer_uri(name: str) -> str:
    """Return the URI of a file in the local directory set by the TOKENIZER_DIR env variable."""
    return f"file:{os.path.abspath(os.path.join(os.environ['TOKENIZER_DIR'], name))}"


def read_tokenizer(spark: SparkSession, path: str) -> dict:
    """Read a ``tokenizers`` JSON definition, with truncation and padding disabled."""
    return {**read_json(spark, path), "truncation": None, "padding": None}


def steps(stage: dict | None) -> list[dict]:
    """Return the individual steps of a normalizer or pre-tokenizer definition."""
    return (
        []
        if stage is None
        else stage.get("normalizers", stage.get("pretokenizers", [stage]))
    )


class CachingWordEncoder:
    """An encoder that produces the same token ids as ``encode`` but calls it only on cache misses.

    Texts are split only where the tokenizer is guaranteed to split them: before the last space or
    newline preceding a word, and between a letter and a period or comma. If that guarantee is not
    known to hold for the tokenizer, texts are encoded without splitting.
    """

    def __init__(
        self, definition: dict, encode: Callable[[list[str]], Iterable[Sequence[int]]]
    ):
        self._encode = encode
        self._classes = _build_byte_class_table(definition)
        self._words = pa.array([], pa.string())
        self._tokens = pa.array([], TOKEN_LIST_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        words, first_word_indices = self._cut(texts.cast(pa.string()))
        cache_indices = self._learn(words)
        word_tokens = self._tokens.take(cache_indices)
        self._forget()
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(first_word_indices), word_tokens.values
        )

    def _cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts; return the words as a view of the input and each text's first word index."""
        _, offsets, data = texts.buffers()
        text_offsets = np.frombuffer(
            offsets, np.int32, len(texts) + 1, 4 * texts.offset
        )
        data = data[text_offsets[0] : text_offsets[-1]]
        text_offsets = text_offsets - text_offsets[0]
        classes = np.frombuffer(data.to_pybytes().translate(self._classes), np.uint8)
        current_classes = classes[:-1]
        next_classes = classes[1:]
        is_boundary = np.zeros(len(classes) + 1, bool)
        is_boundary[:-2] = (current_classes & _SPACE > 0) & (next_classes & _SOLID > 0)
        # Don't split before a trailing space: the next byte belongs to a different text.
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= (current_classes & _LETTER > 0) & (
            next_classes & _MARK > 0
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data
        )
        return words, np.searchsorted(word_offsets, text_offsets)

    def _learn(self, words: pa.StringArray) -> np.ndarray:
        """Encode and cache any new words, and return the cache index of each word."""
        dict_encoded = words.dictionary_encode()
        # Probe the small batch dictionary with the cached words to avoid a cache-sized hash table.
        matches = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_tokens = [
            pa.array(
                self._encode(new_words.slice(start, _ENCODE_BATCH_SIZE).to_pylist()),
                TOKEN_LIST_TYPE,
            )
            for start in range(0, len(new_words), _ENCODE_BATCH_SIZE)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._tokens = pa.concat_arrays([self._tokens, *new_tokens])
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _forget(self) -> None:
        # Evict the newest entries first, since frequent words tend to be cached early.
        while (
            len(self._words) > MAX_REMEMBERED_WORDS
            or self._words.nbytes + self._tokens.nbytes > MAX_CACHE_BYTES
        ):
            new_size = len(self._words) * 3 // 4
            self._words, self._tokens = self._words[:new_size], self._tokens[:new_size]


def _build_byte_class_table(definition: dict) -> bytes:
    """Build a byte-to-class translation table, which is all zeros if texts must not be split."""
    classes = np.zeros(256, np.uint8)
    if _splits_on_word_boundaries(definition):
        added_lead_bytes = [
            token["content"].encode()[0] for token in definition["added_tokens"]
        ]
        classes[0x21:] = _SOLID
        classes[[*_WHITESPACE_LEAD_BYTES, *added_lead_bytes]] = 0
        classes[list(b" \n")] = _SPACE
        classes[list(b".,")] |= _MARK
        classes[[code for code in range(128) if chr(code).isalpha()]] |= _LETTER
    return classes.tobytes()


def _splits_on_word_boundaries(definition: dict) -> bool:
    match steps(definition["pre_tokenizer"]):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            allowed_normalizers = ()
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ] if (
            pattern == _WORD_PATTERN
        ):
            allowed_normalizers = _LOCAL_NORMALIZERS
        case _:
            return False
    return all(
        step in allowed_normalizers for step in steps(definition["normalizer"])
    ) and all(
        is_verbatim(token) and not set(token["content"]) & set(" \n.,")
        for token in definition["added_tokens"]
    )


def is_verbatim(added_token: dict) -> bool:
    """Return whether an added token is matched literally, regardless of surrounding text."""
    return not any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word", "normalized")
    )
