"""Linear-time byte-pair encoding (BPE) with backtracking, and decoding with an offset table.

Of all tokenizations of a word, the BPE result is the only one in which every adjacent token pair is
compatible: encoding their concatenated text yields the same two tokens. The encoder therefore takes
the longest compatible token and backtracks when there is none. It backtracks from each position at
most once (van Antwerpen and Neubeck 2024).
"""

from __future__ import annotations

import json
import math
import re

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit
from tokenizers import Tokenizer

from loanloom.llm.documents import TEXT, add_struct_fields
from loanloom.llm.tasks import make_arrow_udf, cache_per_worker
from loanloom.llm.vocabulary import (
    CachingWordEncoder,
    is_verbatim,
    read_tokenizer,
    steps,
)

# Shifts a word's last byte symbol to a distinct code point if the model has an end-of-word suffix.
_END_OF_WORD_OFFSET = 0x200
_MAX_CACHED_PAIRS = 170_000
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class BytePairCodec:
    """Column functions for a byte-level BPE definition in the ``tokenizers`` library format.

    Results match that library with special tokens neither added nor skipped. Only its normalizer
    and pre-tokenizer are used. Null texts and arrays are treated as empty. No shuffle is required.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = read_tokenizer(spark, path)
        _validate_definition(definition)
        self._encoder = cache_per_worker(spark, text_encoder, definition)
        self._decoder = cache_per_worker(spark, OffsetTable, definition)

    def encode(self, text: Column) -> Column:
        """Encode text as token ids."""
        get_encoder = self._encoder
        encode_udf = make_arrow_udf(lambda texts: get_encoder()(texts), "array<int>")
        return encode_udf(coalesce(text, lit("")))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. An out-of-vocabulary id raises an error."""
        get_decoder = self._decoder
        decode_udf = make_arrow_udf(
            lambda id_lists: get_decoder().decode(id_lists), "string"
        )
        return decode_udf(coalesce(ids, array()))

    def round_trip(self, text: Column) -> Column:
        """Encode text to ``input_ids`` and decode them to ``decoded`` in a single UDF call."""
        get_encoder = self._encoder
        get_decoder = self._decoder

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = get_encoder()(texts)
            decoded = get_decoder().decode(ids)
            return pa.StructArray.from_arrays([ids, decoded], ["input_ids", "decoded"])

        round_trip_udf = make_arrow_udf(
            encode_and_decode, "input_ids array<int>, decoded string"
        )
        return round_trip_udf(coalesce(text, lit("")))


def tokenize(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add untruncated ``input_ids`` and their ``decoded`` text; both are empty for null text."""
    return add_struct_fields(docs, codec.round_trip(col(TEXT)))


def _validate_definition(definition: dict) -> None:
    model = definition["model"]
    decoder = definition["decoder"]
    is_byte_level = any(
        step["type"] == "ByteLevel" for step in steps(definition["pre_tokenizer"])
    )
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or any(map(model.get, _UNSUPPORTED_OPTIONS))
    ):
        raise ValueError(
            f"expected byte-level BPE without {', '.join(_UNSUPPORTED_OPTIONS)}"
        )
    if decoder is not None and decoder["type"] != "ByteLevel":
        raise ValueError(f"the {decoder['type']} decoder is not supported")
    if not all(map(is_verbatim, definition["added_tokens"])):
        raise ValueError("added tokens must be matched verbatim")


def byte_symbols() -> dict[str, int]:
    """Map symbols to bytes. Printable bytes represent themselves; other symbols start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(unprintable)
    }


class BacktrackingEncoder:
    """Encodes individual pre-tokenized words using a tokenizer definition's ``model`` section."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._shift = _END_OF_WORD_OFFSET if suffix else 0
        token_texts = {vocabulary[symbol]: symbol for symbol in byte_symbols()}
        token_texts |= {
            vocabulary[s + suffix]: chr(ord(s) + self._shift) for s in byte_symbols()
        }
        self._born = dict.fromkeys(token_texts, -1)
        self._halves: dict[int, tuple[int, int]] = {}
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._compatible: dict[int, bool] = {}
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = vocabulary[first]
            right = vocabulary[second]
            token = vocabulary[first + second]
            # Skip merges that earlier merges always preempt, as their tokens are unreachable.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
                self._born[token] = self._merge_rank[left, right] = rank
                self._halves[token] = left, right
        self._matcher = ahocorasick.Automaton()
        for token, text in sorted(token_texts.items(), key=lambda item: len(item[1])):
            prefixes = (
                self._matcher.get(text[:end], None)
                for end in range(len(text) - 1, 0, -1)
            )
            # Each match is (token, length, next shorter match starting at the same position).
            self._matcher.add_word(
                text, (token, len(text), next(filter(None, prefixes), None))
            )
        self._matcher.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Encode a non-empty word, returning the same ids as applying all merges in order."""
        symbols = word[:-1] + chr(ord(word[-1]) + self._shift)
        longest_matches = [None] * (len(word) + 1)
        for end_index, match in self._matcher.iter(symbols):
            longest_matches[end_index + 1 - match[1]] = match
        stack = []
        dead_ends = set()
        position = 0
        match = longest_matches[0]
        while position < len(word):
            if match is None:
                dead_ends.add(position)
                _, length, match = stack.pop()
                position -= length
            elif (
                position + match[1] in dead_ends
                or stack
                and not self._fit(stack[-1], match)
            ):
                match = match[2]
            else:
                stack.append(match)
                position += match[1]
                match = longest_matches[position]
        return [token for token, _, _ in stack]

    def _fit(self, left_match: tuple, right_match: tuple) -> bool:
        """Check whether two adjacent matches are compatible, using a lazily populated cache."""
        cache_key = left_match[0] << 32 | right_match[0]
        is_compatible = self._compatible.get(cache_key)
        if is_compatible is None:
            is_compatible = self._stay_apart(left_match[0], right_match[0])
            if len(self._compatible) < _MAX_CACHED_PAIRS:
                self._compatible[cache_key] = is_compatible
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across two adjacent tokens takes priority over their own merges.

        The tokens' merges are undone in reverse rank order, testing the boundary at each step.
        """
        token_ranks = self._born
        merge_pairs = self._halves
        rank_limit = math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = merge_pairs[left][1]
            elif token_ranks[right] >= 0:
                # When two merges have equal rank, the leftmost is applied first.
                rank_limit = token_ranks[right] + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False


def text_encoder(definition: dict) -> CachingWordEncoder:
    """Build an encoder that splits on added tokens, then normalizes, pre-tokenizes and merges."""
    encode_word = BacktrackingEncoder(definition["model"]).encode
    added_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    added_pattern = (
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or "(?!)"
    )
    split_on_added_tokens = re.compile(f"({added_pattern})").split
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    preprocessor = Tokenizer.from_str(
        json.dumps({**definition, "added_tokens": [], "model": empty_model})
    )
    normalize = (
        preprocessor.normalizer.normalize_str if definition["normalizer"] else str
    )
    pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str

    def encode(text: str) -> list[int]:
        ids = []
        for part in split_on_added_tokens(text):
            if part in added_tokens:
                ids.append(added_tokens[part])
            else:
                for word, _ in pre_tokenize(normalize(part)):
                    ids += encode_word(word)
        return ids

    return CachingWordEncoder(definition, lambda texts: list(map(encode, texts)))


class OffsetTable:
    """Stores all token bytes in a single buffer, with a start offset for each token id."""

    def __init__(self, definition: dict):
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        vocabulary = definition["model"]["vocab"] | added_tokens
        # Without a decoder, the output is the raw vocabulary strings joined by spaces.
        self._restores_bytes = definition["decoder"] is not None
        symbols = byte_symbols()
        token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            as_bytes = self._restores_bytes and symbols.keys() >= set(token)
            token_bytes[token_id] = (
                bytes(map(symbols.get, token)) if as_bytes else token.encode()
            )
        self._table = pa.array(token_bytes, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        token_bytes = pa.ListArray.from_arrays(
            offsets, self._table.take(id_lists.flatten())
        )
        if not self._restores_bytes:
            return pc.binary_join(token_bytes, b" ").cast(pa.string())
        joined = pc.binary_join(token_bytes, b"").to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in joined], pa.string()
        )
