"""Detect benchmark contamination in documents with word-level fuzzy matching.

If an item is split into k + 1 segments, any occurrence with at most k edits contains at least one
segment unchanged. An Aho-Corasick automaton searches for all segments in one pass, and only the
words around each hit are verified against the item, using bit-parallel edit distance (Myers 1999).
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, expr, length, sort_array

from loanloom.llm.documents import ROW_KEY, TEXT, join_array_column
from loanloom.llm.tasks import cache_per_worker, text_analysis_column
from loanloom.operators.joins import union_all
from loanloom.sizing import collect_bounded
from loanloom.storage import materialize, tidy

# Chinese and Japanese are written without spaces, so each character is treated as a word.
WORD = re.compile(r"[^\W\u2e80-\u9fff]+|\w")

_MATCH_SCHEMA = "struct<start: int, end: int, item_id: bigint, edits: int, short: boolean, whole: boolean>"


@tidy
def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 20,
    min_words: int = 5,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of (start, end, item_id, edits) matches.

    ``items`` has item_id and text columns. Matching ignores case and punctuation, and allows word
    substitutions, deletions and insertions up to ``error_percent`` of an item's length. Among
    occurrences close enough to overlap, the earliest with the fewest edits is reported. Items with
    null text or no words never match, and duplicate items count once. Null texts are never flagged.

    Items shorter than ``min_words`` words must match exactly and are reported in ``short_leaks``.
    They can occur by chance, so they only flag a document when they match its entire text.

    Items are broadcast in blocks of about ``block_chars`` characters. A single block needs no
    shuffle. Multiple blocks need one scan of the documents each, materializing only the matches,
    followed by a single join.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be at least 0 and below 100")
    unique_items_df = (
        items.selectExpr("bigint(item_id)", TEXT)
        .filter(f"{TEXT} IS NOT NULL")
        .distinct()
    )
    total_chars = unique_items_df.agg(F.sum(length(TEXT))).first()[0] or 1
    num_blocks = math.ceil(total_chars / block_chars)

    def find_block_leaks(block: int) -> Column:
        block_items = collect_bounded(
            unique_items_df.filter(f"pmod(xxhash64({TEXT}), {num_blocks}) = {block}"),
            "items",
        )
        get_matcher = cache_per_worker(
            docs.sparkSession,
            lambda rows: ItemMatcher(rows, error_percent, min_words),
            [tuple(row) for row in block_items],
        )
        return sort_array(
            text_analysis_column(get_matcher, f"found array<{_MATCH_SCHEMA}>")["found"]
        )

    if num_blocks == 1:
        annotated_df = docs.withColumn("leaks", find_block_leaks(0))
    else:
        annotated_df = join_array_column(
            docs,
            _combine_search_results(docs, map(find_block_leaks, range(num_blocks))),
            "leaks",
        )
    fields = ", ".join(
        f"'{name}', hit.{name}" for name in ("start", "end", "item_id", "edits")
    )
    leaks_template = (
        f"transform(filter(leaks, hit -> {{}}), hit -> named_struct({fields}))"
    )
    return annotated_df.withColumns(
        {
            "leaks": expr(leaks_template.format("NOT hit.short")),
            "contaminated": expr("exists(leaks, hit -> NOT hit.short OR hit.whole)"),
            "short_leaks": expr(leaks_template.format("hit.short")),
        }
    )


def _combine_search_results(
    docs: DataFrame, search_cols: Iterable[Column]
) -> DataFrame:
    """Aggregate the ``leaks`` from all searches by row_key.

    Each search is materialized separately so that its tasks do not load the other searches.
    """
    row_key = expr(ROW_KEY).alias("row_key")
    matches_df = union_all(
        materialize(docs.select(row_key, explode(leaks).alias("leak")))
        for leaks in search_cols
    )
    leaks_agg = sort_array(collect_set("leak")).alias("leaks")
    return materialize(matches_df.groupBy("row_key").agg(leaks_agg))


class ItemMatcher:
    """Finds approximate matches for a block of (item_id, text) items, one document at a time.

    Each match also records whether the item is short and whether it spans every word of the text.
    """

    def __init__(
        self, items: Iterable[tuple[int, str]], error_percent: int, min_words: int
    ):
        self._items: list[tuple[int, list[str], int]] = []
        self._min_words = min_words
        postings_by_segment = defaultdict(list)
        for item_id, text in items:
            words = _normalize_text(text).split()
            if words:
                max_edits = (
                    len(words) * error_percent // 100 if len(words) >= min_words else 0
                )
                boundaries = [
                    len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
                ]
                for start, end in zip(boundaries, boundaries[1:]):
                    postings_by_segment[" ".join(words[start:end])].append(
                        (len(self._items), end)
                    )
                self._items.append((item_id, words, max_edits))
        self._pieces = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            self._pieces.add_word(f" {segment} ", postings)
        self._pieces.make_automaton()

    def __call__(self, text: str) -> tuple[list[tuple[int, int, int, int, bool, bool]]]:
        normalized_text = _normalize_text(text)
        windows = self._windows(normalized_text) if self._items else {}
        words = normalized_text.split() if windows else []
        matches = [
            (*match, match[:2] == (0, len(words) - 1))
            for item_index, spans in windows.items()
            for start, end in _merge_spans(spans)
            if (match := self._verify(item_index, words[start:end], start))
        ]
        spans = [word.span() for word in WORD.finditer(text)] if matches else []
        return (
            [
                (spans[first][0], spans[last][1], *rest)
                for first, last, *rest in set(matches)
            ],
        )

    def _windows(self, normalized_text: str) -> dict[int, set[tuple[int, int]]]:
        """Return the candidate word spans for each item with a matching segment."""
        windows = defaultdict(set)
        scan_offset = 0
        words_before = 0
        for end_index, postings in self._pieces.iter(normalized_text):
            words_before += normalized_text.count(" ", scan_offset, end_index)
            scan_offset = end_index
            for item_index, segment_end in postings:
                _, words, max_edits = self._items[item_index]
                start = words_before - segment_end
                windows[item_index].add(
                    (max(0, start - max_edits), start + len(words) + max_edits)
                )
        return windows

    def _verify(self, item_index: int, window: list[str], offset: int) -> tuple | None:
        """Return the best match in a window, or None if it exceeds the item's edit limit.

        A match is (first word index, last word index, item_id, edits, is_short).
        """
        item_id, item_words, max_edits = self._items[item_index]
        distances = list(suffix_edit_distances(item_words, window))
        if (edits := min(distances)) > max_edits:
            return None
        last = distances.index(edits)
        lookback = list(
            suffix_edit_distances(item_words[::-1], window[last::-1])
        ).index(edits)
        return (
            offset + last - lookback,
            offset + last,
            item_id,
            edits,
            len(item_words) < self._min_words,
        )


def suffix_edit_distances(
    pattern: Sequence[str], words: Iterable[str]
) -> Iterator[int]:
    """For each word, yield the minimum edit distance from the pattern to any span ending there.

    The current distance matrix column is stored as two bit vectors of positive and negative deltas.
    """
    word_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    distance = len(pattern)
    high_bit = 1 << (distance - 1)
    column_mask = (1 << distance) - 1
    vertical_pos, vertical_neg = column_mask, 0
    for word in words:
        match_mask = word_masks.get(word, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & high_bit) - bool(horizontal_neg & high_bit)
        vertical_neg = (horizontal_pos << 1) & diagonal_zero & column_mask
        vertical_pos = (
            (horizontal_neg << 1) | ~((horizontal_pos << 1) | diagonal_zero)
        ) & column_mask
        yield distance


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _normalize_text(text: str) -> str:
    """Join the case-folded words with single spaces, adding a leading and a trailing space."""
    return f" {' '.join(WORD.findall(text)).casefold()} "
