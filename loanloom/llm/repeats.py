"""Hash-based deduplication of lines, paragraphs and passages across a corpus."""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, struct

from loanloom.functions.sql import is_in, let, quote
from loanloom.llm.documents import ID, ROW_KEY, TEXT, join_array_column
from loanloom.llm.spans import replace_spans, prefix_scan
from loanloom.llm.tasks import add_text_analysis
from loanloom.operators.joins import HOT_KEY_ROWS, find_hot_keys
from loanloom.storage import materialize, tidy

# Unit delimiters. Each consumes trailing whitespace so that units cover the text without gaps.
PARAGRAPH_DELIMITER = r"\n[ \t\r]*\n\s*"
LINE_DELIMITER = r"\n\s*"
# Splitting on sentences as well is needed to detect passages pasted into the middle of a line.
SENTENCE_OR_LINE_DELIMITER = r"[.!?\n。！？](?:\s+|(?<=[\n。！？]))"

_UNITS_SCHEMA = "units array<struct<start: int, end: int, digest: bigint, words: int, whole: boolean>>"
_WORD = re.compile(r"\S+")

type Unit = tuple[int, int, int, int, bool]


@tidy
def remove_repeats(
    docs: DataFrame,
    unit_end: str = SENTENCE_OR_LINE_DELIMITER,
    min_chars: int = 0,
    rank: str | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove duplicate units from ``text`` and list the removed spans in ``removed``.

    Units are compared after NFKC normalization, case folding and whitespace collapsing. The first
    occurrence is kept, ordered by the ``rank`` column if given, then id (nulls last), then offset.
    Consecutive duplicate units are merged into one span of ``kind`` 'passage' if they cover at
    least ``min_chars`` code points. Otherwise, duplicate whole lines (or paragraphs, if those are
    the units) are removed as 'line' spans at any length. Only short phrases within a line are kept.

    With ``passage_words``, duplicates longer than that many words are detected regardless of
    alignment. Long units are split into content-defined chunks of at most 30% of that length. At
    most a partial chunk remains at either end of the duplicate, and the text in between is removed
    even if it is shorter than ``min_chars``.

    Each span has ``start`` and ``end`` offsets into the original text, plus the ``kept_doc_id`` and
    ``kept_start`` of its longest unit's first occurrence. Null, empty and blank texts are
    unchanged. Rows with the same id and text are one document; other ties are broken by text hash.
    """
    if passage_words is not None and passage_words < 10:
        raise ValueError("a passage must have at least 10 words")
    width = passage_words and passage_words * 3 // 10
    is_passage = f"element_at(run, -1).end - run[0].start >= {min_chars}"
    if width:
        is_passage += f" OR aggregate(run, 0, (n, u) -> n + u.words) > {passage_words - 2 * width}"
    rank_cols = [] if rank is None else [quote(rank)]
    sort_keys = [
        key for column in (*rank_cols, ID) for key in (f"{column} IS NULL", column)
    ]
    sort_fields_sql = ", ".join(
        f"{key} AS key_{i}" for i, key in enumerate(sort_keys[:-1])
    )
    keyed_df = docs.selectExpr(
        f"struct({sort_fields_sql}, {ROW_KEY} AS row_key) AS source", TEXT
    )
    split_text = partial(_split_into_units, re.compile(unit_end), width, min_chars > 0)
    doc_units_df = materialize(
        add_text_analysis(keyed_df, lambda: split_text, _UNITS_SCHEMA).drop(TEXT)
    )
    units_df = doc_units_df.selectExpr("source", "inline(units)")
    spans_df = materialize(
        _find_spans_to_remove(_find_duplicate_units(units_df), is_passage)
    )
    annotated_df = join_array_column(docs, spans_df, "removed")
    return annotated_df.withColumn(TEXT, expr(replace_spans(TEXT, "removed")))


def _split_into_units(
    unit_end: re.Pattern, width: int | None, whole_lines: bool, text: str
) -> tuple[list[Unit]]:
    """Split text into contiguous units, adding one unit per full line if ``whole_lines`` is set."""
    units, start, line_start, line_words = [], 0, 0, []
    ends = [(match.end(), "\n" in match[0]) for match in unit_end.finditer(text)]
    for end, ends_line in (*ends, (len(text), True)):
        words = _normalize_words(text[start:end])
        if width and len(words) > width:
            offsets = [word.start() for word in _WORD.finditer(text, start, end)]
            offsets = [start, *offsets[1:], end]
            chunks = itertools.pairwise(
                [0, *_content_defined_breaks(words, width), len(words)]
            )
            units += (
                _make_unit(offsets[lo], offsets[hi], words[lo:hi]) for lo, hi in chunks
            )
        elif words:
            units.append(_make_unit(start, end, words))
        line_words += words
        if ends_line:
            if whole_lines and line_words:
                units.append(_make_unit(line_start, end, line_words, whole=True))
            line_start, line_words = end, []
        start = end
    return (units,)


def _normalize_words(text: str) -> list[str]:
    """Split text on whitespace into NFKC-normalized, case-folded words."""
    if unicodedata.is_normalized("NFKC", text):
        return text.casefold().split()
    return [unicodedata.normalize("NFKC", word).casefold() for word in text.split()]


def _make_unit(start: int, end: int, words: Sequence[str], whole: bool = False) -> Unit:
    """Build a unit. Whole lines use a separate hash seed so they only match other whole lines."""
    digest = xxhash.xxh3_64_intdigest(" ".join(words).encode(), int(whole))
    return start, end, digest - 2**63, len(words), whole


def _content_defined_breaks(words: Sequence[str], width: int) -> Iterator[int]:
    """Yield the word indices that start a new chunk, selected by winnowing.

    The minimum in each sliding window of ``width`` bigram hashes marks a boundary. On ties the
    current boundary is kept, so a long run of one repeated word produces full-width chunks.
    """
    bigram_hashes = [
        xxhash.xxh3_64_intdigest(" ".join(bigram).encode())
        for bigram in itertools.pairwise(words)
    ]
    min_index = -1
    for window_end in range(width - 1, len(bigram_hashes)):
        if min_index <= window_end - width:
            min_index = min(
                range(window_end, window_end - width, -1), key=bigram_hashes.__getitem__
            )
            yield min_index + 1
        elif bigram_hashes[window_end] < bigram_hashes[min_index]:
            min_index = window_end
            yield min_index + 1


def _find_duplicate_units(units_df: DataFrame) -> DataFrame:
    """Return duplicate units, with the location of each digest's first occurrence in ``first``.

    Units are shuffled once, except those with a hot-key digest. For these, each task computes a
    partial minimum and the global minima (at most ``MAX_HOT_KEYS`` rows) are broadcast.
    """
    is_hot = expr(is_in("digest", find_hot_keys(units_df, "digest", HOT_KEY_ROWS)))
    hot_df = units_df.filter(is_hot)
    first_occurrence = F.min(struct("source", "start"))
    hot_first_df = hot_df.groupBy("digest").agg(first_occurrence.alias("first"))
    non_hot_df = units_df.filter(~is_hot).withColumn(
        "first", first_occurrence.over(Window.partitionBy("digest"))
    )
    with_first_df = non_hot_df.unionByName(
        hot_df.join(broadcast(hot_first_df), "digest")
    )
    return with_first_df.filter(
        "first.source.row_key != source.row_key OR first.start != start"
    )


def _find_spans_to_remove(duplicates_df: DataFrame, is_passage: str) -> DataFrame:
    """Merge each document's runs of adjacent duplicate units into spans to remove.

    Runs that satisfy ``is_passage``, a SQL predicate on ``run``, are removed entirely. In other
    runs, only whole lines are removed. A duplicate line supersedes the units it contains.
    """
    first_occurrence_sql = (
        "first.source.row_key.id AS kept_doc_id, first.start AS kept_start"
    )
    unit_sql = f"struct(start, NOT whole AS inside, end, words, {first_occurrence_sql})"
    sorted_units = expr(f"sort_array(collect_set({unit_sql})) AS units")
    doc_units_df = duplicates_df.groupBy("source.row_key").agg(sorted_units)
    max_ends_sql = prefix_scan("transform(units, u -> u.end)", "greatest({}, {})")
    outer_units_sql = let(
        "covered",
        max_ends_sql,
        "filter(units, (u, n) -> n = 0 OR u.end > get(covered, n - 1))",
    )
    passage_sql = f"array({_cut('run', 'passage')})"
    line_spans_sql = (
        f"transform({_group_adjacent_units('lines')}, block -> {_cut('block', 'line')})"
    )
    lines_sql = let("lines", "filter(run, u -> NOT u.inside)", line_spans_sql)
    spans_sql = f"flatten(transform({_group_adjacent_units('tiles')}, run -> IF({is_passage}, {passage_sql}, {lines_sql})))"
    # Filter inside a generator so the emptiness check does not recompute the spans.
    removed_sql = f"explode(filter(array({let('tiles', outer_units_sql, spans_sql)}), cuts -> size(cuts) > 0))"
    return doc_units_df.selectExpr("row_key", f"{removed_sql} AS removed")


def _group_adjacent_units(units: str) -> str:
    """Build SQL that groups an array of sorted, non-overlapping units into contiguous runs."""
    indices_sql = f"transform({units}, (u, n) -> n)"
    return f"""zip_with(
        filter({indices_sql}, n -> NOT get({units}, n - 1).end <=> {units}[n].start),
        filter({indices_sql}, n -> NOT get({units}, n + 1).start <=> {units}[n].end),
        (head, tail) -> slice({units}, head + 1, tail - head + 1))"""


def _cut(run: str, kind: str) -> str:
    return f"""aggregate(
        {run}, {run}[0], (best, u) -> IF(u.end - u.start > best.end - best.start, u, best),
        best -> named_struct('start', {run}[0].start, 'end', element_at({run}, -1).end,
            'kept_doc_id', best.kept_doc_id, 'kept_start', best.kept_start, 'kind', '{kind}'))"""
