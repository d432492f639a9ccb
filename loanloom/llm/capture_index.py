"""Build a globally sorted index of web captures with an external k-way merge.

Each task sorts its captures into runs and splits them into pages at sampled range boundaries. Pages
are shuffled by key range, sorted by their first key, and merged in a streaming pass with a loser
tree (Knuth, volume 3, 5.4.1). The sort key includes the capture time and archive location, so even
the captures of a single URL can be distributed across many ranges.
"""

from __future__ import annotations

import bisect
import itertools
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from loanloom.functions.sql import quote
from loanloom.llm.documents import compute_range_boundaries
from loanloom.llm.tasks import map_partition_rows
from loanloom.operators.joins import skew_aware_join
from loanloom.session import get_shuffle_partitions
from loanloom.sizing import collect_bounded, create_local_df
from loanloom.storage import materialize, tidy

ORDER = ("url_key", "captured_at", "file", "offset")

_INDEX_COLUMNS = ("index_no", "capture_no")
_PAGE_ROWS = 128
_KEY_FIELDS = "url_key: string, captured_at: string, file: string, offset: bigint"
_URL = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*?)(:\d+)?(/[^?#]*)?(\?[^#]*)?(#.*)?",
    re.DOTALL,
)


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT-style key so that pages of the same domain sort together.

    ``https://www.Example.com/a?y=2&x=1#top`` becomes ``com,example)/a?x=1&y=2``. Input that is
    not a URL is returned in lowercase.
    """
    if not (match := _URL.fullmatch(url.lower())):
        return url.lower()
    host, port, path, query, _ = match.groups("")
    domain = ",".join(reversed(host.removeprefix("www.").split(".")))
    sorted_query = "&".join(sorted(filter(None, query[1:].split("&"))))
    authority = domain if port in (":80", ":443") else domain + port
    return f"{authority}){path or '/'}{'?' if sorted_query else ''}{sorted_query}"


@tidy
def build_index(captures: DataFrame, run_rows: int = 50_000) -> DataFrame:
    """Sort captures by url_key, captured_at, file and offset, preserving their other columns.

    Adds ``url_key``, the global row number ``index_no`` and the row number per URL key
    ``capture_no``, overwriting existing columns with those names. Both row numbers are 1-based.
    ``captured_at`` is a string that sorts chronologically. A null URL, time or file becomes an
    empty string, and a null offset becomes -1. Duplicate rows are kept and numbered consecutively.
    Each task buffers about ``run_rows`` captures at a time.
    """
    detail_cols = [
        name
        for name in captures.columns
        if name.lower() not in (*ORDER, *_INDEX_COLUMNS)
    ]
    packed_df = captures.selectExpr(
        *(f"coalesce(string({name}), '')" for name in ("url", "captured_at", "file")),
        "coalesce(bigint(offset), -1)",
        f"struct({', '.join(map(quote, detail_cols))}) AS details",
    )
    entry_fields = f"{_KEY_FIELDS}, details: struct<{packed_df.schema['details'].dataType.toDDL()}>"
    entry_schema = f"struct<{entry_fields}>"
    keyed_df = materialize(
        map_partition_rows(
            packed_df,
            lambda rows: ((url_key(url), *rest) for url, *rest in rows),
            entry_schema,
        )
    )
    boundaries = [
        tuple(key)
        for key in compute_range_boundaries(
            keyed_df, ORDER, get_shuffle_partitions(keyed_df.sparkSession)
        )
    ]
    pages_df = map_partition_rows(
        keyed_df,
        lambda rows: _build_sorted_pages(rows, boundaries, run_rows),
        f"range_no int, first struct<{_KEY_FIELDS}>, run string, entries array<{entry_schema}>",
    )
    partitioned_df = pages_df.repartitionById(len(boundaries) + 1, "range_no")
    merged_df = map_partition_rows(
        partitioned_df.sortWithinPartitions("range_no", "first"),
        lambda rows: _merge_ranges(rows, run_rows),
        f"struct<{entry_fields}, range_no: int, index_no: bigint, capture_no: bigint>",
    )
    return _apply_range_offsets(materialize(merged_df)).select(
        *ORDER, *_INDEX_COLUMNS, "details.*"
    )


def _sort_key(entry: tuple) -> tuple:
    return entry[: len(ORDER)]


def _build_sorted_pages(
    entries: Iterator[tuple], boundaries: Sequence[tuple], run_rows: int
) -> Iterator[tuple]:
    """Sort entries into runs and split each run into pages that stay within one key range."""
    for batch in itertools.batched(entries, run_rows):
        run_id = uuid.uuid4().hex
        by_range = itertools.groupby(
            sorted(batch, key=_sort_key),
            lambda e: bisect.bisect(boundaries, _sort_key(e)),
        )
        for range_no, range_entries in by_range:
            for page in itertools.batched(range_entries, _PAGE_ROWS):
                yield range_no, _sort_key(page[0]), run_id, page


def _merge_ranges(pages: Iterator[tuple], buffer_rows: int) -> Iterator[tuple]:
    """Yield each range's entries in sorted order, with row numbers per range and per URL key."""
    for range_no, range_pages in itertools.groupby(pages, itemgetter(0)):
        unpacked = (
            (run_id, [tuple(e.values()) for e in page])
            for _, _, run_id, page in range_pages
        )
        row_numbers = itertools.count(1)
        for _, url_entries in itertools.groupby(
            _merge_pages(unpacked, buffer_rows), itemgetter(0)
        ):
            for capture_no, entry in enumerate(url_entries, 1):
                yield *entry, range_no, next(row_numbers), capture_no


def _merge_pages(
    pages: Iterable[tuple[str, list]], buffer_rows: int
) -> Iterator[tuple]:
    """Merge pages that arrive sorted by their first key.

    Entries before the next page's first key are already in their final order, so a full buffer can
    be flushed, leaving at most one page per run.
    """
    runs, num_buffered = defaultdict(list), 0
    for run_id, page in pages:
        if num_buffered >= buffer_rows:
            merged = list(loser_tree_merge(list(runs.values()), _sort_key))
            flush_count = bisect.bisect(merged, _sort_key(page[0]), key=_sort_key)
            yield from merged[:flush_count]
            runs = defaultdict(list, carried=merged[flush_count:])
            num_buffered = 0
        runs[run_id] += page
        num_buffered += len(page)
    yield from loser_tree_merge(list(runs.values()), _sort_key)


def loser_tree_merge[Item](
    runs: Sequence[Iterable[Item]], key: Callable
) -> Iterator[Item]:
    """Merge sorted runs with one comparison per tree level and item; earlier runs win ties."""
    num_runs = len(runs)
    iterators = [
        _tournament_entries(run, run_index, key) for run_index, run in enumerate(runs)
    ]
    winners = [None] * num_runs + [next(iterator) for iterator in iterators]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if runs else (True,)
    while not winner[0]:
        *_, run_index, item = winner
        yield item
        winner = next(iterators[run_index])
        node = (num_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _tournament_entries(
    run: Iterable, run_index: int, key: Callable
) -> Iterator[tuple]:
    """Yield (is_exhausted, key, run_index, item) for each item, then a sentinel that sorts last."""
    yield from ((False, key(item), run_index, item) for item in run)
    yield True, run_index


def _apply_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Convert per-range row numbers to global ones, collecting only one summary row per range."""
    summary_df = merged_df.groupBy("range_no").agg(
        count("*"), F.min("url_key"), F.max(struct("url_key", "capture_no"))
    )
    offsets = []
    index_offset = 0
    prev_key = None
    prev_capture_count = 0
    for range_no, row_count, first_key, last_entry in sorted(
        collect_bounded(summary_df, "key ranges")
    ):
        capture_offset = prev_capture_count if first_key == prev_key else 0
        offsets.append((range_no, index_offset, capture_offset))
        index_offset += row_count
        prev_key = last_entry.url_key
        prev_capture_count = last_entry.capture_no + (
            capture_offset if prev_key == first_key else 0
        )
    offsets_df = create_local_df(
        merged_df.sparkSession, offsets, "range_no int, entries long, carried long"
    )
    # Only a range's first URL key (where capture_no = index_no) can continue from an earlier range.
    return skew_aware_join(merged_df, offsets_df, ["range_no"]).withColumns(
        {
            "index_no": expr("index_no + entries"),
            "capture_no": expr("capture_no + IF(capture_no = index_no, carried, 0)"),
        }
    )
