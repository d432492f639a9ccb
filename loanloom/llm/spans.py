"""SQL expression builders for text spans. Offsets are in code points, and ends are exclusive."""

from __future__ import annotations

from loanloom.functions.sql import let, literal


def prefix_scan(values: str, combine: str = "{} + {}") -> str:
    """Build SQL for an array's inclusive prefix scan with an associative ``combine`` (default sum).

    The stride doubles on each pass. Appending to an accumulator would copy it for every element.
    """
    combined_sql = combine.format("item", "sofar[place - shiftleft(1, level)]")
    step_sql = f"transform(sofar, (item, place) -> IF(place < shiftleft(1, level), item, {combined_sql}))"
    levels_sql = "sequence(0, int(log2(greatest(size(items), 1))))"
    return let(
        "items", values, f"aggregate({levels_sql}, items, (sofar, level) -> {step_sql})"
    )


def find_match_spans(text: str, pattern: str) -> str:
    """Build SQL for the leftmost, non-overlapping regex matches as (start, end, found) structs.

    ``pattern`` must not match the empty string.
    """
    gaps_sql = f"slice(split({text}, {literal(pattern)}), 1, size(hits))"
    ends_sql = prefix_scan(
        f"zip_with({gaps_sql}, hits, (gap, hit) -> length(gap) + length(hit))"
    )
    span_sql = "named_struct('start', stop - length(hit), 'end', stop, 'found', hit)"
    matches_sql = f"IF(size(hits) = 0, array(), zip_with(hits, {ends_sql}, (hit, stop) -> {span_sql}))"
    return let(
        "hits", f"regexp_extract_all({text}, {literal(pattern)}, 0)", matches_sql
    )


def replace_spans(text: str, spans: str, replacement: str = "") -> str:
    """Build SQL that replaces ``spans`` in ``text`` with ``replacement``.

    Spans must be sorted by start and may overlap.
    """
    # UTF-32 allows constant-time offset lookups, while UTF-8 must be scanned from the start.
    # Decoding strips a leading byte-order mark, so prepend an extra one to each segment.
    slice_template = (
        "decode(X'0000FEFF' || substring(wide, 4 * {0} + 1, 4 * ({1} - {0})), 'UTF-32')"
    )
    max_ends_sql = prefix_scan(
        f"array_prepend(transform({spans}, s -> s.end), 0)", "greatest({}, {})"
    )
    segment_sql = (
        f"{slice_template.format('covered[n]', 's.start')} || {literal(replacement)}"
    )
    segments_sql = (
        f"transform({spans}, (s, n) -> IF(s.start < covered[n], '', {segment_sql}))"
    )
    tail_sql = slice_template.format(f"covered[size({spans})]", f"length({text})")
    result_sql = let(
        "covered", max_ends_sql, f"array_join({segments_sql}, '') || {tail_sql}"
    )
    return f"IF(size({spans}) = 0, {text}, {let('wide', f"encode({text}, 'UTF-32')", result_sql)})"
