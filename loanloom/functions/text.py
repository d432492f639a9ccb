"""SQL expressions that parse numbers, fields and digits from text more strictly than ``CAST``."""

from __future__ import annotations

import sys
from functools import cache
from itertools import groupby

from loanloom.functions.numeric import finite
from loanloom.functions.sql import literal

_INTEGER = literal(r"\A[+-]?[0-9]++\z")
_DECIMAL = literal(r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z")
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_ASCII_WHITESPACE = " \t\n\v\f\r"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing ASCII whitespace."""
    return f"btrim({text}, {literal(_ASCII_WHITESPACE)})"


def is_decimal(text: str) -> str:
    """Check whether the entire text is a decimal number with an optional exponent."""
    return f"({text} RLIKE {_DECIMAL})"


def parse_integer(text: str) -> str:
    """Parse optionally signed ASCII digits as a bigint; null if invalid or out of range."""
    return f"IF({text} RLIKE {_INTEGER}, try_cast({text} AS bigint), NULL)"


def parse_decimal(text: str) -> str:
    """Parse a decimal number as a double; null if invalid."""
    return f"IF({is_decimal(text)}, try_cast({text} AS double), NULL)"


def parse_finite(text: str) -> str:
    """Parse a decimal number as a finite double; null if invalid or out of range."""
    return f"IF({is_decimal(text)}, {finite(f'try_cast({text} AS double)')}, NULL)"


def parse_whole(text: str) -> str:
    """Parse a 64-bit integer in any notation (3, 3.0, 0.3e1); null for anything else."""
    integer_part = _integer_part(text)
    # Truncation is lossless if and only if the significant digits are unchanged.
    is_lossless = f"{_significant_digits(text)} = {_significant_digits(f'string({integer_part})')}"
    return f"""CASE
        WHEN {text} RLIKE {_INTEGER} THEN try_cast({text} AS bigint)
        WHEN {is_decimal(text)} AND {is_lossless} THEN {integer_part}
    END"""


def _integer_part(number: str) -> str:
    """Truncate an already validated decimal string to a bigint; null on overflow."""
    magnitude = f"abs(try_cast({number} AS double))"
    return f"""coalesce(try_cast({number} AS bigint), CASE
        WHEN {magnitude} < 1 THEN 0
        WHEN {magnitude} < 1e19 THEN try_cast(try_cast({number} AS decimal(38, 18)) AS bigint)
    END)"""


def _significant_digits(number: str) -> str:
    return f"btrim(regexp_replace({number}, '[eE].*|[^0-9]', ''), '0')"


def split_csv_line(line: str) -> str:
    """Split a CSV line into fields, unquoting them without trimming whitespace."""
    field_pattern = literal(rf"\G({_QUOTED_FIELD}|[^,]*+),")
    quoted_pattern = literal(rf"\A{_QUOTED_FIELD}\z")
    unquoted = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    return f"""IF(
        contains({line}, '"'),
        transform(
            regexp_extract_all(concat({line}, ','), {field_pattern}, 1),
            field -> IF(startswith(field, '"') AND field RLIKE {quoted_pattern}, {unquoted}, field)),
        split({line}, ',', -1))"""


def has_digit(text: str) -> str:
    """Check whether the text contains a Unicode digit, including superscript and circled digits."""
    return f"({text} RLIKE {literal(_digit_class())})"


@cache
def _digit_class() -> str:
    code_points = [code for code in range(sys.maxunicode + 1) if chr(code).isdigit()]
    runs = (
        list(run)
        for _, run in groupby(enumerate(code_points), lambda pair: pair[1] - pair[0])
    )
    return (
        "["
        + "".join(rf"\x{{{run[0][1]:x}}}-\x{{{run[-1][1]:x}}}" for run in runs)
        + "]"
    )
