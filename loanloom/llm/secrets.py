"""Detection of credentials, including multi-part ones, using only DataFrame operations.

High-confidence patterns identify a secret on their own. Low-confidence patterns, such as usernames,
hosts and opaque strings, are common and matter only alongside the rest of a credential. They are
reported only if the same paragraph contains a complementary match: either a high-confidence match
at any distance, or a nearby low-confidence match found with an interval join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loanloom.functions.sql import literal_array, let, literal
from loanloom.llm.documents import ROW_KEY, TEXT, join_array_column
from loanloom.llm.spans import find_match_spans, replace_spans, prefix_scan
from loanloom.storage import materialize, tidy

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SCOPE_END = "scope end"


class DetectionRule(NamedTuple):
    """Rule for detecting one kind of credential part.

    Matches must satisfy ``test``, a SQL predicate on ``m.found``. ``hint`` is a cheap prefilter
    regex that every match contains, so texts without it are skipped.
    """

    name: str
    role: str
    certain: bool
    hint: str
    pattern: str
    test: str = "TRUE"


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = f"(?i)({_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}({_VALUE_CHAR}+)"
_HAS_LONG_VALUE = f"length(regexp_extract(m.found, {literal(_ASSIGNMENT)}, 2)) >= 6"
_ACCOUNT_NAMES = (
    "user(?:_?name|_?id)?|login|uid|client_?id|account(?:_?name|_?s?id)?|key_?id"
)
_ACCOUNT = rf"(?i)(?<![a-z])(?:{_ACCOUNT_NAMES}){_ASSIGNMENT_OPERATOR}[\w.@+-]{{2,}}"
_PASSCODE = (
    f"(?i)(?<![a-z])(?:(?:pwd|pass|passphrase|pin|key){_ASSIGNMENT_OPERATOR}{_VALUE_CHAR}{{3,}}"
    f"|(?:{_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE_CHAR}{{3,5}}(?!{_VALUE_CHAR}))"
)
_HAS_MIXED_CHARS = " AND ".join(
    f"m.found RLIKE '[{char_range}]'" for char_range in ("a-z", "A-Z", "0-9")
)
_HOST = (
    r"""(?i)(?<![a-z])(?:[a-z][a-z0-9+]{1,15}://[^\s"'<>;,]+"""
    rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}[\w.:/-]{{3,}})"
)
_IP_ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]{1,5})?(?![0-9])"

# Spans with the same start offset are listed in this order.
DETECTION_RULES = (
    DetectionRule("assign", SECRET, True, "[:=]", _ASSIGNMENT, _HAS_LONG_VALUE),
    DetectionRule("access", IDENTIFIER, True, "AKIA", "AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", SECRET, True, "", "[0-9a-f]{24,}"),
    DetectionRule("account", IDENTIFIER, False, "[:=]", _ACCOUNT),
    DetectionRule("passcode", SECRET, False, "[:=]", _PASSCODE),
    DetectionRule(
        "opaque", SECRET, False, "[0-9]", "[A-Za-z0-9+/_-]{20,}={0,2}", _HAS_MIXED_CHARS
    ),
    DetectionRule("host", ENDPOINT, False, "[:=]", _HOST),
    DetectionRule("address", ENDPOINT, False, "[0-9]", _IP_ADDRESS),
    DetectionRule("blank line", SCOPE_END, False, "", r"\n[ \t\r]*\n"),
)
HIGH_CONFIDENCE_KINDS = tuple(rule.name for rule in DETECTION_RULES if rule.certain)

# The supporting matches required to report a low-confidence candidate, by role.
_COMPLEMENTS = f"""CASE role
    WHEN '{IDENTIFIER}' THEN by_secret
    WHEN '{SECRET}' THEN by_identifier
    ELSE by_certain_secret OR by_secret AND by_identifier
END"""


@tidy
def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Add a ``secrets`` column of (start, end, kind) spans, sorted by start and then by kind.

    High-confidence matches are always reported. The rest need supporting matches: an account name
    needs a secret, a low-confidence secret needs an identifier, and an endpoint needs either both
    or a high-confidence secret. A supporting match must be in the same paragraph and not overlap
    the candidate. If it is low-confidence, it must also be within ``reach`` code points.

    Null and empty texts have no spans. Each row is scanned independently, regardless of its id.
    """
    matches_df = materialize(_extract_matches(docs))
    columns = ("row_key", "start", "end", "kind_no")
    reported_df = (
        matches_df.filter("certain")
        .select(*columns)
        .union(_find_linked_candidates(matches_df, reach).select(*columns))
    )
    rule_names_sql = literal_array(rule.name for rule in DETECTION_RULES)
    spans_sql = f"""transform(
        sort_array(collect_list(struct(start, kind_no, end))),
        s -> named_struct('start', s.start, 'end', s.end, 'kind', {rule_names_sql}[s.kind_no]))"""
    secrets_df = reported_df.groupBy("row_key").agg(expr(spans_sql).alias("secrets"))
    return join_array_column(docs, materialize(secrets_df), "secrets")


def redact_secrets(
    docs: DataFrame, marker: str = "[REDACTED]", reach: int = 200
) -> DataFrame:
    """Run ``find_secrets`` and replace each span with ``marker``, merging overlapping spans."""
    redacted = expr(replace_spans(TEXT, "secrets", marker))
    return find_secrets(docs, reach).withColumn(TEXT, redacted)


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return one row per rule match, with its paragraph index as ``scope``."""
    rule_exprs = (
        f"""IF({TEXT} RLIKE {literal(rule.hint)}, transform(
            filter({find_match_spans(TEXT, rule.pattern)}, m -> {rule.test}),
            m -> named_struct('start', m.start, 'end', m.end, 'kind_no', {rule_index},
                'role', '{rule.role}', 'certain', {literal(rule.certain)})), array())"""
        for rule_index, rule in enumerate(DETECTION_RULES)
    )
    scopes_sql = prefix_scan(
        f"transform(parts, part -> int(part.role = '{SCOPE_END}'))"
    )
    with_scope_sql = (
        f"zip_with(parts, {scopes_sql}, (p, n) -> named_struct('part', p, 'scope', n))"
    )
    matches_sql = let(
        "parts", f"sort_array(concat({', '.join(rule_exprs)}))", with_scope_sql
    )
    keyed_df = docs.selectExpr(f"{ROW_KEY} AS row_key", TEXT)
    matches_df = keyed_df.selectExpr("row_key", f"inline({matches_sql})").select(
        "row_key", "scope", "part.*"
    )
    return matches_df.filter(f"role != '{SCOPE_END}'").distinct()


def _find_linked_candidates(matches_df: DataFrame, reach: int) -> DataFrame:
    """Return low-confidence candidates that have the required supporting matches in their scope.

    Low-confidence matches are range-joined on bins about ``reach`` wide, each of which fits only a
    few matches. High-confidence matches are aggregated to a maximum start and minimum end per scope
    and role, which is enough to tell whether any of them is disjoint from a candidate. Both joins
    therefore stay linear in the number of matches per paragraph.
    """
    scope_keys = ["row_key", "scope"]
    low_confidence_df = matches_df.filter("NOT certain")
    bins_template = (
        "explode(sequence((start - {0}) DIV {1}, (end + {0}) DIV {1})) AS bin"
    )
    support_sql = "struct(start, end, role, certain) AS mate"
    gap_sql = "greatest(mate.start - end, start - mate.end)"
    candidates_df = low_confidence_df.selectExpr(
        "*", bins_template.format(0, reach + 1)
    )
    support_df = low_confidence_df.selectExpr(
        *scope_keys, support_sql, bins_template.format(reach, reach + 1)
    )
    nearby_pairs_df = candidates_df.join(
        support_df.hint("merge"), [*scope_keys, "bin"]
    ).filter(f"{gap_sql} <= {reach}")
    by_role = matches_df.filter("certain").groupBy(*scope_keys, "role", "certain")
    bounds_df = by_role.agg(F.max("start").alias("start"), F.min("end").alias("end"))
    scope_pairs_df = low_confidence_df.join(
        bounds_df.selectExpr(*scope_keys, support_sql).hint("merge"), scope_keys
    )
    pairs_df = (
        nearby_pairs_df.drop("bin")
        .unionByName(scope_pairs_df)
        .filter(f"mate.role != role AND {gap_sql} >= 0")
    )
    support_flags_df = pairs_df.groupBy(
        "row_key", "start", "end", "kind_no", "role"
    ).agg(
        expr(f"any(mate.role = '{IDENTIFIER}') AS by_identifier"),
        expr(f"any(mate.role = '{SECRET}') AS by_secret"),
        expr(f"any(mate.role = '{SECRET}' AND mate.certain) AS by_certain_secret"),
    )
    return support_flags_df.filter(_COMPLEMENTS)
