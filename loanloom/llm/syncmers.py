"""Document fingerprints from closed syncmers (Edgar 2021), in SQL expressions alone.

A k-mer is a run of k tokens. It is an anchor if the smallest hash among its inner runs of s tokens
lies at its first or last place. That depends on the k-mer only, so an edit changes no anchor
outside it, and texts that share 2k - s - 1 tokens in a row are sure to share an anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanloom.functions.sql import let, literal, quote
from loanloom.llm.documents import TEXT

# Chinese and Japanese are written without spaces, so each of their characters is a word.
WORD_PATTERN = r"[^\s\x{2E80}-\x{9FFF}]+|[\x{2E80}-\x{9FFF}]"
CHARACTER_PATTERN = r"(?s)."


@dataclass(frozen=True)
class SyncmerConfig:
    """How anchors are chosen among the lower-cased matches of the pattern ``tokens``."""

    k: int = 5
    s: int = 2
    tokens: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("the inner length s must lie between 0 and k")

    def anchors(self, text: str) -> str:
        """An expression for a text's anchors, as (position in tokens, hash) in text order."""
        k, s = self.k, self.s
        inner_run = ", ".join(f"tokens[p + {step}]" for step in range(s))
        inner = (
            f"transform(sequence(0, size(tokens) - {s}), p -> xxhash64({inner_run}))"
        )
        window = [f"runs[p + {step}]" for step in range(k - s + 1)]
        closed = f"least({', '.join(window)}) IN ({window[0]}, {window[-1]})"
        chosen = f"""transform(
            filter(sequence(0, size(tokens) - {k}), p -> {closed}),
            p -> named_struct('position', p, 'hash', xxhash64({', '.join(window)})))"""
        found = f"IF(size(tokens) < {k}, array(), {let('runs', inner, chosen)})"
        whole = "array(named_struct('position', 0, 'hash', xxhash64(tokens)))"
        never_bare = let(
            "found", found, f"IF(size(found) > 0 OR size(tokens) = 0, found, {whole})"
        )
        tokens = f"regexp_extract_all(lower(coalesce({text}, '')), {literal(self.tokens)}, 0)"
        return let("tokens", tokens, never_bare)


def add_anchors(
    docs: DataFrame,
    syncmers: SyncmerConfig = SyncmerConfig(),
    text: str = TEXT,
    name: str = "anchors",
) -> DataFrame:
    """Add the fingerprint of the column ``text``: its anchors as (position, hash). No shuffle.

    A null, empty or blank text has no anchors. One too short to hold any has a single anchor for
    all its tokens. A k-mer whose smallest inner hash is tied counts if either edge has it.
    """
    return docs.withColumn(name, expr(syncmers.anchors(quote(text))))


def digest(anchors: str) -> str:
    """A hex SHA-256 that is equal for two fingerprints exactly when their likeness is 1."""
    return f"sha2(string(sort_array(array_distinct({anchors}.hash))), 256)"


def jaccard_similarity(first: str, second: str) -> str:
    """The share of all their anchor hashes that two fingerprints have in common; 1 if none."""
    common = f"size(array_intersect({first}.hash, {second}.hash))"
    return f"coalesce(try_divide({common}, size(array_union({first}.hash, {second}.hash))), 1D)"


def align_anchors(first: str, second: str) -> str:
    """The (first, second) positions of the anchors that occur just once in each fingerprint.

    They are sorted, so a shared passage shows as a run of pairs with a constant difference.
    """
    sides = (
        f"transform({anchors}, a -> named_struct('hash', a.hash, 'side', {side}, 'at', a.position))"
        for side, anchors in enumerate((first, second))
    )
    is_pair = """a.side = 0 AND get(merged, n + 1).side = 1 AND get(merged, n + 1).hash = a.hash
        AND NOT get(merged, n - 1).hash <=> a.hash AND NOT get(merged, n + 2).hash <=> a.hash"""
    pair = "named_struct('first', a.at, 'second', merged[n + 1].at)"
    pairs = f"sort_array(array_compact(transform(merged, (a, n) -> IF({is_pair}, {pair}, NULL))))"
    return let("merged", f"sort_array(concat({', '.join(sides)}))", pairs)
