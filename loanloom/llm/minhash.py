"""Near-duplicate detection with b-bit MinHash (Li and König 2010).

1. Collapse any number of documents with identical shingle sets into one representative.
2. Generate candidates from documents that share an LSH band.
3. Cluster candidates whose b-bit signatures give a high enough estimated similarity.
4. Verify matches within each cluster using exact Jaccard similarity.

Texts are shuffled only for the last step, and no step enumerates all pairs in a group. Large groups
of similar documents that fall below the threshold are first split by prefix filtering.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, row_number, xxhash64

from loanloom.functions.sql import quote
from loanloom.llm.components import SkewFallback, connected_components, link_groups
from loanloom.llm.documents import ID, TEXT, TEXT_OR_EMPTY, unused_column_name
from loanloom.llm.rare_shingles import possible_links
from loanloom.llm.tasks import add_text_analysis
from loanloom.operators.joins import skew_aware_join, lookup_join, salted_join
from loanloom.storage import materialize, tidy

# Probability that banding, or the similarity estimate, misses a pair exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-6

_SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, signature binary, bands array<bigint>"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash matcher for documents with a Jaccard similarity of at least ``percent``.

    A signature keeps the lowest ``bits`` bits of each of ``permutations`` minimum hashes. Groups
    are split into blocks of at most about ``block_rows`` documents and ``block_shingles`` shingles.
    Up to ``max_strays`` unconnected members of a group are compared with all its blocks; a group
    with more falls back to prefix filtering on rare shingles. Neither strategy loses matches.
    """

    percent: int = 80
    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    block_rows: int = 256
    block_shingles: int = 2_000_000
    max_strays: int = 4_096

    def __post_init__(self) -> None:
        if not (
            10 <= self.percent < 100
            and 1 <= self.bits <= 8
            and self.permutations % 64 == 0
        ):
            raise ValueError(
                "expected 10 to 99 percent, 1 to 8 bits and a multiple of 64 minima"
            )

    def banding(self) -> tuple[int, int]:
        """Return the count and width of the widest LSH bands that meet ``FALSE_NEGATIVE_RATE``."""
        for width in range(16, 0, -1):
            num_bands = math.ceil(
                math.log(FALSE_NEGATIVE_RATE)
                / math.log1p(-((self.percent / 100) ** width))
            )
            if num_bands * width <= self.permutations:
                return num_bands, width
        raise ValueError("too few permutations for this threshold")

    def corrected(self, num_matches: np.ndarray | int) -> np.ndarray | float:
        """Estimate similarity from the number of matching hashes, corrected for collisions."""
        collision_prob = 2.0**-self.bits
        return (num_matches / self.permutations - collision_prob) / (1 - collision_prob)

    @cached_property
    def least_estimate(self) -> float:
        """Cutoff on the estimate that meets ``FALSE_NEGATIVE_RATE`` for pairs at the threshold."""
        mismatch_prob = (1 - self.percent / 100) * (1 - 2.0**-self.bits)
        pmf = np.ones(1)
        for _ in range(self.permutations):
            pmf = np.convolve(pmf, [mismatch_prob, 1 - mismatch_prob])
        return self.corrected(int(np.searchsorted(np.cumsum(pmf), FALSE_NEGATIVE_RATE)))

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the similarity of ``signature`` to each of ``others``.

        Each signature is an array of 64-bit words with one row per bit plane.
        """
        mismatches = np.bitwise_count(np.bitwise_or.reduce(others ^ signature, axis=-2))
        return self.corrected(self.permutations - mismatches.sum(axis=-1))

    def unpacked(self, signatures: Sequence[bytes]) -> np.ndarray:
        """Deserialize signatures into the array layout that ``estimate`` expects."""
        words = np.frombuffer(b"".join(signatures), np.uint64)
        return words.reshape(len(signatures), self.bits, -1)

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's word shingles."""
        words = text.encode().lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingle_hashes = word_hashes[: max(len(words) - self.shingle_words, 0) + 1]
        for offset in range(1, min(self.shingle_words, len(words))):
            shingle_hashes = (
                _mix_hashes(shingle_hashes)
                + word_hashes[offset : offset + len(shingle_hashes)]
            )
        sorted_hashes = np.sort(shingle_hashes)
        return sorted_hashes[np.diff(sorted_hashes, prepend=~sorted_hashes[:1]) != 0]

    def sketcher(self) -> Callable[[str], tuple]:
        """Return a function mapping text to (shingle count, digest, signature, band keys)."""
        num_bands, width = self.banding()
        seeds = _mix_hashes(
            _mix_hashes(np.arange(1, self.permutations + 1, dtype=np.uint64))
        )
        multipliers = seeds.astype(np.uint32) | 1
        weights = seeds[: num_bands * width] | 1
        bit_planes = np.arange(self.bits, dtype=np.uint8)[:, None]

        def compute_sketch(text: str) -> tuple:
            shingles = self.shingles(text)
            if not len(shingles):
                return 0, None, None, None
            # Multiplying by an odd number permutes the odd 32-bit numbers.
            keys = (shingles >> 32).astype(np.uint32)[:, None] | 1
            starts = range(0, len(keys), _SHINGLE_BATCH_SIZE)
            batch_minima = [
                (keys[i : i + _SHINGLE_BATCH_SIZE] * multipliers).min(axis=0)
                for i in starts
            ]
            minima = _mix_hashes(np.min(batch_minima, axis=0).astype(np.uint64))
            signature = np.packbits((minima.astype(np.uint8) >> bit_planes) & 1)
            band_keys = (
                (minima[: len(weights)] * weights).reshape(num_bands, width).sum(axis=1)
            )
            digest = xxhash.xxh3_128_digest(shingles)
            return len(shingles), digest, signature.tobytes(), band_keys.view(np.int64)

        return compute_sketch

    def likely_links(self, signatures: Sequence[bytes]) -> Callable:
        """Return a predicate that matches signatures, given by index, on estimated similarity."""
        matrix = self.unpacked(signatures)
        cutoff = self.least_estimate
        return (
            lambda index, other_indices: self.estimate(
                matrix[index], matrix[other_indices]
            )
            >= cutoff
        )

    def confirmed_links(self, texts: Sequence[str]) -> Callable:
        """Return a predicate that matches texts, given by index, on exact Jaccard similarity."""
        sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in sets])
        vocab, inverse = np.unique(np.concatenate(sets), return_inverse=True)
        shingle_ids = np.split(inverse, np.cumsum(sizes)[:-1])
        mask = np.zeros(len(vocab), bool)

        def meets_threshold(index: int, other_indices: np.ndarray) -> np.ndarray:
            mask[shingle_ids[index]] = True
            intersection = np.array(
                [np.count_nonzero(mask[shingle_ids[i]]) for i in other_indices]
            )
            mask[shingle_ids[index]] = False
            union = sizes[index] + sizes[other_indices] - intersection
            return (intersection > 0) & (100 * intersection >= self.percent * union)

        return meets_threshold


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> 32)


@tidy
def group_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the component's minimum id) and ``kept`` per row.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than one shingle
    forms a single shingle. Null and blank texts never match. Rows with a null id never match
    either; they are kept with a null component. Rows that share an id are treated as one document
    with the matches of all its texts. Other columns are ignored.
    """
    texts = docs.selectExpr(f"bigint({ID}) AS id", f"{TEXT_OR_EMPTY} AS {TEXT}")
    sketches_df = materialize(
        add_text_analysis(texts, minhash.sketcher, _SKETCH_SCHEMA).drop(TEXT)
    )
    valid_df = sketches_df.filter("id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = (
        first(name).alias(name) for name in ("n_shingles", "signature", "bands")
    )
    originals = materialize(
        valid_df.groupBy("digest").agg(F.min("id").alias("id"), *sketch_aggs)
    )
    canonical_ids_df = originals.selectExpr("digest", "id AS parent")
    exact_edges_df = salted_join(
        valid_df.select("digest", "id"), canonical_ids_df, ["digest"], "left"
    )
    skew_fallback = SkewFallback(
        minhash.max_strays, partial(_link_skewed_group, originals, texts, minhash)
    )
    candidate_edges_df = link_groups(
        _find_lsh_candidates(originals, minhash), minhash.likely_links, skew_fallback
    )
    members_df = _get_component_members(
        connected_components(candidate_edges_df), originals, texts, minhash
    )
    verified_edges_df = link_groups(members_df, minhash.confirmed_links, skew_fallback)
    parents_df = connected_components(
        verified_edges_df.union(exact_edges_df.filter("id != parent").drop("digest"))
    )
    return sketches_df.join(parents_df, "id", "left").selectExpr(
        f"id AS {ID}",
        "n_shingles",
        "coalesce(parent, id) AS component_id",
        "parent IS NULL AS kept",
    )


@tidy
def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are also deduplicated.
    """
    row_num_col = unused_column_name(docs)
    duplicate_ids_df = (
        group_near_duplicates(docs, minhash).filter("NOT kept").select(ID)
    )
    retained_df = docs.join(materialize(duplicate_ids_df), ID, "left_anti")
    dedup_window = Window.partitionBy(ID, xxhash64(TEXT)).orderBy(ID)
    deduped_df = retained_df.withColumn(
        row_num_col, row_number().over(dedup_window)
    ).filter(col(row_num_col) == 1)
    return deduped_df.select(*map(quote, docs.columns))


def _find_lsh_candidates(originals: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members and signatures of each LSH bucket with at least two documents."""
    bands_df = originals.selectExpr("id", "digest", "explode(bands) AS group")
    buckets_df = bands_df.groupBy("group").agg(
        count("*").alias("size"), expr("bit_xor(xxhash64(digest)) AS membership")
    )
    # Near-duplicates collide in most bands, so deduplicate buckets with identical members.
    by_membership = buckets_df.filter("size > 1").groupBy("size", "membership")
    distinct_buckets_df = by_membership.agg(F.min("group").alias("group"))
    sizes_df = distinct_buckets_df.selectExpr(
        "group", "size", f"ceil(size / {minhash.block_rows}) AS blocks"
    )
    members_df = salted_join(
        bands_df.drop("digest"), sizes_df, ["group"], "left"
    ).dropna()
    signatures_df = originals.selectExpr("id", "signature AS payload")
    return materialize(members_df.join(signatures_df.hint("merge"), "id"))


@tidy
def _link_skewed_group(
    originals: DataFrame, texts: DataFrame, minhash: MinHash, ids: DataFrame
) -> DataFrame:
    """Return verified edges among ``ids``, using prefix filtering to generate candidates."""

    def extract_shingles(text: str) -> tuple[np.ndarray]:
        return (minhash.shingles(text).view(np.int64),)

    group_texts_df = lookup_join(texts, ids, ["id"], "left_semi")
    sets = add_text_analysis(
        group_texts_df, lambda: extract_shingles, "shingles array<bigint>"
    )
    parents_df = connected_components(possible_links(sets, minhash.percent))
    return link_groups(
        _get_component_members(parents_df, originals, texts, minhash),
        minhash.confirmed_links,
    )


def _get_component_members(
    parents_df: DataFrame, originals: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the members of each candidate component with their texts, without duplicate rows."""
    roots_df = parents_df.selectExpr("parent AS id", "parent").distinct()
    components_df = parents_df.union(roots_df).toDF("id", "group")
    members_df = materialize(
        components_df.join(originals.select("id", "n_shingles").hint("merge"), "id")
    )
    num_blocks_sql = f"greatest(count(1) / {minhash.block_rows}, sum(n_shingles) / {minhash.block_shingles})"
    sizes_df = members_df.groupBy("group").agg(
        count("*").alias("size"),
        expr(f"least(ceil({num_blocks_sql}), count(1)) AS blocks"),
    )
    with_sizes_df = materialize(
        skew_aware_join(members_df.drop("n_shingles"), sizes_df, ["group"], "left")
    )
    return materialize(
        texts.withColumnRenamed(TEXT, "payload").join(with_sizes_df, "id").distinct()
    )
