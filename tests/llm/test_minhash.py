"""Test near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from loanloom.llm import jobs, jobs_sql
from loanloom.llm.components import connected_components
from loanloom.llm.minhash import MinHash, drop_near_duplicates, group_near_duplicates
from loanloom.llm.rare_shingles import possible_links
from loanloom.sizing import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_DDL,
    documents,
    generate_text,
    make_dirty_documents,
)
from tests.support import assert_same_rows, rows, run_duckdb_query

SHINGLE_SETS_DDL = "id bigint, shingles array<bigint>"


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_connected_components(num_nodes, edges):
    components = {node: {node} for node in range(num_nodes)}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in range(num_nodes)]


def edited(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("max_strays", [10, 4_096])
def test_splitting_groups_preserves_matches_near_threshold(spark, max_strays):
    rng = random.Random(0)
    chain_words = generate_text(3, 400).split()
    texts = [
        *(
            edited(generate_text(1, 120), rng.choice([1, 1, 2, 3]), rng)
            for _ in range(120)
        ),
        *(
            f"{generate_text(2, 60)} {generate_text(100 + n, rng.randint(1, 12))}"
            for n in range(80)
        ),
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 300, 6)),
        *[generate_text(4, 50)] * 100,
        *(
            generate_text(5, 24),
            generate_text(5, 21),
            generate_text(6, 24),
            generate_text(6, 20),
            "A b",
            "a\tB",
            "É",
            "é",
        ),
        *(
            generate_text(7, 30_000),
            generate_text(7, 29_000),
            *EDGE_CASE_TEXTS,
            None,
            "",
        ),
    ]
    rng.shuffle(texts)
    shingle_sets = list(map(shingle_set, texts))
    edges = [
        (src, dst)
        for (src, a), (dst, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and 100 * (overlap := len(a & b)) >= 85 * (len(a) + len(b) - overlap)
    ]
    roots = reference_connected_components(len(texts), edges)
    minhash = MinHash(85, block_rows=16, max_strays=max_strays)
    result = group_near_duplicates(documents(spark, texts), minhash)
    assert rows(result) == [
        (n, len(shingle_sets[n]), root, root == n) for n, root in enumerate(roots)
    ]


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_rare_shingles_connect_all_similar_pairs(spark, percent):
    rng = random.Random(percent)
    pools = [[*range(-8, 0), *range(100 * n, 100 * n + 14)] for n in range(150)] * 2
    shingle_sets = [set(rng.sample(pool, rng.randint(12, 22))) for pool in pools]
    shingles_df = create_local_df(
        spark, [*enumerate(map(list, shingle_sets))] * 2, SHINGLE_SETS_DDL
    )
    roots = reference_connected_components(
        len(shingle_sets), rows(possible_links(shingles_df, percent))
    )
    pairs = itertools.combinations(zip(shingle_sets, roots), 2)
    is_connected = [
        x == y for (a, x), (b, y) in pairs if 100 * len(a & b) >= percent * len(a | b)
    ]
    assert len(is_connected) > 10 and all(is_connected)


def test_rare_shingles_separate_pages_with_shared_boilerplate(spark):
    pages = [
        [*range(-90, 0), *range(n // 2 * 10, n // 2 * 10 + 10)] for n in range(400)
    ]
    edges_df = possible_links(
        create_local_df(spark, [*enumerate(pages), (400, [])], SHINGLE_SETS_DDL), 85
    )
    assert rows(edges_df.distinct()) == [(n + 1, n) for n in range(0, 400, 2)]


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash = MinHash(bits=bits)
    sketch = minhash.sketcher()
    for prefix_length, similarity in ((4, 0), (54, 0.5), (89, 0.85)):
        pairs = (
            [sketch(generate_text(n, size))[2] for size in (104, prefix_length)]
            for n in range(150)
        )
        estimates = [minhash.estimate(*minhash.unpacked(pair)) for pair in pairs]
        assert np.mean(estimates) == pytest.approx(similarity, abs=0.015)
        assert np.std(estimates) < 0.08
    assert len(sketch("text")[2]) == 32 * bits


def test_band_collision_rate_matches_theoretical_rate():
    minhash = MinHash(85)
    sketch, (_, rows_per_band) = minhash.sketcher(), minhash.banding()
    collisions = [
        sketch(generate_text(n, 24))[3] == sketch(generate_text(n, 21))[3]
        for n in range(1_000)
    ]
    assert np.mean(collisions) == pytest.approx(0.85**rows_per_band, abs=0.01)
    assert np.any(collisions, axis=1).all()


def test_connected_components_on_chains_and_random_edges(spark):
    rng = random.Random(0)
    edges = list(itertools.pairwise(rng.sample(range(60), 60)))
    edges += [rng.sample(range(60, 400), 2) for _ in range(170)]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], "id bigint, parent bigint"
    )
    expected = [
        (n, root)
        for n, root in enumerate(reference_connected_components(400, edges))
        if root != n
    ]
    assert rows(connected_components(edges_df)) == expected


def test_handles_dirty_and_empty_input(spark):
    docs = make_dirty_documents(spark, "a b", ["kept", "digest", "group"])
    docs = docs.union(
        docs.filter("text IS NOT NULL").limit(1).withColumn("doc_id", docs.doc_id + 1)
    )
    expected_groups = [
        (None, 1, None, True),
        (1, 0, 1, True),
        *[(1, 1, 1, True)] * 2,
        (2, 1, 1, False),
    ]
    assert rows(group_near_duplicates(docs)) == expected_groups
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "a b"),
        (1, None),
        (1, "a b"),
    ]
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_all_texts_with_same_id_contribute_edges(spark):
    texts = [
        (doc_id, generate_text(seed, size))
        for doc_id, seed in ((1, 1), (3, 3))
        for size in (100, 101)
    ]
    texts += [
        (2, generate_text(1, 102)),
        (2, generate_text(3, 102)),
        (4, generate_text(4, 100)),
    ]
    grouped_df = group_near_duplicates(create_local_df(spark, texts, DOCUMENTS_DDL))
    assert set(rows(grouped_df, "doc_id", "component_id")) == {
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
    }


def test_job_matches_reference_sql(spark, given):
    expected = run_duckdb_query(jobs_sql.SHINGLE_COMPONENTS, given)
    assert_same_rows(jobs.near_duplicates(spark, given).toArrow(), expected)
