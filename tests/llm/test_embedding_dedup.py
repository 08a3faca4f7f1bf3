"""Test embedding deduplication against a brute-force all-pairs comparison. All vectors are synthetic."""

import math

import numpy as np
import pytest

from tests.llm.corpus import documents, multiset
from tickgrove.llm import embedding_dedup
from tickgrove.llm.cross_polytope import (
    HashFamily,
    probes_collide,
    apply_random_rotation,
)
from tickgrove.llm.embedding_dedup import (
    CosineSearchSettings,
    embedding_groups,
    remove_near_duplicates,
)
from tickgrove.llm.embedding_recall import measure_recall

NEAR_PERFECT_RECALL = 1 - 1e-6


def embeddings(spark, rows, element_type="float"):
    rows = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    ]
    df = documents(spark, rows, f"vec_id long, embedding array<{element_type}>")
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in ("vector", "node", "kept", "n_links"))
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    vectors, noise = l2_normalize(vectors), rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_groups(vectors):
    unit_vectors = l2_normalize(vectors.astype(np.float32).astype(np.float64))
    adjacency, labels = unit_vectors @ unit_vectors.T >= 0.9, np.arange(len(vectors))
    while (
        labels != (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = new_labels
    return [
        (row, adjacency[row].sum() - 1, labels[row], labels[row] == row)
        for row in range(len(vectors))
    ]


@pytest.fixture(scope="module")
def mixed():
    """Return unrelated vectors, a chain, a large cluster with partly connected outer members, and exact duplicates."""
    rng = np.random.default_rng(0)
    chain = [rng.standard_normal((1, 48))]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(chain[-1], 0.92, rng))
    cluster = make_vectors_at_cosine(
        np.repeat(rng.standard_normal((1, 48)), 300, axis=0),
        rng.uniform(0.9, 1, (300, 1)),
        rng,
    )
    vectors = np.vstack(
        [
            rng.standard_normal((300, 48)),
            *chain,
            cluster,
            cluster[:30],
            *[chain[0]] * 50,
            3 * chain[5],
        ]
    )
    return rng.permutation(vectors)


@pytest.mark.parametrize(
    "sizes", [{}, dict(block_rows=40), dict(block_rows=100, sample_rows=0)]
)
def test_groups_match_brute_force_for_bucket_clique_and_block_paths(
    spark, mixed, sizes
):
    groups = embedding_groups(
        embeddings(spark, enumerate(mixed)),
        CosineSearchSettings(recall=NEAR_PERFECT_RECALL, probes=4, **sizes),
    )
    assert multiset(groups) == multiset(reference_groups(mixed))


def test_high_recall_at_threshold_with_no_false_positives(spark, nothing_is_small):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((2000, 64))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:1000], 0.9001, rng),
            make_vectors_at_cosine(base_vectors[1000:], 0.8999, rng),
        ]
    )
    linked_df = embedding_groups(embeddings(spark, enumerate(vectors))).filter(
        "n_links > 0"
    )
    expected = multiset(row for row in reference_groups(vectors) if row[1])
    assert (
        multiset(linked_df) <= expected
        and linked_df.count() >= 0.98 * expected.total() == 1960
    )


@pytest.mark.parametrize(
    ("buckets", "length"), [(1, 5), (10**4, 64), (10**7, 64), (10**5, 384)]
)
def test_hash_family_maintains_recall_across_sizes(buckets, length):
    rng = np.random.default_rng(2)
    family = HashFamily.sized(buckets, probes=2, cosine=0.9, recall=0.99, seed=0)
    vectors = rng.standard_normal((1000, length))
    assert (
        probes_collide(
            family.buckets(vectors),
            family.buckets(make_vectors_at_cosine(vectors, 0.9, rng)),
        )
        .any(axis=1)
        .mean()
        >= 0.97
    )
    if length >= 64:
        assert (
            probes_collide(
                family.buckets(vectors), family.buckets(vectors[::-1])
            ).mean()
            < 0.002
        )


def test_random_rotation_preserves_angles():
    rotated = apply_random_rotation(np.eye(128), np.random.default_rng(0))
    assert np.allclose(rotated.T @ rotated, np.eye(128)) and np.abs(rotated).max() < 0.5


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    original_tiles = embedding_dedup._tiles
    tile_row_counts = []
    cluster = make_vectors_at_cosine(
        np.repeat(rng.standard_normal((1, 64)), 3000, axis=0), 0.99, rng
    )
    vectors = np.vstack([cluster, rng.standard_normal((500, 64))])
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_row_counts.append(original_tiles(*args).count())
        or original_tiles(*args),
    )
    groups = embedding_groups(
        embeddings(spark, enumerate(vectors)), CosineSearchSettings(block_rows=50)
    )
    assert multiset(groups) == multiset(reference_groups(vectors))
    assert max(tile_row_counts) < 3 * len(vectors)


def test_detects_clique_that_a_table_sample_would_miss(spark, monkeypatch):
    rng = np.random.default_rng(4)
    original_clique_links = embedding_dedup._clique_links
    link_counts = []
    cluster = make_vectors_at_cosine(
        np.repeat(rng.standard_normal((1, 64)), 200, axis=0), 0.995, rng
    )
    vectors = np.vstack([cluster, rng.standard_normal((4000, 64))])

    def spy_clique_links(index):
        link_counts.append((links := original_clique_links(index)).count())
        return links

    monkeypatch.setattr(embedding_dedup, "_clique_links", spy_clique_links)
    groups = embedding_groups(
        embeddings(spark, enumerate(vectors)),
        CosineSearchSettings(block_rows=60, sample_rows=12),
    )
    assert multiset(groups) == multiset(reference_groups(vectors))
    assert link_counts == [200]


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1e299]),
        (21, [1e-300, -0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [(23, [-1.0, 0.0]), (None, None), (24, [1.0] * 5000), (25, [2.0] * 5000)]
    df = embeddings(spark, [*enumerate(invalid_vectors), *rows], "double")
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), 22, 23, None)
    ]
    linked = [(20, 3, 20, True)] * 2 + [
        (None, 3, 20, False),
        (21, 3, 20, False),
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]
    assert multiset(groups := embedding_groups(df)) == multiset(singletons + linked)
    assert measure_recall(df, groups, every=1) == (11, 11)
    assert measure_recall(df.limit(0), groups.limit(0)).share == 1
    deduped_df = remove_near_duplicates(df)
    assert deduped_df.columns == df.columns and deduped_df.count() == df.count() - 2


def test_cosine_threshold_is_inclusive(spark):
    df = embeddings(spark, [(1, [1.0, 0.0, 0.0, 0.0]), (2, [9.0, 3.0, 3.0, 1.0])])
    assert multiset(embedding_groups(df)) == multiset(
        [(1, 1, 1, True), (2, 1, 1, False)]
    )


def test_measure_recall_detects_links_missed_by_low_recall_search(spark, mixed):
    df = embeddings(spark, enumerate(mixed))
    groups = embedding_groups(df, CosineSearchSettings(recall=0.2, probes=1))
    recall = measure_recall(df, groups, CosineSearchSettings(block_rows=70), every=3)
    assert recall.exist == sum(
        n_links for _, n_links, *_ in reference_groups(mixed)[::3]
    )
    assert 0.2 < recall.share < 0.9
