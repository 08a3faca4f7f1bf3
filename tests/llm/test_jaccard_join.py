import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    multiset,
    make_random_text,
    split_words,
)
from tests.made_up import make_df
from tickgrove.llm import jaccard_join
from tickgrove.llm.components import connected_components
from tickgrove.llm.incidence import count_overlaps
from tickgrove.llm.jaccard_join import (
    SimilaritySettings,
    remove_near_duplicate_docs,
    find_similar_pairs,
    similarity_components,
)
from tickgrove.llm.parity_sketches import iter_candidate_pairs, build_parity_sketches
from tickgrove.llm.scratch import scratch_space


def shingle_set(text, width):
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_similar_pairs(sets, percent):
    return [
        (left_id, right_id, overlap, overlap / (len(left) + len(right) - overlap))
        for (left_id, left), (right_id, right) in combinations(sets, 2)
        if (overlap := len(left & right))
        and 100 * overlap >= percent * (len(left) + len(right) - overlap)
    ]


def reference_components(rows, width, percent):
    sets = [shingle_set(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for left, right, *_ in reference_similar_pairs(enumerate(sets), percent):
        if labels[left] != labels[right]:
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    members = [
        [
            doc_id
            for (doc_id, _), other_label in zip(rows, labels)
            if other_label == label
        ]
        for label in labels
    ]
    return [
        (doc_id, len(shingles), min(set(ids) - {None}, default=None), len(ids))
        for (doc_id, _), shingles, ids in zip(rows, sets, members)
    ]


def make_near_duplicate_corpus():
    """Build a corpus with clusters near the threshold, a chain, a shared passage, and short tiny-vocabulary texts."""
    rng = random.Random(0)
    chain = make_random_text("chain", 400).split()
    texts = [
        apply_random_edits(make_random_text(cluster, 40 * cluster), seed, seed % 5)
        for cluster in range(1, 7)
        for seed in range(25)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 4)]
    texts += [
        f"{make_random_text('passage', 80)} {make_random_text(seed, seed % 12)}"
        for seed in range(60)
    ]
    texts += [
        make_random_text(seed, rng.randint(1, 25), vocabulary=2) for seed in range(150)
    ]
    texts += ["One two", "one\tTWO ", "É", "é"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@given(st.lists(st.sets(st.integers(0, 15), min_size=1), min_size=1, max_size=30))
def test_count_overlaps_returns_pairwise_intersection_sizes(sets):
    overlaps = count_overlaps(
        np.array([column for row in sets for column in row]),
        np.array([len(row) for row in sets]),
    )
    assert (
        overlaps.tolist()
        == np.triu([[len(left & right) for right in sets] for left in sets], 1).tolist()
    )


@pytest.mark.parametrize(
    ("width", "percent", "block_rows"), [(3, 90, 512), (3, 90, 3), (5, 80, 4)]
)
def test_components_match_brute_force(spark, request, width, percent, block_rows):
    if block_rows == 3:
        request.getfixturevalue("nothing_is_small")
    rows = make_near_duplicate_corpus() + EDGE_CASE_ROWS
    components = similarity_components(
        documents(spark, rows), SimilaritySettings(width, percent / 100, block_rows)
    )
    assert multiset(components) == multiset(reference_components(rows, width, percent))


def test_finds_all_pairs_of_distinct_sets_at_or_above_threshold(spark):
    rows = make_near_duplicate_corpus()
    representatives = {}
    expected_members = [
        (doc_id, representatives.setdefault(shingle_set(text, 3), doc_id))
        for doc_id, text in rows
    ]
    members, links = find_similar_pairs(
        documents(spark, rows), SimilaritySettings(3, 0.8, block_rows=5)
    )
    expected = reference_similar_pairs(
        [(doc_id, shingles) for shingles, doc_id in representatives.items()], 80
    )
    assert multiset(members) == multiset(expected_members) and multiset(
        links
    ) == multiset(expected)
    assert 0.8 in [link[-1] for link in expected]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = make_random_text("original", 200)
    duplicates = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (7, text.upper()),
    ]
    deduped_df = remove_near_duplicate_docs(
        documents(spark, EDGE_CASE_ROWS + duplicates + [(8, ""), (8, "")])
    )
    assert multiset(deduped_df) == multiset(
        documents(spark, [*set(EDGE_CASE_ROWS), duplicates[1], (8, ""), (8, "")])
    )


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(300), 300)
    links = make_df(
        spark, "one long, other long", [*zip(nodes, nodes[1:]), (1000, 1001), (7, 7)]
    )
    with scratch_space(spark) as scratch:
        assert dict(connected_components(links, scratch).collect()) == dict.fromkeys(
            range(1, 300), 0
        ) | {1001: 1000}


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of tile rows passed to each block matrix multiplication."""
    original_multiply = jaccard_join._BlockMatrixProduct._multiply
    counts = []

    def spy_multiply(product, tiles, spanning):
        counts.append(tiles.count())
        return original_multiply(product, tiles, spanning)

    monkeypatch.setattr(jaccard_join._BlockMatrixProduct, "_multiply", spy_multiply)
    return counts


def test_large_cluster_with_outliers_avoids_all_pairs_comparison(spark, tile_rows):
    text = make_random_text("original", 300)
    rows = [
        (seed, apply_random_edits(text, seed, 1 if seed % 50 else 8))
        for seed in range(2000)
    ]
    components = similarity_components(
        documents(spark, rows), SimilaritySettings(3, 0.9, block_rows=40)
    )
    assert components.filter("component_id = 1").count() == 1960
    assert sum(tile_rows) < 5 * len(rows)


def test_off_diagonal_tiles_are_pruned_to_candidates_for_templated_texts(
    spark, monkeypatch
):
    original_other_tiles = jaccard_join._BlockMatrixProduct._other_tiles
    off_diagonal_counts = []

    def spy_other_tiles(product, blocks):
        off_diagonal_counts.append(
            (tiles := original_other_tiles(product, blocks)).count()
        )
        return tiles

    monkeypatch.setattr(
        jaccard_join._BlockMatrixProduct, "_other_tiles", spy_other_tiles
    )
    rng = random.Random(0)
    variants = [[rng.randrange(4) for _ in range(25)] for _ in range(800)]
    # Changing three template slots keeps a pair above the similarity threshold; changing four puts it just below.
    for i, original in enumerate(variants[:40]):
        changed_slots = rng.sample(range(1, 25), 3 + i % 2)
        variants.append(
            [
                (value + (slot in changed_slots)) % 4
                for slot, value in enumerate(original)
            ]
        )
    texts = (
        " ".join(
            f"w{position}" if position % 8 else f"w{position}-{variant[position // 8]}"
            for position in range(200)
        )
        for variant in variants
    )
    rows = list(enumerate(texts))
    components = similarity_components(
        documents(spark, rows),
        SimilaritySettings(3, 0.9, block_rows=16, panel_blocks=4),
    )
    assert multiset(components) == multiset(reference_components(rows, 3, 90))
    assert components.filter("component_size = 2").count() == 40
    assert 0 < sum(off_diagonal_counts) <= 80


@given(
    st.integers(0, 2**32), st.integers(1, 700), st.sampled_from([10, 50, 80, 90, 100])
)
def test_sketch_filter_has_no_false_negatives_at_any_width(seed, size, percent):
    rng = random.Random(seed)
    threshold = Fraction(percent, 100)
    columns = [rng.getrandbits(64) - 2**63 for _ in range(size)]
    size_ratios = [
        1,
        1,
        *(rng.uniform(percent / 120, 1) for _ in range(20)),
        percent / 100,
    ]
    sets = sorted(
        (rng.sample(columns, max(1, round(ratio * size))) for ratio in size_ratios),
        key=len,
    )
    sketches = build_parity_sketches(pa.array(sets), threshold)
    all_indices = np.arange(len(sets))
    batches = iter_candidate_pairs(
        sketches, np.array(list(map(len, sets))), all_indices, all_indices, threshold
    )
    candidates = [pair for batch in batches for pair in zip(*batch)]
    assert len(candidates) == len(set(candidates))
    assert {
        link[:2] for link in reference_similar_pairs(enumerate(map(set, sets)), percent)
    } <= set(candidates)
