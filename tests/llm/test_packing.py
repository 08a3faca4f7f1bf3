import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, multiset
from tickgrove.llm.packing import (
    PackingTree,
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    tokenize_pieces,
)
from tickgrove.llm.tokenizer import pack_ids, get_tokenizer_path


def reference_best_fit(sizes, capacity):
    fills = []
    for size in sorted(sizes, reverse=True):
        candidates = [fill for fill in fills if fill + size <= capacity]
        if candidates:
            fills[fills.index(max(candidates))] += size
        else:
            fills.append(size)
    return sorted(fills)


def validate_and_get_fills(packed, capacity):
    fills = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == fills[row.sequence_id]
        fills[row.sequence_id] += row.length
    assert max(fills.values()) <= capacity
    return list(fills.values())


@given(st.lists(st.integers(1, 20), max_size=60))
def test_single_partition_packing_matches_reference_best_fit(sizes):
    bin_ids, _ = best_fit_decreasing(np.array(sizes, np.int64), 20)
    assert sorted(filter(None, np.bincount(bin_ids, sizes))) == reference_best_fit(
        sizes, 20
    )


def test_sequences_preserve_all_document_tokens(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [*EDGE_CASE_ROWS, *((size, " a" * size) for size in (62, 63, 64, 127, 128))]
    packed = pack_pieces(tokenize_pieces(documents(spark, rows), path, 64, 2), 64)
    expected = []
    reference_tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        boundaries = [0, *range(len(ids), 0, -64)[::-1]]
        expected += [
            (doc_id, n, start, end - start, pack_ids(ids[start:end]))
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    pieces = packed.collect()
    assert multiset(row[:5] for row in pieces) == multiset(expected)
    validate_and_get_fills(pieces, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )


def test_deep_packing_tree_approximates_global_best_fit(spark, uncoalesced):
    rng = random.Random(0)
    rows = [(piece_id, rng.randint(1, 30)) for piece_id in range(2000)]
    packed = pack_pieces(
        documents(spark, rows, "id long, length int"),
        1000,
        PackingTree(partition_items=24, fan_in=4),
    ).collect()
    assert multiset((row.id, row.length, row.row) for row in packed) == multiset(
        (*row, "extra") for row in rows
    )
    assert (
        len(validate_and_get_fills(packed, 1000))
        <= 1.4 * len(reference_best_fit([length for _, length in rows], 1000))
        < 2000 / 24
    )


def test_unfillable_bins_do_not_accumulate_at_root(spark):
    pieces = spark.range(500).selectExpr("6 AS length")
    assert (
        validate_and_get_fills(
            pack_pieces(
                pieces, 10, PackingTree(partition_items=50, fan_in=4)
            ).collect(),
            10,
        )
        == [6] * 500
    )


def test_no_mergeable_bins_remain(spark):
    rng = random.Random(0)
    rows = [(rng.randint(85, 95),) for _ in range(40)] + [
        (rng.randint(40, 58),) for _ in range(40)
    ]
    packed = pack_pieces(
        documents(spark, rows, "length int"),
        100,
        PackingTree(partition_items=4, fan_in=4),
    ).collect()
    assert (
        len(packed) == len(rows)
        and sum(sorted(validate_and_get_fills(packed, 100))[:2]) > 100
    )


def test_pieces_with_invalid_length_are_kept_unassigned(spark):
    packed = pack_pieces(
        documents(spark, [(None,), (0,), (11,), (10,)], "length long"), 10
    )
    assert multiset(packed.select("length", "offset")) == multiset(
        [(None, None), (0, None), (11, None), (10, 0)]
    )
    with pytest.raises(ValueError):
        PackingTree(fan_in=1)
