"""NumPy routines that fit and score one block of trees for one series within a single task.

Regression trees follow Breiman, Friedman, Olshen and Stone, "Classification and Regression Trees" (1984), with an
exact search over all thresholds. The trees of a block are grown together, level by level. The rows of all nodes in a
level are stored contiguously in one array, so a level takes a few vectorized operations regardless of its node count.

The two targets are encoded as one complex number. A single cumulative sum then covers both, and the squared modulus
of a deviation is the squared error summed over both.

Nearly all of the work goes into scoring splits that aren't chosen. These are pruned using a cheap estimate with a
known error bound, and only the few remaining candidates are scored in full precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF = -1
MIN_GAIN = 1e-12  # A split must reduce the squared error by more than this.
TIE_TOLERANCE = 1e-9  # Gains within this relative tolerance of the best count as ties.

# With up to 2^11 rows (five years of daily data), a sort key fits in 32 bits and a split search fits in the CPU cache.
_ROW_BITS = 11
_TREES_PER_WALK = 50

# Exceeds both the relative error of a float32 score and `TIE_TOLERANCE`.
_ESTIMATE_TOLERANCE = 2e-6

# NumPy copies a broadcast row that is shorter than its buffer. Exiting `numpy.errstate` restores the previous size.
_BUFFER_SIZE = 1024

# glibc malloc returns free memory to the OS once it exceeds twice the largest block (of up to 32 MiB) freed so far.
_KEPT_BYTES = 30 * 2**20


class TreeNodes(NamedTuple):
    """The nodes of a block of trees. Node ``t`` is the root of tree ``t``; children are indexes into the block."""

    tree: np.ndarray
    depth: np.ndarray
    rows: np.ndarray
    value: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    right: np.ndarray


def bootstrap_draws(rows: int, tree_ids: range, seed: int) -> np.ndarray:
    """Count how often each tree samples each row. A tree's sample depends only on the seed, its id and ``rows``."""
    samples = (
        np.random.default_rng([seed, tree_id]).integers(rows, size=rows)
        for tree_id in tree_ids
    )
    return np.array([np.bincount(sample, minlength=rows) for sample in samples])


def grow(
    features: np.ndarray,
    targets: np.ndarray,
    draws: np.ndarray,
    max_depth: int | None,
    min_leaf: int,
) -> TreeNodes:
    """Grow one tree per row of ``draws`` on ``features`` (feature by row, 32-bit) and complex ``targets``."""
    _prime_allocator()
    features = np.ascontiguousarray(features)
    columns, ranks = _distinct_rankings(features)
    rank_keys = _build_rank_keys(ranks)
    in_bag = np.flatnonzero(draws > 0)
    row = in_bag % draws.shape[1]
    weight = draws.take(in_bag)
    tree = np.arange(len(draws))
    sizes = np.count_nonzero(draws, axis=1)
    levels = []
    for depth in count():
        starts = _start_offsets(sizes)
        row_targets = targets.take(row)
        value = np.add.reduceat(row_targets * weight, starts) / np.add.reduceat(
            weight, starts
        )
        feature, left, right = np.full((3, tree.size), LEAF)
        threshold, gain = np.zeros((2, tree.size))
        levels.append(
            TreeNodes(
                tree,
                np.full(tree.size, depth),
                sizes,
                value,
                feature,
                threshold,
                gain,
                left,
                right,
            )
        )

        can_split = (sizes >= 2 * min_leaf) & np.isfinite(value)
        if depth == max_depth or not can_split.any():
            break
        active_idx = np.repeat(can_split, sizes).nonzero()[0]
        row = row.take(active_idx)
        weight = weight.take(active_idx)
        sizes = sizes[can_split]
        deviation = (
            row_targets.take(active_idx) - np.repeat(value[can_split], sizes)
        ) * weight
        split, ranking, below, above, best_gain = _find_best_splits(
            rank_keys, row, weight, deviation, sizes, min_leaf
        )
        if not split.size:
            break

        parents = can_split.nonzero()[0][split]
        best_feature = columns[ranking]
        feature[parents], gain[parents] = best_feature, best_gain
        threshold[parents] = (
            features[best_feature, below].astype(np.float64)
            + features[best_feature, above]
        ) / 2
        first_child = sum(level.tree.size for level in levels)
        left[parents], right[parents] = first_child + np.arange(2 * split.size).reshape(
            2, -1
        )

        # The next level holds all left children, then all right ones.
        in_split_node = np.repeat(feature[can_split] != LEAF, sizes)
        feature_values = features.take(
            np.repeat(feature[can_split] * features.shape[1], sizes) + row
        )
        goes_left = feature_values <= np.repeat(threshold[can_split], sizes)
        next_idx = np.concatenate(
            [
                (in_split_node & goes_left).nonzero()[0],
                (in_split_node & ~goes_left).nonzero()[0],
            ]
        )
        left_sizes = np.add.reduceat(goes_left, _start_offsets(sizes))[split]
        row = row.take(next_idx)
        weight = weight.take(next_idx)
        tree = np.tile(tree[parents], 2)
        sizes = np.concatenate([left_sizes, sizes[split] - left_sizes])
    return TreeNodes(*map(np.concatenate, zip(*levels)))


def sum_leaf_values(
    inputs: np.ndarray,
    roots: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    value: np.ndarray,
) -> np.ndarray:
    """Traverse every tree for each row of ``inputs`` (feature by row) and sum the leaf values per row."""
    successors = np.where(
        feature == LEAF, np.arange(feature.size), [right, left]
    ).T.ravel()
    flat_inputs = inputs.T.ravel()
    row_starts = np.arange(0, inputs.size, len(inputs))
    sums = np.zeros(row_starts.size, np.complex128)
    for start in range(0, roots.size, _TREES_PER_WALK):
        node = np.repeat(
            roots[start : start + _TREES_PER_WALK, None], row_starts.size, axis=1
        )
        remaining_steps = feature.size
        while ((split_feature := feature.take(node)) != LEAF).any():
            if (remaining_steps := remaining_steps - 1) < 0:
                raise ValueError("A tree has a cycle.")
            node = successors.take(
                2 * node
                + (flat_inputs.take(row_starts + split_feature) <= threshold.take(node))
            )
        sums += value.take(node).sum(axis=0)
    return sums


def _prime_allocator() -> None:
    """Allocate and free one large, untouched block so that successive levels reuse memory instead of paging in more."""
    np.empty(_KEPT_BYTES, np.uint8)


def _distinct_rankings(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of the non-redundant features and, for each of them, the dense rank of every row.

    A feature that ranks the rows like an earlier one, or exactly in reverse, yields the same splits and loses every
    tie-break. Within a ticker this is usually true of both valuation ratios. A constant feature yields no split.
    """
    ranks = np.array([np.unique(values, return_inverse=True)[1] for values in features])
    columns = []
    seen = {np.zeros_like(ranks[0]).tobytes()}
    for column, rank in enumerate(ranks):
        if rank.tobytes() not in seen:
            seen.update([rank.tobytes(), (rank.max() - rank).tobytes()])
            columns.append(column)
    columns = np.array(columns or [0])
    return columns, ranks[columns]


def _build_rank_keys(ranks: np.ndarray) -> np.ndarray:
    """Shift the ranks into the middle bit field of a (node, rank, position) sort key. The result is row by ranking."""
    bits = _key_bits(ranks.shape[1])
    return np.ascontiguousarray(
        ranks.T << bits, np.uint32 if bits == _ROW_BITS else np.uint64
    )


def _key_bits(rows: int) -> int:
    return max(_ROW_BITS, rows.bit_length())


def _find_best_splits(
    rank_keys: np.ndarray,
    row: np.ndarray,
    weight: np.ndarray,
    deviation: np.ndarray,
    sizes: np.ndarray,
    min_leaf: int,
) -> tuple[np.ndarray, ...]:
    """Return the node, ranking, rows just below and above the threshold, and gain for each node that should split.

    A split whose left side has weight ``l`` of ``w`` and deviations summing to ``s`` gains ``|s|^2 w / (l (w - l))``.
    Ties are broken by the earliest ranking, then the lowest threshold. A node's deviations sum to 0, so a cumulative
    sum needs no reset between nodes; they are normalized so that one node's rounding error can't dominate the next.
    """
    starts = _start_offsets(sizes)
    l1_norm = np.add.reduceat(np.abs(deviation.view(np.float64)), 2 * starts)
    varies = l1_norm**2 > MIN_GAIN
    deviation = deviation * np.repeat(varies / np.maximum(l1_norm, MIN_GAIN), sizes)
    with np.errstate():
        np.setbufsize(_BUFFER_SIZE)
        node, split_pos, orders, offsets = _close_cuts(
            rank_keys, row, weight, deviation, sizes, varies, min_leaf
        )

    # A run is the rows of one node, sorted by one ranking that has a candidate split.
    ranking = split_pos // row.size
    source_start = ranking * row.size + starts.take(node)
    group_starts, run_id = _find_equal_runs(source_start)
    run_node = node.take(group_starts)
    run_lengths = sizes.take(run_node)
    shifts = source_start.take(group_starts) - _start_offsets(run_lengths)
    order = np.repeat(offsets.take(run_node), run_lengths)
    order += orders.take(np.repeat(shifts, run_lengths) + np.arange(order.size))
    split_pos = split_pos - shifts.take(run_id)

    node_weight = np.add.reduceat(weight, starts)
    total = node_weight.take(node)
    left_weight = weight.take(order).cumsum().take(split_pos) - _start_offsets(
        node_weight.take(run_node)
    ).take(run_id)
    sums = deviation.take(order).cumsum().take(split_pos)
    gain = (
        (sums.real**2 + sums.imag**2)
        / (left_weight * (total - left_weight))
        * (node_weight * l1_norm**2).take(node)
    )

    group_starts, group_id = _find_equal_runs(node)
    max_gain = np.maximum.reduceat(gain, group_starts)
    tied = np.flatnonzero(
        gain
        >= np.where(max_gain > MIN_GAIN, max_gain * (1 - TIE_TOLERANCE), np.inf).take(
            group_id
        )
    )
    best = tied.take(_find_equal_runs(node.take(tied))[0])
    return (
        node[best],
        ranking[best],
        row[order[split_pos[best]]],
        row[order[split_pos[best] + 1]],
        gain[best],
    )


def _close_cuts(
    rank_keys: np.ndarray,
    row: np.ndarray,
    weight: np.ndarray,
    deviation: np.ndarray,
    sizes: np.ndarray,
    varies: np.ndarray,
    min_leaf: int,
) -> tuple[np.ndarray, ...]:
    """Find every valid split that may be its node's best or tie with it, ordered by node, ranking and position.

    Returns the candidates' nodes, their flat indexes into ``orders``, then ``orders`` and ``offsets``. For each
    ranking, ``orders`` holds each node's row positions in ascending rank order, relative to that node's offset.

    Both deviations and the weight are packed into one integer, so a single cumulative sum covers all three. For a node
    of n rows, the square root of a score is then off by less than 2 sqrt(n) quantization steps of `_pack_deviations`,
    so a split that falls short of the best estimate by twice that can be pruned.
    """
    bits = _key_bits(len(rank_keys))
    num_rankings = rank_keys.shape[1]
    starts = _start_offsets(sizes)
    node = np.repeat(np.arange(sizes.size), sizes)
    batches = list(_iter_node_batches(starts, starts + sizes, 1 << bits))
    first_node = np.repeat(
        *np.transpose([(nodes.start, nodes.stop - nodes.start) for nodes, _ in batches])
    )
    offsets = starts.take(first_node)
    positions = np.arange(row.size)
    node_keys = (
        np.repeat(((np.arange(sizes.size) - first_node) << 2 * bits) - offsets, sizes)
        + positions
    )
    node_keys = node_keys.astype(rank_keys.dtype)

    node_weight = np.add.reduceat(weight, starts)
    weight_offsets = _start_offsets(node_weight)
    weight_offsets -= weight_offsets.take(first_node)
    sum_bits = (64 - int((weight_offsets + node_weight).max()).bit_length()) // 2
    packed = _pack_deviations(deviation, starts, sum_bits) + weight
    weight_mask = (1 << 64 - 2 * sum_bits) - 1
    weight_before = np.repeat(weight_offsets.astype(np.float32), sizes)
    weight_after = np.repeat((weight_offsets + node_weight).astype(np.float32), sizes)
    # Only invalid splits score 0, since a cumulative sum always includes a nonzero weight.
    weight_after[starts[:, None] + np.arange(-min_leaf, min_leaf - 1)] = np.inf
    error_margin = np.where(
        varies, 4 * np.sqrt(sizes) * 2.0 ** (64 - sum_bits), -np.inf
    ).astype(np.float32)

    is_candidate = np.empty((num_rankings, row.size), bool)
    orders = np.empty(is_candidate.shape, np.min_scalar_type(1 << bits))
    for nodes, row_slice in batches:
        # Sorting keys of (node, rank, position) orders the rows of every node by every feature at once.
        keys = np.ascontiguousarray(rank_keys.take(row[row_slice], axis=0).T)
        keys |= node_keys[row_slice]
        keys.sort(axis=1)
        is_rank_boundary = (keys.ravel()[:-1] ^ keys.ravel()[1:]) >= 1 << bits
        keys &= (1 << bits) - 1
        orders[:, row_slice] = keys

        sums = packed[row_slice].take(keys.astype(np.intp), mode="wrap")
        sums.cumsum(axis=1, out=sums)
        scores = sums.astype(np.float32)
        cumulative_weight = sums.astype(np.int32)
        scores *= scores
        sums <<= sum_bits
        buffer = sums.astype(np.float32)
        # Free these early so that their memory is reused while it is still in the CPU cache.
        del keys, sums
        buffer *= buffer
        scores += buffer
        cumulative_weight &= weight_mask
        left_weight = cumulative_weight.astype(np.float32)
        np.subtract(weight_after[row_slice], left_weight, out=buffer)
        left_weight -= weight_before[row_slice]
        left_weight *= buffer
        scores /= left_weight
        scores.ravel()[:-1] *= is_rank_boundary.view(np.uint8)

        sqrt_best_score = np.sqrt(
            np.maximum.reduceat(scores.max(axis=0), starts[nodes] - row_slice.start)
        )
        min_score = (
            np.maximum(
                sqrt_best_score * (1 - _ESTIMATE_TOLERANCE) - error_margin[nodes], 1
            )
            ** 2
        )
        np.greater_equal(
            scores, min_score.repeat(sizes[nodes]), out=is_candidate[:, row_slice]
        )
        del scores, cumulative_weight, buffer, left_weight

    candidates = np.flatnonzero(is_candidate)
    index_bits = is_candidate.size.bit_length()
    sorted_keys = np.sort(
        node.take(candidates - candidates // row.size * row.size) << index_bits
        | candidates
    )
    return (
        sorted_keys >> index_bits,
        sorted_keys & (1 << index_bits) - 1,
        orders,
        offsets,
    )


def _pack_deviations(
    deviation: np.ndarray, starts: np.ndarray, bits: int
) -> np.ndarray:
    """Quantize both parts of each scaled deviation into the top two ``bits``-wide fields. Each node still sums to 0."""
    quantized = np.rint(deviation.view(np.float64) * 2.0 ** (bits - 1)).astype(np.int64)
    packed = ((quantized[::2] << bits) + quantized[1::2]) << 64 - 2 * bits
    packed[starts] -= np.add.reduceat(packed, starts)
    return packed


def _find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal values and the run id of each value."""
    is_run_start = np.ones(values.size, bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start), is_run_start.cumsum() - 1


def _iter_node_batches(
    starts: np.ndarray, ends: np.ndarray, max_rows: int
) -> Iterator[tuple[slice, slice]]:
    """Yield batches of whole nodes with at most ``max_rows`` rows, as a slice of nodes and a slice of positions."""
    first = 0
    while first < starts.size:
        stop = int(ends.searchsorted(starts[first] + max_rows, "right"))
        yield slice(first, stop), slice(int(starts[first]), int(ends[stop - 1]))
        first = stop


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return sizes.cumsum() - sizes
