"""Parity sketches: compact bitmaps for pruning pairs of sets that are too different to match (Sandes et al., 2020).

Each column of a set flips one bit of its sketch. Shared columns cancel out, so the Hamming distance between two
sketches is a lower bound on the size of the sets' symmetric difference. Sets of sizes a and b with a Jaccard similarity
of at least t differ in at most ``(a + b) * (1 - t) / (1 + t)`` columns, so pairs whose sketches differ in more bits can
be pruned with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tickgrove.llm.batches import to_list_array

# Sketch bits per allowed differing column. At this size, most pairs that exceed the allowed distance by 15% are pruned.
_BITS_PER_DIFFERENCE = 8

# Number of 64-bit words compared per batch, small enough to fit in the CPU cache.
_BATCH_WORDS = 2**17


def build_parity_sketches(sets: pa.ListArray, threshold: Fraction) -> pa.ListArray:
    """Build a sketch for each set of hashed columns.

    The sketch width in 64-bit words is a power of two and is non-decreasing in the set size.
    """
    sizes = _list_lengths(sets)
    num_bits = _BITS_PER_DIFFERENCE * np.minimum(
        _max_hamming_distance(sizes, threshold), sizes
    )
    num_words = 2 ** np.ceil(np.log2(np.maximum(num_bits / 64, 1))).astype(np.int64)
    bit_index = sets.flatten().to_numpy() & np.repeat(64 * num_words - 1, sizes)
    flip_counts = np.bincount(
        np.repeat(64 * (np.cumsum(num_words) - num_words), sizes) + bit_index,
        minlength=64 * num_words.sum(),
    )
    return to_list_array(np.packbits(flip_counts & 1).view(np.int64), num_words)


def iter_candidate_pairs(
    sketches: pa.ListArray,
    sizes: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of ``(left, right)`` index pairs, with ``left < right``, that may reach the threshold.

    The sets must be sorted by size, and both index arrays must be in ascending order.
    """
    numerator, denominator = threshold.as_integer_ratio()
    widths = _list_lengths(sketches)
    max_distances = _max_hamming_distance(sizes, threshold)

    def get_size_compatible_slice(candidates: np.ndarray, probes: np.ndarray) -> slice:
        stop = np.searchsorted(
            sizes, sizes[probes[-1]] + max_distances[probes[-1]], "right"
        )
        return slice(*np.searchsorted(candidates, [probes[0] + 1, stop]))

    for width in np.unique(widths[left_indices]):
        left_group = left_indices[widths[left_indices] == width]
        right_group = right_indices[
            get_size_compatible_slice(right_indices, left_group)
        ]
        if not len(right_group):
            continue
        left_words, right_words = (
            _fold_sketches(sketches.take(side), width)
            for side in (left_group, right_group)
        )
        batch_size = max(1, _BATCH_WORDS // right_words.size)
        for start in range(0, len(left_group), batch_size):
            left_batch = left_group[start : start + batch_size]
            right_slice = get_size_compatible_slice(right_group, left_batch)
            differing_bits = (
                left_words[:, start : start + batch_size, None]
                ^ right_words[:, None, right_slice]
            )
            distance = np.bitwise_count(differing_bits).sum(
                axis=0, dtype=np.min_scalar_type(64 * width)
            )
            close_pairs = np.unravel_index(
                np.flatnonzero(distance <= int(max_distances[left_batch[-1]])),
                distance.shape,
            )
            left = left_batch[close_pairs[0]]
            right = right_group[right_slice][close_pairs[1]]
            allowed_distance = (
                (sizes[left] + sizes[right])
                * (denominator - numerator)
                // (denominator + numerator)
            )
            is_candidate = (left < right) & (distance[close_pairs] <= allowed_distance)
            yield left[is_candidate], right[is_candidate]


def _max_hamming_distance(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum number of columns in which each set can differ from a matching set."""
    return sizes * (threshold.denominator - threshold.numerator) // threshold.numerator


def _fold_sketches(sketches: pa.ListArray, width: int) -> np.ndarray:
    """XOR-fold each sketch to ``width`` words, as if built at that width, and return one matrix column per sketch."""
    chunks = sketches.flatten().to_numpy().view(np.uint64).reshape(-1, width)
    chunk_counts = _list_lengths(sketches) // width
    return np.ascontiguousarray(
        np.bitwise_xor.reduceat(chunks, np.cumsum(chunk_counts) - chunk_counts).T
    )


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy().astype(np.int64)
