"""Executor-side helpers that build rows of the document-by-n-gram incidence matrix and multiply a single tile."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tickgrove.llm.batches import tokenize_and_hash, mix64, find_run_starts

# Columns with more entries than this are cheaper to multiply as a dense panel than entry by entry.
_SPARSE_ENTRIES = 8
_PANEL_COLUMNS = 2048


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's word shingles.

    A text with fewer than ``shingle_words`` words forms a single shingle, or none if it has no words.
    """
    words = tokenize_and_hash(texts)
    hashes = np.append(words.hashes[words.index], np.zeros(shingle_words, np.uint64))
    ends = np.cumsum(words.counts)
    total_words = len(words.index)
    words_left = np.repeat(ends, words.counts) - np.arange(total_words)
    shingles = np.zeros(total_words, np.uint64)
    for offset in range(shingle_words):
        np.copyto(
            shingles,
            mix64(shingles + hashes[offset : offset + total_words]),
            where=words_left > offset,
        )
    for start, count in zip((ends - words.counts).tolist(), words.counts.tolist()):
        doc_shingles = np.sort(
            shingles[start : start + max(count - shingle_words + 1, min(count, 1))]
        )
        yield doc_shingles[find_run_starts(doc_shingles)]


def count_overlaps(columns: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the strict upper triangle of ``A @ A.T`` for a sparse binary matrix ``A``.

    ``columns`` holds the concatenated column ids of all rows, and ``sizes`` the number of entries in each row.
    """
    order = np.argsort(columns, kind="stable")
    rows = np.repeat(np.arange(len(sizes)), sizes)[order]
    starts = find_run_starts(columns[order])
    entry_counts = np.diff(starts, append=len(columns))
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)

    for count in range(2, min(_SPARSE_ENTRIES, len(sizes)) + 1):
        postings = rows[starts[entry_counts == count, None] + np.arange(count)]
        first, second = np.triu_indices(count, 1)
        np.add.at(
            overlaps.reshape(-1),
            (postings[:, first] * len(sizes) + postings[:, second]).ravel(),
            1,
        )

    is_dense = entry_counts > _SPARSE_ENTRIES
    dense_rows = rows[np.repeat(is_dense, entry_counts)]
    dense_columns = np.repeat(np.arange(is_dense.sum()), entry_counts[is_dense])
    for first in range(0, is_dense.sum(), _PANEL_COLUMNS):
        panel_slice = slice(
            *np.searchsorted(dense_columns, [first, first + _PANEL_COLUMNS])
        )
        panel = np.zeros(
            (len(sizes), dense_columns[panel_slice][-1] - first + 1), np.float32
        )
        panel[dense_rows[panel_slice], dense_columns[panel_slice] - first] = 1
        overlaps += (panel @ panel.T).astype(np.int64)
    return np.triu(overlaps, 1)


def reaches_threshold(
    overlaps: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the pairs with Jaccard similarity >= ``t``, i.e. ``overlap >= t / (1 + t) * (|a| + |b|)``."""
    return overlaps * (
        threshold.numerator + threshold.denominator
    ) >= threshold.numerator * np.add.outer(sizes, sizes)


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest row index in its connected component."""
    adjacency = adjacency | adjacency.T
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=0)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
