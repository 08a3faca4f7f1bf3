"""Executor-side helpers for Arrow batches of text: size-bounded slicing, tokenization and word hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedBatch(NamedTuple):
    """The flattened words of a batch. Word i hashes to ``hashes[index[i]]``, and text j has ``counts[j]`` words."""

    hashes: np.ndarray
    index: np.ndarray
    counts: np.ndarray


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``slice_bytes`` of ``text``. A slice's last row may exceed the limit."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        starts = find_run_starts((np.cumsum(sizes) - sizes) // slice_bytes)
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory. Python workers outlive their tasks and would otherwise hold memory the JVM needs."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def tokenize_and_hash(texts: pa.Array) -> TokenizedBatch:
    """Lowercase ASCII letters, split on ASCII whitespace, and compute a 64-bit hash of each distinct word."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded_tokens = pc.dictionary_encode(token_lists.flatten())
    vocabulary = encoded_tokens.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    token_indices = encoded_tokens.indices.to_numpy()
    is_word = token_indices != pc.index(encoded_tokens.dictionary, "").as_py()
    text_indices = np.repeat(
        np.arange(len(texts)), token_lists.value_lengths().to_numpy()
    )
    return TokenizedBatch(
        hashes,
        token_indices[is_word],
        np.bincount(text_indices[is_word], minlength=len(texts)),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def to_list_array(values: np.ndarray, lengths: list[int]) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
