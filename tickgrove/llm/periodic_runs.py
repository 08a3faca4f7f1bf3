"""Detect and collapse consecutively repeated word sequences, such as degenerate loops in generated text.

A *run* is a maximal repetition: a span of words with smallest period q that cannot be extended in either direction.
Runs are found with the dictionary of basic factors (Karp, Miller and Rosenberg, 1972), which assigns an id to every
factor of 1, 2, 4, ... words so that equal factors have equal ids. Ids are ranks, not hashes, so the result is exact.

Each text is processed within its input partition, with no shuffle. n words take O(n) memory and O(log n) sorts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrove.llm.batches import to_list_array, find_run_starts, slice_text_batches
from tickgrove.llm.text import WORD_PATTERN, sanitize_text

SLICE_BYTES = 2**20

_RUN = ("start", "length", "period")
_FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


@dataclass(frozen=True)
class RepetitionSettings:
    """Detection thresholds: a run needs at least ``min_words`` words and ``min_repeats`` repeats of its period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError(
                "With fewer than three repeats, a run need not hold a basic factor and its successor."
            )


def find_runs(
    docs: DataFrame, settings: RepetitionSettings = RepetitionSettings()
) -> DataFrame:
    """Return ``doc_id, runs, collapsed`` for every input row.

    ``runs`` lists ``start, length, period`` in words (0-based), sorted by start and period; runs may overlap and nest.
    ``collapsed`` is the text with all words after the first period of each run removed. Word comparison is exact and
    case-sensitive. A null or empty text has no runs and collapses to an empty string. Long texts are not truncated,
    duplicate rows are preserved, and an empty input returns no rows.
    """
    detected = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "found", _detect_and_collapse_runs(F.col("text"), settings)
    )
    return detected.select(
        "doc_id", "found.runs", F.coalesce("found.collapsed", "text").alias("collapsed")
    )


def collapse_runs(
    docs: DataFrame, settings: RepetitionSettings = RepetitionSettings()
) -> DataFrame:
    """Collapse every run in ``text`` to its first period. Null texts and texts without runs are unchanged."""
    return docs.withColumn(
        "text",
        F.coalesce(
            _detect_and_collapse_runs(sanitize_text(), settings)["collapsed"], "text"
        ),
    )


def _detect_and_collapse_runs(text: Column, settings: RepetitionSettings) -> Column:
    """Return a struct column with the text's runs and its collapsed form, which is null if there are no runs."""

    def process_slice(texts: pa.Array) -> pa.Array:
        text_indices, *run_columns = _compute_runs(texts, settings)
        run_counts = np.bincount(text_indices, minlength=len(texts))
        collapsed = [None] * len(texts)
        for offset in find_run_starts(text_indices):
            row, row_runs = text_indices[offset], slice(
                offset, offset + run_counts[text_indices[offset]]
            )
            collapsed[row] = _remove_repeats(
                texts[row].as_py(), *(values[row_runs] for values in run_columns)
            )
        runs = to_list_array(pa.StructArray.from_arrays(run_columns, _RUN), run_counts)
        return pa.StructArray.from_arrays(
            [runs, pa.array(collapsed, pa.string())], ["runs", "collapsed"]
        )

    def process_batch(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})], SLICE_BYTES)
        return pa.concat_arrays(
            [process_slice(batch_slice["text"]) for batch_slice in slices]
        )

    return F.arrow_udf(process_batch, _FOUND)(text)


def _compute_runs(
    texts: pa.Array, settings: RepetitionSettings
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, length and period of every run that meets the thresholds, as parallel arrays."""
    split_texts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(split_texts.flatten(), "")
    words = pc.dictionary_encode(split_texts.flatten().filter(is_word))
    word_rows = (
        pc.list_parent_indices(split_texts).filter(is_word).to_numpy().astype(np.int64)
    )

    # Include the text index in each word id so that factors never match across texts.
    word_ids = word_rows * len(words.dictionary) + words.indices.to_numpy()
    start, length, period = np.hstack(
        [np.empty((3, 0), np.int64), *_maximal_repetitions(word_ids)]
    )
    qualifies = length >= np.maximum(settings.min_words, settings.min_repeats * period)
    selected = np.flatnonzero(qualifies)[
        np.lexsort((period[qualifies], start[qualifies]))
    ]
    run_rows = word_rows[start[selected]]
    return (
        run_rows,
        start[selected] - np.searchsorted(word_rows, run_rows),
        length[selected],
        period[selected],
    )


def _maximal_repetitions(factor_ids: np.ndarray) -> Iterator[np.ndarray]:
    """For each factor width, yield the starts, lengths and periods of the runs with ``width / 2 < period <= width``.

    The occurrences of a factor within a window of twice its width form an arithmetic progression, whose step is the
    smallest period in that window. Adjacent positions with the same step are merged into one run. Wider factors would
    detect a short period again, so each period is reported at only one width.
    """
    positions, width = np.arange(len(factor_ids)), 1
    while len(positions):
        order = np.argsort(factor_ids, kind="stable")
        is_repeat = factor_ids[order[1:]] == factor_ids[order[:-1]]
        earlier = order[:-1][is_repeat]
        later = order[1:][is_repeat]
        step = np.zeros(len(positions), np.int64)
        step[earlier] = positions[later] - positions[earlier]

        candidates = np.flatnonzero((step > width // 2) & (step <= width))
        offsets = positions[candidates]
        period = step[candidates]
        run_starts = find_run_starts(offsets - np.arange(len(offsets)), period)
        yield np.stack(
            [
                offsets[run_starts],
                np.diff(run_starts, append=len(offsets))
                - 1
                + period[run_starts]
                + width,
                period[run_starts],
            ]
        )

        # Prune unique factors: they can't be half of a repeated factor. On prose this shrinks the dictionary quickly.
        rank = np.full(positions[-1] + width + 1, -1)
        rank[positions[earlier]] = rank[positions[later]] = np.cumsum(~is_repeat)[
            is_repeat
        ]
        left = rank[positions]
        right = rank[positions + width]
        can_double = (left >= 0) & (right >= 0)
        factor_ids = (left * len(positions) + right)[can_double]
        positions = positions[can_double]
        width = 2 * width


def _remove_repeats(
    text: str, start: np.ndarray, length: np.ndarray, period: np.ndarray
) -> str:
    """Remove the words after each run's first period, each with its leading whitespace. Keep all other whitespace."""
    *separators_and_words, tail = re.split(f"({WORD_PATTERN})", text)
    num_bounds = len(separators_and_words) // 2 + 1
    coverage = np.cumsum(
        np.bincount(start + period, minlength=num_bounds)
        - np.bincount(start + length, minlength=num_bounds)
    )
    return "".join(compress(separators_and_words, np.repeat(coverage == 0, 2))) + tail
