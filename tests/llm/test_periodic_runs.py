"""Test periodic run detection against a brute-force search over all periods. All texts are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    multiset,
    make_random_text,
    split_words,
)
from tickgrove.llm import periodic_runs
from tickgrove.llm.periodic_runs import RepetitionSettings, collapse_runs, find_runs


def reference_runs(words, min_words=6, min_repeats=4):
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(np.diff(np.r_[0, ids[period:] == ids[:-period], 0]))
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end + period - start >= max(min_words, min_repeats * period):
                runs.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in runs.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words, runs):
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return [
        word for position, word in enumerate(words) if position not in dropped_positions
    ]


def make_nested_repeats(rng, depth):
    if depth == 0:
        return [rng.choice("abc")]
    return [
        word
        for _ in range(rng.randint(1, 3))
        for word in make_nested_repeats(rng, depth - 1)
    ] * rng.randint(1, 5)


@pytest.mark.parametrize("limits", [(6, 4), (1, 3), (20, 5)])
def test_find_runs_matches_brute_force(spark, monkeypatch, limits):
    monkeypatch.setattr(periodic_runs, "SLICE_BYTES", 5000)
    rng = random.Random(1)
    texts = [
        " ".join(make_nested_repeats(rng, 3)[rng.randrange(3) :]) for _ in range(150)
    ]
    texts += [" ".join(rng.choices("ab", k=200)) for _ in range(50)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = find_runs(documents(spark, rows), RepetitionSettings(*limits)).collect()
    expected = []
    for doc_id, text in rows:
        runs = reference_runs(words := split_words(text, lower=False), *limits)
        expected.append(
            (doc_id, tuple(runs), tuple(reference_collapse_runs(words, runs)))
        )
    assert multiset(
        (
            row.doc_id,
            tuple(map(tuple, row.runs)),
            tuple(split_words(row.collapsed, lower=False)),
        )
        for row in actual
    ) == multiset(expected)


@pytest.mark.parametrize(
    ("text", "runs", "collapsed"),
    [
        (None, [], ""),
        ("a a a a a", [], "a a a a a"),
        (" x a a\ta a a a\n\ny ", [(1, 6, 1)], " x a\n\ny "),
        ("a A a A a A a A a", [(0, 9, 2)], "a A"),
        (
            "a a a a a a b " * 4,
            [(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)],
            "a b ",
        ),
    ],
)
def test_find_runs_on_known_examples(spark, text, runs, collapsed):
    row = find_runs(documents(spark, [(1, text)])).first()
    assert (list(map(tuple, row.runs)), row.collapsed) == (runs, collapsed)


def test_runs_do_not_cross_document_boundaries(spark):
    assert not any(
        row.runs
        for row in find_runs(documents(spark, [(1, "a a a")] * 9).coalesce(1)).collect()
    )


def test_very_long_runs_are_detected_in_full(spark):
    repeated_text = make_random_text("loop", 30_001, vocabulary=10**6)
    rows = (
        find_runs(
            documents(spark, [(1, "ha " * 300_000), (2, f"{repeated_text} " * 5)])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.runs for row in rows] == [[(0, 300_000, 1)], [(0, 150_005, 30_001)]]
    assert [row.collapsed for row in rows] == ["ha ", f"{repeated_text} "]


def test_collapse_runs_preserves_other_rows_and_columns(spark):
    collapsed = collapse_runs(
        documents(spark, [(1, "go " * 9 + "now"), *EDGE_CASE_ROWS])
    )
    assert multiset(collapsed) == multiset(
        documents(spark, [(1, "go now"), *EDGE_CASE_ROWS])
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_runs(documents(spark, [])).collect()
        == collapse_runs(documents(spark, [])).collect()
        == []
    )


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError):
        RepetitionSettings(min_repeats=2)
