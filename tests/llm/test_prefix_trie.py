"""Test the conversation prefix trie against an in-memory reference implementation. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpus import documents, multiset, make_random_text, split_words
from tests.made_up import make_df
from tickgrove.llm import prefix_trie as module
from tickgrove.llm.prefix_trie import build_prefix_trie, remove_prefix_duplicates

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(conversations):
    """Return the expected ``nodes`` and ``branches`` rows for a mapping of conversation ID to turns."""
    conv_ids_by_path = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_path[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    nodes = {}
    for path in sorted(conv_ids_by_path, key=len, reverse=True):
        child_nodes, n_words = [nodes[(*path, turn)] for turn in children[path]], (
            len(split_words(path[-1][1])) if path else 0
        )
        n_leaves = sum(node[-2] for node in child_nodes) or 1
        saved_words = (len(conv_ids_by_path[path]) - 1) * n_words + sum(
            node[-1] for node in child_nodes
        )
        parent_id = conv_ids_by_path[path[:-1]][0] if path else None
        nodes[path] = (
            conv_ids_by_path[path][0],
            len(path),
            parent_id,
            len(conv_ids_by_path[path]),
            len(child_nodes),
            n_words,
            n_leaves,
            saved_words,
        )
    branches = []
    for conv_id, turns in conversations.items():
        min_conv_ids = [
            conv_ids_by_path[tuple(turns[:depth])][0] for depth in range(len(turns) + 1)
        ]
        fork = max(
            (pair for pair in enumerate(min_conv_ids) if pair[1] != conv_id),
            default=(None, None),
        )
        branches.append((conv_id, len(turns), *fork, min_conv_ids[-1]))
    return multiset(nodes.values()), multiset(branches)


def make_branching_conversations(count):
    """Generate conversations that each extend a random prefix (possibly empty or complete) of an earlier one."""
    rng, conversations = random.Random(0), [[]]
    while len(conversations) < count:
        base_turns = rng.choice(conversations)
        new_turns = [
            (rng.choice("ua"), make_random_text(rng.randrange(3), rng.randrange(3)))
            for _ in range(rng.choice([0, 1, 2, 17]))
        ]
        conversations.append(
            base_turns[: rng.choice([len(base_turns), rng.randint(0, len(base_turns))])]
            + new_turns
        )
    return dict(zip(rng.sample(range(-50, 1000), count), conversations))


@pytest.mark.parametrize(("block_turns", "section"), [(8, 4096), (3, 2), (1, 5)])
def test_trie_is_independent_of_block_and_section_size(
    spark, monkeypatch, nothing_is_small, block_turns, section
):
    monkeypatch.setattr(module, "SECTION", section)
    conversations = make_branching_conversations(150)
    rows = [
        (conv_id, 3 * n - 7, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    trie = build_prefix_trie(
        documents(spark, rows, TURNS_SCHEMA),
        make_df(spark, "conv_id long", zip(conversations)),
        block_turns,
    )
    assert max(map(len, conversations.values())) > 24
    assert tuple(map(multiset, trie)) == reference_trie(conversations)


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark):
    long_text = make_random_text("long", 40_000)
    rows = [
        (1, None, None, None),
        (1, 0, "u", long_text),
        (1, 0, "u", long_text),
        (1, 0, "a", "hi"),
        (None, 0, "u", "lost"),
    ]
    rows += [
        (2, -5, "", ""),
        (2, 1, "a", "hi"),
        (2, 2, "u", long_text),
        (2, 3, "u", long_text + "!"),
        (3, 0, "a:", "b"),
    ]
    rows += [(4, 0, "a", ":b")]
    prefix = [("", ""), ("a", "hi"), ("u", long_text)]
    expected = {
        1: [*prefix, ("u", long_text)],
        2: [*prefix, ("u", long_text + "!")],
        3: [("a:", "b")],
        4: [("a", ":b")],
    }
    assert tuple(
        map(multiset, build_prefix_trie(documents(spark, rows, TURNS_SCHEMA)))
    ) == reference_trie(expected)


def test_finds_fork_near_end_of_long_conversations(spark):
    turns_df = spark.range(40_000).selectExpr(
        "id % 2 AS conv_id",
        "id div 2 AS turn",
        "'u' AS role",
        "IF(id = 39995, 'no', 'yes yes') AS text",
    )
    trie = build_prefix_trie(turns_df)
    assert multiset(trie.branches) == multiset(
        [(0, 20_000, None, None, 0), (1, 20_000, 19_997, 0, 1)]
    )
    assert trie.nodes.count() == 20_004
    assert trie.nodes.filter("depth = 0").first() == (
        0,
        0,
        None,
        2,
        1,
        0,
        2,
        2 * 19_997,
    )


def test_removes_exact_and_prefix_duplicates(spark):
    conversations = make_branching_conversations(80)
    duplicate_ids = {
        conv_id
        for conv_id, turns in conversations.items()
        for other_id, other_turns in conversations.items()
        if other_turns[: len(turns)] == turns
        and (len(other_turns) > len(turns) or other_id < conv_id)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ] + [(None,) * 4]
    turns_df = documents(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "'extra' AS n_children"
    )
    assert 10 < len(duplicate_ids) < 70
    assert multiset(remove_prefix_duplicates(turns_df)) == multiset(
        row for row in turns_df.collect() if row.conv_id not in duplicate_ids
    )


def test_empty_input_has_no_root_node(spark):
    assert [
        df.collect() for df in build_prefix_trie(documents(spark, [], TURNS_SCHEMA))
    ] == [[], []]
