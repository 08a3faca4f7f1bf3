"""Build a trie of conversation prefixes to find shared leading turns and the tokens saved by deduplicating them.

Each conversation is pivoted into *blocks*, rows with one turn id column per position. A ROLLUP over these columns
aggregates all prefixes of all blocks in one pass, and ``grouping_id`` gives each group's depth. Each later block is
keyed by its *anchor*, the node at which the previous block ended. A node's key is the XOR of the block hashes on its
path, so the keys come from a running aggregate and longer conversations need no extra passes.

Turn ids and node keys are 128 bits. Texts are never shuffled, and heavily shared prefixes are partially aggregated
within each task first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgrove.llm.scratch import scratch_space
from tickgrove.llm.text import WORD_PATTERN, content_digest, sanitize_text
from tickgrove.operators.features import whole
from tickgrove.operators.keyed import prepare_for_skew_join
from tickgrove.session import get_partition_count

BLOCK_TURNS = 8

# Each window partition sorts only a range of this many turn (or block) numbers from one conversation.
SECTION = 4096

_KEY = ("high", "low")


class Trie(NamedTuple):
    """A prefix trie over conversations.

    A node's members are the conversations that start with its prefix. It is identified by ``conv_id``, the smallest
    member id, and ``depth``. The root has depth 0 and no text.

    ``nodes`` also has ``parent_conv_id``, ``n_convs`` (member count), ``n_children``, ``n_words`` (of its last turn),
    and the subtree totals ``n_leaves`` and ``saved_tokens``, the sum of ``(n_convs - 1) * n_words``.

    ``branches`` has one row per conversation: its ``n_turns`` and ``shared_turns``, the length of the prefix it shares
    with ``shared_with``, a conversation with a smaller id (null for the smallest id). The conversation ends at the node
    ``end_conv_id, n_turns``.
    """

    nodes: DataFrame
    branches: DataFrame


class _PartialAggregate(NamedTuple):
    """An aggregate function whose partial results can be merged, with 0 as the identity element."""

    of: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


_SUM = _PartialAggregate(F.sum, lambda left, right: left + right)
_XOR = _PartialAggregate(F.bit_xor, lambda left, right: left.bitwiseXOR(right))


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block_turns: int = BLOCK_TURNS,
) -> Trie:
    """Build a `Trie` from ``turns`` (``conv_id, turn, role, text``).

    A ``conv_id`` that appears only in ``conversations`` is included as a conversation with no turns.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then a digest of the text; a duplicate row
    counts as another turn. A null role or text is treated as empty, texts are compared in full, and rows with a null
    ``conv_id`` are ignored. An empty input yields no nodes, not even a root. ``block_turns`` doesn't affect the result.
    """
    if not 1 <= block_turns <= 32:
        raise ValueError("block_turns must be between 1 and 32")
    role = sanitize_text("role")
    text = sanitize_text()
    hashed_turns = turns.dropna(subset="conv_id").select(
        "conv_id",
        "turn",
        role.alias("role"),
        content_digest(F.concat_ws(":", F.length(role), role, text))
        .substr(1, 16)
        .alias("turn_id"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words"),
    )
    with scratch_space(turns.sparkSession) as scratch:
        hashed_turns = scratch.save(hashed_turns)
        blocks = scratch.save(
            _blocks(with_turn_position(hashed_turns, ["role", "turn_id"]), block_turns)
        )
        if conversations is not None:
            empty_conversations = (
                conversations.select("conv_id")
                .dropna()
                .distinct()
                .subtract(_conversation_ids(blocks))
            )
            blocks = blocks.unionByName(
                empty_conversations, allowMissingColumns=True
            ).fillna(0)
        blocks = scratch.save(_with_anchor_keys(blocks, block_turns))
        prefixes = scratch.save(_prefixes(blocks, block_turns))
        branches = scratch.result(_find_branch_points(blocks, prefixes, block_turns))
        nodes = scratch.result(
            _build_nodes(blocks.drop("n_turns").join(branches, "conv_id"), block_turns)
        )
    end_conv_id = F.expr("IF(shared_turns = n_turns, shared_with, conv_id)").alias(
        "end_conv_id"
    )
    return Trie(
        nodes,
        branches.select(
            "conv_id", "n_turns", "shared_turns", "shared_with", end_conv_id
        ),
    )


def remove_prefix_duplicates(
    turns: DataFrame, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Keep only the conversation with the smallest id at each leaf of the trie, preserving all columns.

    This drops exact duplicates and conversations that are a prefix of another, as when a chat was saved after every
    turn, without losing any prefix. Rows with a null ``conv_id`` are kept; other rules follow `build_prefix_trie`.
    """
    leaves = (
        build_prefix_trie(turns, block_turns=block_turns)
        .nodes.filter("n_children = 0")
        .select("conv_id")
    )
    return turns.join(leaves, turns["conv_id"] == leaves["conv_id"], "left_semi").union(
        turns.filter("conv_id IS NULL")
    )


def with_turn_position(turns: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Add a 0-based ``position`` within each conversation, ordered by ``turn`` (nulls first), then ``tiebreakers``."""
    section = F.expr(f"coalesce(turn div {SECTION}, {-(2**62)})")
    running_counts = _with_running_totals(
        turns.withColumn("one", F.lit(1)), section, ["turn", *tiebreakers], one=_SUM
    )
    return running_counts.select(*turns.columns, F.col("one_before").alias("position"))


def _with_running_totals(
    rows: DataFrame,
    section: Column,
    order: Sequence[str],
    **aggregates: _PartialAggregate,
) -> DataFrame:
    """Add ``NAME_before`` and ``NAME_total``: each aggregate over the conversation's preceding rows and all its rows.

    Windows are partitioned by conversation and ``section``. The few conversations that span several sections get the
    other sections' totals through a join.
    """

    def build_window_columns(
        partition_cols: list[str], order_cols: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        frames = {
            "before": window.rowsBetween(Window.unboundedPreceding, -1),
            "total": whole(window),
        }
        return {
            f"{name}_{suffix}": F.coalesce(aggregate.of(name).over(frame), zero)
            for name, aggregate in aggregates.items()
            for suffix, frame in frames.items()
        }

    zero = F.lit(0)
    keys = ["conv_id", "section"]
    rows = rows.withColumn("section", section)
    section_totals = rows.groupBy(*keys).agg(
        *(aggregate.of(name).alias(name) for name, aggregate in aggregates.items())
    )
    cross_section_totals = F.struct(
        *(
            column.alias(name)
            for name, column in build_window_columns(["conv_id"], ["section"]).items()
        )
    )
    is_multi_section = F.count("*").over(Window.partitionBy("conv_id")) > 1
    multi_section_df = section_totals.select(
        *keys, F.when(is_multi_section, cross_section_totals).alias("outer")
    ).dropna(subset="outer")
    joined = rows.withColumns(build_window_columns(keys, order)).join(
        multi_section_df, keys, "left"
    )
    for name, aggregate in aggregates.items():
        preceding_total = aggregate.combine(
            F.col(f"{name}_before"), F.coalesce(f"outer.{name}_before", zero)
        )
        overall_total = F.coalesce(f"outer.{name}_total", f"{name}_total")
        joined = joined.withColumns(
            {f"{name}_before": preceding_total, f"{name}_total": overall_total}
        )
    return joined.drop("section", "outer")


def _slot_columns(prefix: str, width: int) -> list[str]:
    return [f"{prefix}{slot}" for slot in range(width)]


def _conversation_ids(blocks: DataFrame) -> DataFrame:
    return blocks.filter("block = 0").select("conv_id")


def _blocks(numbered_turns: DataFrame, width: int) -> DataFrame:
    """Pivot turns into one row per ``conv_id, block``.

    Each row has ``turns`` and ``words`` totals, plus a turn id (``t0...``) and a word count (``w0...``) per position.
    """
    slot_cols = [
        F.max(F.when(F.col("position") % width == slot, F.col(source_col))).alias(name)
        for prefix, source_col in (("t", "turn_id"), ("w", "words"))
        for slot, name in enumerate(_slot_columns(prefix, width))
    ]
    blocks = numbered_turns.groupBy(
        "conv_id", F.expr(f"position div {width}").alias("block")
    )
    return blocks.agg(
        F.count("*").alias("turns"), F.sum("words").alias("words"), *slot_cols
    ).fillna(0)


def _with_anchor_keys(blocks: DataFrame, width: int) -> DataFrame:
    """Add the key of each block's anchor node, the ``words_before`` the block, and the conversation's ``n_turns``."""
    hashed_blocks = blocks.withColumns(
        {
            key_part: F.expr(_block_hash(key_part, width, str(width)))
            for key_part in _KEY
        }
    )
    aggregates = dict(turns=_SUM, words=_SUM, **dict.fromkeys(_KEY, _XOR))
    return _with_running_totals(
        hashed_blocks, F.expr(f"block div {SECTION}"), ["block"], **aggregates
    ).selectExpr(
        *blocks.columns,
        *(f"{key_part}_before" for key_part in _KEY),
        "words_before",
        "turns_total AS n_turns",
    )


def _block_hash(key_part: str, width: int, turns: str) -> str:
    """Return SQL for one 64-bit half of the hash of a block's first ``turns`` turns. An empty prefix hashes to 0."""
    turn_ids = ", ".join(
        f"IF({slot} < {turns}, t{slot}, NULL)" for slot in range(width)
    )
    return f"IF({turns} = 0, 0L, xxhash64('{key_part}', block, {turn_ids}))"


def _node_key(width: int, turns: str) -> list[str]:
    return [
        f"{key_part}_before ^ {_block_hash(key_part, width, turns)} AS {key_part}"
        for key_part in _KEY
    ]


def _rollup_nodes(blocks: DataFrame, width: int, *aggregates: str) -> DataFrame:
    """Return one row per node with ``aggregates`` over its members, its ``depth``, and its ``turns`` within the block.

    Drops groups that come from the null padding of a short block. Also drops the empty prefix of each later block,
    which is the same node as the end of the previous block.
    """
    anchor_cols = "block, high_before, low_before"
    turn_id_cols = ", ".join(_slot_columns("t", width))
    groups = blocks.sparkSession.sql(
        f"""SELECT {anchor_cols}, {turn_id_cols}, {width} - bit_count(grouping_id()) AS turns, {", ".join(aggregates)}
            FROM {{blocks}} GROUP BY {anchor_cols}, ROLLUP({turn_id_cols})""",
        blocks=blocks,
    )
    nodes = groups.filter(
        f"IF(turns = 0, block = 0, elt(turns, {turn_id_cols}) IS NOT NULL)"
    )
    return nodes.withColumn("depth", F.expr(f"block * {width} + turns"))


def _prefixes(blocks: DataFrame, width: int) -> DataFrame:
    """Return each node's key, smallest member ``conv_id``, ``depth``, and ``is_shared`` and ``is_leaf`` flags."""
    nodes = _rollup_nodes(
        blocks,
        width,
        "min(conv_id) AS conv_id",
        "count(*) AS n_convs",
        "max(n_turns) AS longest",
    )
    return nodes.selectExpr(
        *_node_key(width, "turns"),
        "conv_id",
        "depth",
        "n_convs > 1 AS is_shared",
        "longest = depth AS is_leaf",
    )


def _find_branch_points(
    blocks: DataFrame, prefixes: DataFrame, width: int
) -> DataFrame:
    """Find where each conversation diverges from all conversations with a smaller id.

    Past that point, it is the smallest member of every node on its path.
    """
    ownership = prefixes.groupBy("conv_id").agg(
        F.min("depth").alias("own_from"), F.max("is_leaf").alias("owns_leaf")
    )
    branch_points = (
        blocks.join(prepare_for_skew_join(ownership), "conv_id", "left")
        .withColumn("shared", F.expr("coalesce(own_from - 1, n_turns)"))
        .filter(f"block = greatest(shared - 1, 0) div {width}")
        .withColumn("turns", F.expr(f"greatest(shared, 0) - block * {width}"))
        .selectExpr(
            "conv_id",
            "n_turns",
            "nullif(shared, -1) AS shared_turns",
            f"words_before + {' + '.join(f'IF({slot} < turns, w{slot}, 0)' for slot in range(width))} AS shared_words",
            "owns_leaf IS TRUE AS owns_leaf",
            *_node_key(width, "turns"),
            # Salt the join key to avoid skew: most conversations may branch at a single node, such as the root.
            f"pmod(xxhash64(conv_id), {get_partition_count(blocks.sparkSession, per_core=4)}) AS salt",
        )
    )
    shared_nodes = prefixes.filter("is_shared").selectExpr(*_KEY, "conv_id AS smallest")
    salted_lookup = (
        branch_points.select(*_KEY, "salt").distinct().join(shared_nodes, list(_KEY))
    )
    return branch_points.join(salted_lookup, [*_KEY, "salt"], "left").selectExpr(
        "conv_id",
        "n_turns",
        "shared_turns",
        "shared_words",
        "owns_leaf",
        "nullif(smallest, conv_id) AS shared_with",
    )


def _build_nodes(blocks: DataFrame, width: int) -> DataFrame:
    """Build the node table from blocks joined with their conversation's branch point.

    Subtree totals are computed as sums over a node's members, since every child and every leaf has exactly one smallest
    member. A conversation saves the words of its shared turns; those from a node's own turn onward count toward that
    node's subtree.
    """
    aggregates = [
        "min(conv_id) AS conv_id",
        "count(*) AS n_convs",
        "count_if(owns_leaf) AS n_leaves",
        "min_by(shared_turns, conv_id) AS shared_turns",
        "min_by(shared_with, conv_id) AS shared_with",
    ]
    for turns in range(width + 1):
        depth = f"block * {width} + {turns}"
        ancestor_words = " + ".join(["words_before", *_slot_columns("w", turns - 1)])
        aggregates += [
            f"count_if({depth} BETWEEN coalesce(shared_turns, 0) AND n_turns - 1) AS children{turns}",
            f"sum(greatest(shared_words - ({ancestor_words}), 0)) AS saved{turns}",
            f"max({f'w{turns - 1}' if turns else '0L'}) AS words{turns}",
        ]

    def select_at_depth(name: str) -> str:
        return f"array({', '.join(_slot_columns(name, width + 1))})[turns]"

    return _rollup_nodes(blocks, width, *aggregates).selectExpr(
        "conv_id",
        "depth",
        "CASE WHEN depth = shared_turns + 1 THEN shared_with WHEN depth > 0 THEN conv_id END AS parent_conv_id",
        "n_convs",
        f"{select_at_depth('children')} AS n_children",
        f"{select_at_depth('words')} AS n_words",
        "n_leaves",
        f"{select_at_depth('saved')} AS saved_tokens",
    )
