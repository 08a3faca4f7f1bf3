"""Pack tokenised documents into fixed-length sequences using hierarchical best-fit decreasing.

Pieces are hash-partitioned, and each partition is packed independently by best fit (Ding et al., 2024). Nearly full
bins are final. Underfull bins move up a merge tree as the items of the next round, until one partition remains.
Packing uses only the lengths; token ids and any other columns are joined back at the end.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickgrove.llm.batches import slice_text_batches
from tickgrove.llm.scratch import scratch_space
from tickgrove.llm.text import sanitize_text
from tickgrove.llm.tokenizer import ID_BYTES, BroadcastTokenizer, pack_ids

_SLICE_BYTES = 2**21
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = (
    "row long, length long, bin long, offset long, partition long, fill long"
)


@dataclass(frozen=True)
class PackingTree:
    """Merge tree settings: ``fan_in`` partitions of about ``partition_items`` items merge into one in the next round.

    A bin is final if its fill ratio reaches ``nearly_full``, or if no other bin in any partition fits its free space.
    All other bins advance to the next round, where parent partitions are split as needed to hold them.
    """

    partition_items: int = 100_000
    fan_in: int = 8
    nearly_full: float = 0.99

    def __post_init__(self) -> None:
        if not 2 <= self.fan_in <= self.partition_items:
            raise ValueError(
                "The fan-in must be at least 2 and at most the items of a partition."
            )


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split the result into pieces only if it exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids``. Every piece of a document except the first has length ``capacity``.
    ``ids`` are little-endian unsigned 32-bit integers. Null or empty text yields one piece with only the EOS token.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    eos_bytes = pack_ids([eos_id])
    schema = StructType.fromDDL(_PIECES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def split_into_pieces(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        num_tokens = len(ids) // ID_BYTES
        for piece, stop in enumerate(
            range(num_tokens % capacity or capacity, num_tokens + 1, capacity)
        ):
            start = max(stop - capacity, 0)
            yield doc_id, piece, start, stop - start, ids[
                start * ID_BYTES : stop * ID_BYTES
            ]

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            documents = zip(batch["doc_id"].to_pylist(), encoder.ids(batch["text"]))
            pieces = [
                piece
                for doc_id, ids in documents
                for piece in split_into_pieces(doc_id, ids + eos_bytes)
            ]
            yield pa.record_batch(list(map(list, zip(*pieces))), schema=arrow_schema)

    return docs.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        tokenize, schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, tree: PackingTree = PackingTree()
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset``, replacing existing columns of those names.

    Each sequence is filled contiguously from offset 0 and holds at most ``capacity`` tokens. Duplicate rows are packed
    as separate pieces, and pieces of equal length are processed in input order. Rows whose ``length`` is null, below 1
    or above the capacity can't be packed and get nulls. Empty input returns no rows.
    """
    length = F.col("length")
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"), length.cast("long")
    )
    with scratch_space(pieces.sparkSession) as scratch:
        rows = scratch.save(rows.withColumn("row", F.monotonically_increasing_id()))
        singleton_bins = rows.select(
            "row",
            length,
            F.col("row").alias("bin"),
            F.lit(0).cast("long").alias("offset"),
        )
        final_dfs, items = [
            singleton_bins.where(length == capacity)
        ], singleton_bins.where(length.between(1, capacity - 1))
        num_partitions = math.ceil(items.count() / tree.partition_items)
        items = items.withColumn(
            "partition", F.pmod(F.xxhash64("row"), F.lit(num_partitions))
        )
        while num_partitions:
            placements = scratch.save(_pack_round(items, capacity))
            is_open = (
                _is_bin_mergeable(placements, capacity, tree)
                if num_partitions > 1
                else F.lit(False)
            )
            final_dfs.append(placements.where(~is_open).select(*singleton_bins.columns))
            items, num_partitions = _assign_next_round_partitions(
                placements.where(is_open), num_partitions, tree, deal=len(final_dfs)
            )
        packed = rows.join(reduce(DataFrame.unionByName, final_dfs), "row", "left")
        return scratch.result(
            packed.select("piece.*", F.col("bin").alias("sequence_id"), "offset")
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, ids, doc_ids, offsets``, with the start offset of each piece."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .withColumn("ids", ids)
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items from largest to smallest, placing each in the bin with the smallest gap that fits it.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    gaps: list[int] = []
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        gap_index = bisect_left(gaps, size)
        if gap_index == len(gaps):
            gap, bin_id = capacity, item
        else:
            gap = gaps[gap_index]
            bin_id = bins_by_gap[gap].pop()
            if not bins_by_gap[gap]:
                del gaps[gap_index]
        bin_ids[item], offsets[item] = bin_id, capacity - gap
        if remaining := gap - size:
            if not bins_by_gap[remaining]:
                insort(gaps, remaining)
            bins_by_gap[remaining].append(bin_id)
    return bin_ids, offsets


def _is_bin_mergeable(
    placements: DataFrame, capacity: int, tree: PackingTree
) -> Column:
    """Return whether a piece's bin is underfull and has room for the least-filled bin across all partitions."""
    fill = F.col("fill")
    return (fill < tree.nearly_full * capacity) & (
        fill <= capacity - placements.agg(F.min(fill)).first()[0]
    )


def _assign_next_round_partitions(
    open_pieces: DataFrame, num_partitions: int, tree: PackingTree, deal: int
) -> tuple[DataFrame, int]:
    """Return the pieces with their bin's next-round ``partition``, and the new partition count.

    ``deal`` salts the hash that distributes bins across the splits of a parent partition.
    """
    num_parents = math.ceil(num_partitions / tree.fan_in)
    num_splits = math.ceil(
        open_pieces.where("offset = 0").count() / (num_parents * tree.partition_items)
    )
    partition = F.expr(
        f"partition % {num_parents} * {num_splits} + pmod(xxhash64(bin, {deal}), {num_splits})"
    )
    return open_pieces.withColumn("partition", partition), num_parents * num_splits


def _pack_round(items: DataFrame, capacity: int) -> DataFrame:
    """Pack each partition's bins as indivisible items into new bins, each taking the id of its first item."""

    def pack_partition(pieces: pa.Table) -> pa.Table:
        lengths = pieces["length"].to_numpy()
        bins, item_of_piece = np.unique(pieces["bin"].to_numpy(), return_inverse=True)
        sizes = np.bincount(item_of_piece, lengths).astype(np.int64)
        bin_of_item, offsets = best_fit_decreasing(sizes, capacity)
        return pa.table(
            {
                "row": pieces["row"],
                "length": lengths,
                "bin": bins[bin_of_item][item_of_piece],
                "offset": pieces["offset"].to_numpy() + offsets[item_of_piece],
                "partition": pieces["partition"],
                "fill": np.bincount(bin_of_item, sizes).astype(np.int64)[bin_of_item][
                    item_of_piece
                ],
            }
        )

    return items.groupBy("partition").applyInArrow(pack_partition, _PLACEMENT_SCHEMA)
