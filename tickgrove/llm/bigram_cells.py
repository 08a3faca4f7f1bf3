"""Shuffle bigrams and per-word statistics to the tasks that need them.

Bigrams are hash-partitioned into shards on both words, so a common word or context cannot skew a single task. One row
per token would be several times the size of the text, so the bigrams that a task sends to a shard are packed into one
compressed row, called a cell. Within a cell, frequent words are encoded by rank, and the other words are listed by
hash in the ``rare`` column. Statistics for frequent words are broadcast; those for rare words are joined on ``rare``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tickgrove.llm.batches import tokenize_and_hash, mix64, find_run_starts

# The maximum number of words to broadcast, and the minimum count at which broadcasting a word is cheaper than
# joining it. Both affect only how the statistics are distributed, never the results.
MAX_FREQUENT_WORDS = 2**19
_FREQUENT_COUNT_THRESHOLD = 4

CELL_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "kind": pa.string(),
        "size": pa.int64(),
        "least_value": pa.int64(),
        "rare": pa.list_(pa.int64()),
        "data": pa.binary(),
    }
)

# Maps an array of word codes to a matrix with one row of values per code.
ValueLookup = Callable[[np.ndarray], np.ndarray]

# Words are never empty, so the empty string serves as the end-of-text token and as the context of the first word.
_BOUNDARY_HASH = np.uint64(xxhash.xxh3_64_intdigest(b""))
_FIRST_RARE_CODE = 2**23
_PAIR_BUFFER_SIZE = 500_000


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary as negative 64-bit hashes, each token's index into it, and the token count per text."""
    words = tokenize_and_hash(texts)
    hashes = (np.append(words.hashes, _BOUNDARY_HASH) | np.uint64(2**63)).view(np.int64)
    return (
        hashes,
        np.insert(words.index, np.cumsum(words.counts), len(words.hashes)),
        words.counts + 1,
    )


def compress_columns(*columns: np.ndarray) -> bytes:
    """Split equal-length integer columns into byte planes and compress them with Zstandard."""
    byte_width = (
        max(int(column.max(initial=0)) for column in columns).bit_length() + 7
    ) // 8
    byte_views = [
        np.ascontiguousarray(column, "<i8").view(np.uint8) for column in columns
    ]
    planes = [
        column[byte_index::8]
        for byte_index in range(max(byte_width, 1))
        for column in byte_views
    ]
    return zstandard.compress(np.concatenate(planes), 1)


def decompress_columns(data: bytes, num_columns: int, num_rows: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        -1, max(num_columns * num_rows, 1)
    )
    values = np.zeros((num_columns * num_rows, 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").reshape(num_columns, num_rows)


def iter_cells(table: pa.Table, kind: str) -> Iterator[dict]:
    """Yield the cells of the given kind as dicts, with scalars converted to Python values."""
    for row_index in np.flatnonzero(pc.equal(table["kind"], kind)):
        cell = {name: table[name][row_index] for name in table.column_names}
        yield {
            name: value.values.to_numpy() if name == "rare" else value.as_py()
            for name, value in cell.items()
        }


class Codebook:
    """Encodes frequent words by their rank and all other words by their negative hash.

    ``words`` has the columns ``word, count``. A word is frequent if its count meets a threshold chosen so that at most
    ``max_frequent_words`` qualify.
    """

    def __init__(
        self, words: DataFrame, max_frequent_words: int = MAX_FREQUENT_WORDS
    ) -> None:
        histogram_df = words.groupBy(F.floor(4 * F.log2("count"))).agg(
            F.min("count"), F.count("*")
        )
        self.least_count, cumulative_words = 2**63 - 1, 0
        for _, min_count, num_words in sorted(histogram_df.collect(), reverse=True):
            cumulative_words += num_words
            if (
                cumulative_words <= min(max_frequent_words, _FIRST_RARE_CODE)
                and min_count >= _FREQUENT_COUNT_THRESHOLD
            ):
                self.least_count = min_count
        ranked_words = self.frequent(words.select("word", "count"))["word"].to_numpy()
        self._ranked = words.sparkSession.sparkContext.broadcast(pd.Index(ranked_words))

    def frequent(self, words: DataFrame) -> pa.Table:
        """Collect the rows of the frequent words to the driver, sorted by rank."""
        return (
            words.where(F.col("count") >= self.least_count)
            .toArrow()
            .sort_by([("count", "descending"), ("word", "ascending")])
        )

    def encode(self, words: np.ndarray) -> np.ndarray:
        ranks = self._ranked.value.get_indexer(words)
        return np.where(ranks >= 0, ranks, words)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        words, is_frequent = codes.copy(), codes >= 0
        words[is_frequent] = self._ranked.value.to_numpy()[codes[is_frequent]]
        return words


def hash_pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(mix64(contexts.view(np.uint64) + np.uint64(1)) + words.view(np.uint64))


def encode_cell(
    shard: int, kind: str, contexts: np.ndarray, words: np.ndarray, values: np.ndarray
) -> dict:
    """Encode (context, word) code pairs and their non-negative values as a cell."""
    codes = np.concatenate([contexts, words])
    is_rare = codes < 0
    rare_indices, rare_words = pd.factorize(codes[is_rare])
    codes[is_rare] = _FIRST_RARE_CODE + rare_indices
    min_value = int(values.min()) if len(values) else 0
    return dict(
        shard=shard,
        kind=kind,
        size=len(values),
        least_value=min_value,
        rare=rare_words,
        data=compress_columns(codes, values - min_value),
    )


def from_cell(cell: dict) -> np.ndarray:
    """Decode a cell into an array with three rows: contexts, words and values."""
    columns = decompress_columns(cell["data"], 3, cell["size"])
    columns[2] += cell["least_value"]
    codes = columns[:2]
    is_rare = codes >= _FIRST_RARE_CODE
    codes[is_rare] = cell["rare"][codes[is_rare] - _FIRST_RARE_CODE]
    return columns


@dataclass(frozen=True)
class PairPartitioner:
    """Hash-partitions pairs into ``shards`` shards, splitting a task's pairs into at most ``fan_out`` cells at a time.

    With more shards than ``fan_out``, the shuffle has multiple stages. Each cell initially covers a range of shards;
    cells are then grouped by range and partitioned again, which keeps them large regardless of corpus size.
    """

    kind: str
    shards: int
    fan_out: int

    def deal(
        self,
        contexts: np.ndarray,
        words: np.ndarray,
        values: np.ndarray,
        stage: int = 0,
    ) -> Iterator[dict]:
        """Partition the pairs, yielding one cell for each non-empty shard range."""
        shard_ids = hash_pairs(contexts, words) % np.uint64(self.shards)
        range_ids = (
            shard_ids.astype(np.min_scalar_type(self.shards)) // self._spans()[stage]
        )
        order = np.argsort(range_ids, kind="stable")
        for start, end in pairwise([*find_run_starts(range_ids[order]), len(order)]):
            indices = order[start:end]
            yield encode_cell(
                int(range_ids[indices[0]]),
                self.kind,
                contexts[indices],
                words[indices],
                values[indices],
            )

    def finish(self, cells_df: DataFrame) -> DataFrame:
        """Run the remaining shuffle stages on the output of `deal`, so that each cell covers a single shard."""
        for stage in range(1, len(self._spans())):
            cells_df = self._deal_again(cells_df, stage)
        return cells_df

    def _deal_again(self, cells_df: DataFrame, stage: int) -> DataFrame:
        def repartition_cells(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            input_cells = (
                cell for batch in batches for cell in iter_cells(batch, self.kind)
            )
            for _, range_cells in groupby(input_cells, lambda cell: cell["shard"]):
                for pairs in _iter_pair_batches(range_cells):
                    yield pa.RecordBatch.from_pylist(
                        list(self.deal(*pairs, stage)), CELL_SCHEMA
                    )

        salt = F.pmod(
            F.xxhash64("least_value", "data"), F.lit(self._spans()[stage - 1])
        )
        partitioned_df = cells_df.repartition("shard", salt).sortWithinPartitions(
            "shard"
        )
        return partitioned_df.mapInArrow(
            repartition_cells, from_arrow_schema(CELL_SCHEMA)
        )

    def _spans(self) -> list[int]:
        range_sizes = [1]
        while range_sizes[0] * self.fan_out < self.shards:
            range_sizes.insert(0, range_sizes[0] * self.fan_out)
        return range_sizes


def _iter_pair_batches(cells: Iterable[dict]) -> Iterator[np.ndarray]:
    buffer, num_pairs = [], 0
    for cell in cells:
        buffer.append(from_cell(cell))
        num_pairs += cell["size"]
        if num_pairs >= _PAIR_BUFFER_SIZE:
            yield np.hstack(buffer)
            buffer, num_pairs = [], 0
    if buffer:
        yield np.hstack(buffer)


class WordValueLookup:
    """Looks up per-word values for tasks that process cells. Exiting the ``with`` block destroys the broadcast.

    The values are the columns of ``words`` after ``word``, starting with ``count``. Out-of-vocabulary words get the
    defaults in ``unknown``.
    """

    def __init__(
        self, words: DataFrame, unknown: Sequence[float], codebook: Codebook
    ) -> None:
        self._unknown = unknown
        self._names = words.columns[1:]
        self._rare = words.where(F.col("count") < codebook.least_count)
        self._frequent = words.sparkSession.sparkContext.broadcast(
            _matrix(codebook.frequent(words), self._names, unknown)
        )

    def __enter__(self) -> WordValueLookup:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._frequent.destroy()

    def apply(
        self,
        cells_df: DataFrame,
        keys: Sequence[str],
        lookup_kind: str,
        func: Callable[[pa.Table, ValueLookup], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func(group, lookup)`` to each group of cells. The lookup covers words in ``lookup_kind`` cells."""
        frequent_broadcast = self._frequent
        value_cols = self._names
        unknown = self._unknown

        def process_group(group: pa.Table, rare_table: pa.Table) -> pa.Table:
            rare_table = rare_table.filter(
                ~pd.Index(rare_table["word"].to_numpy()).duplicated()
            )
            rare_words = pd.Index(rare_table["word"].to_numpy())
            rare_values = _matrix(rare_table, value_cols, unknown)

            def lookup_values(codes: np.ndarray) -> np.ndarray:
                values = frequent_broadcast.value.take(codes, axis=0, mode="clip")
                is_rare = codes < 0
                values[is_rare] = rare_values[rare_words.get_indexer(codes[is_rare])]
                return values

            return func(group, lookup_values)

        rare_words_df = cells_df.where(F.col("kind") == lookup_kind).select(
            *(F.col(key).alias(key) for key in keys), F.explode("rare").alias("word")
        )
        rare_values_df = rare_words_df.join(self._rare, "word")
        return (
            cells_df.groupBy(*keys)
            .cogroup(rare_values_df.groupBy(*keys))
            .applyInArrow(process_group, schema)
        )


def _matrix(
    words: pa.Table, value_cols: Sequence[str], default_row: Sequence[float]
) -> np.ndarray:
    values = np.empty((words.num_rows + 1, len(value_cols)))
    for i, name in enumerate(value_cols):
        values[:-1, i] = words[name].to_numpy()
    values[-1] = default_row
    return values
