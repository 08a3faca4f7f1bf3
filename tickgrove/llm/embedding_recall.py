"""Measure the recall of the hash-based similarity search against a brute-force search for a sample of queries."""

from __future__ import annotations

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrove.llm.embedding_dedup import CosineSearchSettings
from tickgrove.llm.scratch import scratch_space
from tickgrove.llm.vectors import (
    pairwise_cosine_similarity,
    is_valid_vector,
    iter_matrices_by_dimension,
)
from tickgrove.session import get_partition_count


class RecallCounts(NamedTuple):
    """Match counts for the sampled queries: returned by the search (``found``) and ground truth (``exist``)."""

    found: int
    exist: int

    @property
    def share(self) -> float:
        """Return the recall, or 1 if there are no true matches."""
        return self.found / self.exist if self.exist else 1.0


def measure_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    settings: CosineSearchSettings = CosineSearchSettings(),
    every: int = 20,
) -> RecallCounts:
    """Return the `RecallCounts` of `embedding_groups`, using rows whose id is divisible by ``every`` as queries.

    The search has no false positives, so comparing counts is sufficient. The cost is O(queries * rows), with one query
    block and one row block per task; increase ``every`` for larger tables. Exact duplicates are compared once, rows
    with a null id are never queries, invalid vectors are ignored, and an empty table has no matches.
    """
    is_query = F.col("vec_id") % every == 0
    found = groups.filter(is_query).agg(F.sum("n_links")).first()[0] or 0
    valid_df = embeddings.select("vec_id", F.col("embedding").alias("vector")).filter(
        is_valid_vector(F.col("vector"))
    )
    vector_counts = valid_df.groupBy("vector").agg(
        F.count("*").alias("copies"), F.count_if(is_query).alias("queries")
    )
    with scratch_space(embeddings.sparkSession) as scratch:
        distinct_df = scratch.save(vector_counts)
        # Every query also matches itself, so subtract the self-matches.
        self_matches = distinct_df.agg(F.sum("queries")).first()[0] or 0
        return RecallCounts(
            found,
            (
                _count_similar_pairs(
                    distinct_df.filter("queries > 0"), distinct_df, settings
                )
                - self_matches
                if self_matches
                else 0
            ),
        )


def _count_similar_pairs(
    queries: DataFrame, rows: DataFrame, settings: CosineSearchSettings
) -> int:
    """Count the (query, row) pairs at or above the similarity threshold, weighted by their duplicate counts."""

    def count_pairs(query_table: pa.Table, row_table: pa.Table) -> pa.Table:
        pair_count = 0
        for (query_batch, query_matrix), (row_batch, row_matrix) in zip(
            iter_matrices_by_dimension(query_table),
            iter_matrices_by_dimension(row_table),
        ):
            pair_count += (
                query_batch["queries"].to_numpy()
                @ (
                    pairwise_cosine_similarity(query_matrix, row_matrix)
                    >= settings.threshold
                )
                @ row_batch["copies"].to_numpy()
            )
        return pa.table({"pairs": [pair_count]})

    sides = {"query_block": queries, "row_block": rows}
    block_counts = {
        name: math.ceil(side.count() / settings.block_rows)
        for name, side in sides.items()
    }
    tile_keys = [*sides, "length"]
    num_partitions = get_partition_count(rows.sparkSession)

    def partition_by_tile(block_col: str, other_block_col: str) -> DataFrame:
        bucket_expr = (
            f"pmod(xxhash64(vector), {block_counts[block_col]}) AS {block_col}"
        )
        replicate_expr = f"explode(sequence(0L, {block_counts[other_block_col] - 1})) AS {other_block_col}"
        return (
            sides[block_col]
            .selectExpr("*", "size(vector) AS length", bucket_expr, replicate_expr)
            .repartition(num_partitions, *tile_keys)
        )

    tiles = (
        partition_by_tile("query_block", "row_block")
        .groupBy(*tile_keys)
        .cogroup(partition_by_tile("row_block", "query_block").groupBy(*tile_keys))
    )
    return tiles.applyInArrow(count_pairs, "pairs long").agg(F.sum("pairs")).first()[0]
