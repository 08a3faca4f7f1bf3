"""Bin training features into one byte each and aggregate target histograms per tree node, feature and bin.

Only the bin edges are computed from a sample. Every row is binned and included in the histograms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickgrove import java
from tickgrove.schemas import DOUBLE, FEATURES, INT, TARGETS, struct
from tickgrove.session import materialize

# A larger-than-expected sample can give a feature one or two extra bins.
MAX_BINS = 32

# Target sample size, independent of the input row count.
SAMPLE_ROWS = 10_000


def compute_bin_edges(train_df: DataFrame, seed: int) -> list[np.ndarray]:
    """Return each feature's upper bin edges, excluding the last bin. These match MLlib's candidate split thresholds."""
    spark, row_count, features_df = (
        train_df.sparkSession,
        train_df.count(),
        _cast_to_double(train_df, FEATURES),
    )
    fraction = min(SAMPLE_ROWS / row_count, 1.0)
    if fraction < 1:
        # Sample the RDD because `DataFrame.sample` selects different rows than MLlib for the same seed.
        sampled_rdd = features_df._jdf.javaRDD().sample(False, fraction, seed)
        features_df = DataFrame(
            spark._jsparkSession.createDataFrame(
                sampled_rdd, features_df._jdf.schema()
            ),
            spark,
        )
    return [
        _compute_quantile_edges(
            values.to_numpy(), fraction * row_count, min(MAX_BINS, row_count)
        )
        for values in features_df.toArrow().columns
    ]


def build_binned_blocks(train_df: DataFrame, bin_edges: list[np.ndarray]) -> DataFrame:
    """Bin the rows and materialize them as binary blocks, with ``bins`` row-major and ``targets`` column-major."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns],
                "<f8",
            )
            if not np.isfinite(columns).all():
                raise ValueError(
                    "Features and targets must not be null, NaN or infinite."
                )
            bins = np.array(list(map(np.searchsorted, bin_edges, columns)), np.int8)
            yield pa.record_batch(
                {
                    "bins": [bins.T.tobytes()],
                    "targets": [columns[len(bin_edges) :].tobytes()],
                }
            )

    return materialize(
        _cast_to_double(train_df, [*FEATURES, *TARGETS]).mapInArrow(
            pack_batches, "bins binary, targets binary"
        )
    )


def compute_node_histograms(
    blocks_df: DataFrame,
    num_bins: int,
    target_indices: list[int],
    node_splits: list[tuple[int, int, int]],
    feature_subsets: dict[int, list[int]],
) -> np.ndarray:
    """Compute count, sum and sum of squares per node, feature and bin in one pass, limited to ``feature_subsets``.

    ``node_splits`` holds each node's feature, last left bin and left child, with the roots first. ``target_indices``
    holds each root's target index. A task keeps one block and one set of partial sums in memory, and the partial sums
    are merged in partition order.
    """
    slot_by_node = {node_id: slot for slot, node_id in enumerate(feature_subsets)}
    nodes = [
        (*split, slot_by_node.get(node_id, -1))
        for node_id, split in enumerate(node_splits)
    ]
    tables = {
        "roots": target_indices,
        "nodes": nodes,
        "offered": list(feature_subsets.values()),
    }
    serialized = {
        name: np.array(table, "<i4").tobytes() for name, table in tables.items()
    }
    constants = {
        **serialized,
        "open": len(feature_subsets),
        "width": len(FEATURES),
        "max_bins": num_bins,
    }
    input_df = blocks_df.coalesce(
        2 * blocks_df.sparkSession.sparkContext.defaultParallelism
    )
    input_df = input_df.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )
    partial_sums_df = java.map_partitions(
        "SumBins", input_df, struct(slot=INT, sums=ArrayType(DOUBLE, False))
    )

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        sums = (
            group.sort_by("task")["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(group), -1)
        )
        return pa.table({"slot": group["slot"][:1], "sums": [sums.sum(axis=0)]})

    totals = partial_sums_df.withColumn("task", F.spark_partition_id()).groupBy("slot")
    totals = (
        totals.applyInArrow(
            merge_partial_sums, struct(slot=INT, sums=ArrayType(DOUBLE))
        )
        .toArrow()
        .sort_by("slot")
    )
    return (
        totals["sums"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(feature_subsets), -1, num_bins, 3)
    )


def _cast_to_double(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    return df.selectExpr(*(f"double({name}) AS {name}" for name in column_names))


def _compute_quantile_edges(
    sample: np.ndarray, expected_size: float, num_bins: int
) -> np.ndarray:
    """Return midpoints that split a sample into roughly equal-frequency bins, zero-padding it to ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > 0.5:
        zero_index = values.searchsorted(0.0)
        values = np.insert(values, zero_index, 0.0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if midpoints.size < num_bins:
        return midpoints
    edges = []
    cumulative_counts = counts.cumsum().tolist()
    target_count = stride = expected_size / num_bins
    for midpoint, current_count, next_count in zip(
        midpoints.tolist(), cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
            target_count += stride
    return np.array(edges)
