"""Deduplication, join and window helpers that stay distributed under key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickgrove.session import SHUFFLE_PARTITIONS_KEY, materialize

# Sorting this many bars takes about 150 MB.
MAX_SORTED_ROWS = 1_000_000


def newest_rows(
    rows: DataFrame, keys: Sequence[str], by: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``by`` for each key, preserving nulls. Tied rows must be exact duplicates.

    ``aggregates`` add or replace columns. Aggregating each column separately keeps this a hash aggregate, which
    reduces a hot key before the shuffle.
    """
    return _pick_row_per_key(rows, keys, "max_by", by, aggregates)


def get_earliest_rows(
    rows: DataFrame, keys: Sequence[str], by: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``by`` for each key. See `newest_rows`."""
    return _pick_row_per_key(rows, keys, "min_by", by, aggregates)


def get_latest_rows_by_sorting(
    rows: DataFrame,
    keys: Sequence[str],
    by: str,
    partition_keys: Sequence[str] = (),
    num_rows: int = 0,
    **aggregates: Column,
) -> DataFrame:
    """Sort-based `newest_rows` for keys that mostly have few rows, where map-side aggregation saves little.

    A hash table of such keys would be as large as the task's entire uncompressed input split. Here the scan buffers
    nothing, and each task sorts one shuffle partition. Rows are partitioned by all keys, or by the subset in
    ``partition_keys``. If ``num_rows`` is given, the partition count is raised when the session's setting would
    average more than `MAX_SORTED_ROWS` rows per partition.
    """
    partition_keys = partition_keys or keys
    num_partitions = -(-num_rows // MAX_SORTED_ROWS)
    needs_more_partitions = num_partitions > int(
        rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)
    )
    repartitioned_df = (
        rows.repartition(num_partitions, *partition_keys)
        if needs_more_partitions
        else rows.repartition(*partition_keys)
    )
    latest_first_window = Window.partitionBy(*keys).orderBy(F.desc(by))
    unbounded_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregate_cols = {
        name: aggregate.over(unbounded_window) for name, aggregate in aggregates.items()
    }
    ranked_df = repartitioned_df.withColumns(
        {**aggregate_cols, "place": F.row_number().over(latest_first_window)}
    )
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    return ranked_df.filter("place = 1").select(*keys, *value_cols, *aggregates)


def get_latest_groups(rows: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """Return all rows that share the highest ``by`` for each key, such as the trees of the latest model."""
    latest_df = rows.groupBy(*keys).agg(F.max(by).alias(by))
    return rows.join(latest_df, [*keys, by], "left_semi").select(*rows.columns)


def has_hot_key(rows: DataFrame, keys: Sequence[str], max_rows: int) -> bool:
    """Return whether any key has more than ``max_rows`` rows. Reads only the key columns."""
    return not rows.groupBy(*keys).count().filter(F.col("count") > max_rows).isEmpty()


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate so that it can be joined back to rows with a skewed join key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle.
    An aggregate grouped by the join key would otherwise be joined without another shuffle.
    """
    return aggregated_df.hint("rebalance")


def salt(
    sharded_df: DataFrame,
    replicated_df: DataFrame,
    row_ids_df: DataFrame,
    keys: Sequence[str],
    rows_per_shard: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``shard`` salt to both sides of a join, splitting each key into shards of about ``rows_per_shard`` rows.

    ``row_ids_df`` has the columns that identify a row of ``sharded_df`` and is used to count the rows per key. Each row
    of ``sharded_df`` is hashed to one shard of its key, and each row of ``replicated_df`` is copied to all of them.
    """
    shard_counts_df = prepare_for_skew_join(
        row_ids_df.groupBy(*keys).agg(
            F.ceil(F.count("*") / rows_per_shard).alias("shards")
        )
    )
    sharded_df = sharded_df.join(shard_counts_df, list(keys)).withColumn(
        "shard", F.pmod(F.xxhash64(*row_ids_df.columns), "shards")
    )
    replicated_df = replicated_df.join(shard_counts_df, list(keys)).withColumn(
        "shard", F.expr("explode(sequence(0, shards - 1))")
    )
    return sharded_df.drop("shards"), replicated_df.drop("shards")


def get_top_n_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked as ``place``. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def join_as_of(
    rows: DataFrame, versions_df: DataFrame, key: str, date_col: str, by: str
) -> DataFrame:
    """Join each row to its key's version with the highest ``by`` among those dated on or before the row.

    Both sides must have the ``key`` and ``date_col`` columns; unmatched rows are dropped. The versions are deduplicated
    to one per key and day, then unioned with the rows and forward-filled in a single window, which avoids join fan-out.
    """
    version_cols = [
        by,
        *(name for name in versions_df.columns if name not in (key, date_col, by)),
    ]
    daily_versions_df = newest_rows(versions_df, [key, date_col], by).select(
        key, date_col, F.struct(*version_cols).alias("version")
    )
    cumulative_window = (
        Window.partitionBy(key)
        .orderBy(date_col)
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.unionByName(daily_versions_df, allowMissingColumns=True)
        .withColumn("in_force", F.max("version").over(cumulative_window))
        .filter("version IS NULL AND in_force IS NOT NULL")
        .select(*rows.columns, "in_force.*")
    )


def with_trailing_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    block_id: Column,
) -> DataFrame:
    """Add window columns that look back at most ``lookback`` rows within a key, for keys of any size.

    ``block_id`` splits the sort order into contiguous blocks, and a task sorts one block of a key. Only the first
    ``lookback`` rows of a block depend on earlier blocks. They are computed in a second window over just the head and
    tail of each block. All rows are kept, and the result is independent of the block boundaries. Rows that tie on
    ``order_by`` must be exact duplicates.
    """
    block_window = Window.partitionBy(*keys, "block").orderBy(*order_by)
    is_head = F.row_number().over(block_window) <= lookback
    is_tail = F.lead("block", lookback).over(block_window).isNull()
    flagged_df = rows.withColumn("block", block_id).withColumns(
        {"is_head": is_head, "is_tail": is_tail}
    )
    interior_df = flagged_df.withColumns(build_columns(block_window)).filter(
        "NOT is_head"
    )
    boundary_df = flagged_df.filter("is_head OR is_tail").withColumns(
        build_columns(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return interior_df.unionByName(boundary_df.filter("is_head")).drop(
        "block", "is_head", "is_tail"
    )


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1 without a single-partition sort. ``order_by`` must be unique."""
    sorted_df = rows.orderBy(*order_by).withColumn("range_no", F.spark_partition_id())
    return with_row_number_by_block(sorted_df, ["range_no"], output_col).drop(
        "range_no"
    )


def with_group_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], size_col: str
) -> DataFrame:
    """Add the 1-based row number within each key as ``place`` and the key's row count as ``size_col``.

    Works for keys of any size. ``order_by`` must be unique within a key.
    """
    numbered_df = with_global_row_number(rows, [*keys, *order_by], "place")
    group_stats_df = prepare_for_skew_join(
        numbered_df.groupBy(*keys).agg(
            F.min("place").alias("first_place"), F.count("*").alias(size_col)
        )
    )
    return (
        numbered_df.join(group_stats_df, list(keys))
        .withColumn("place", F.expr("place - first_place + 1"))
        .drop("first_place")
    )


def with_row_number_by_block(
    rows: DataFrame, block_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add row numbers from 1, ordered by ``block_cols`` and then by the existing row order.

    A block is a contiguous range of one partition, such as a file split. The offsets table has one row per block and is
    no larger than Spark's own task list, so it is safe to collect, sum on the driver and broadcast.
    """
    indexed_df = materialize(
        rows.withColumn(output_col, F.monotonically_increasing_id())
    )
    block_sizes = (
        indexed_df.groupBy(*block_cols)
        .agg(F.count("*").alias("block_rows"), F.max(output_col).alias("last_id"))
        .toArrow()
    )
    block_sizes = block_sizes.sort_by([(key, "ascending") for key in block_cols])
    offsets = pc.subtract(
        pc.cumulative_sum(block_sizes["block_rows"]), block_sizes["last_id"]
    )
    offsets_df = rows.sparkSession.createDataFrame(
        block_sizes.select(list(block_cols)).append_column("offset", offsets)
    )
    joined_df = indexed_df.join(F.broadcast(offsets_df), list(block_cols))
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("offset")).drop(
        "offset"
    )


def _pick_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    by: str,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{agg_func}(`{name}`, `{by}`) AS `{name}`") for name in value_cols),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
