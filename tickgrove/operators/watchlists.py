"""Parse configured watchlists and filter tables by ticker."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrove.functions.text import strip_and_drop_blanks
from tickgrove.operators.keyed import prepare_for_skew_join
from tickgrove.session import materialize

# Default ticker list, used when none has been configured.
DEFAULT_SPEC = "AAPL"

# Maximum number of tickers to inline in a query plan as a literal filter.
LITERAL_TICKERS = 1_000

# Maximum size of a broadcast ticker list, allowing 16 bytes of overhead per ticker on top of its name.
BROADCAST_BYTES = 8 * 2**20


@dataclass(frozen=True)
class TickerFilter:
    """Filters rows to the distinct ``tickers``, or keeps all rows if that is None. Apply it to tables as they are read.

    A short list is pushed down to the scan as a ``literal`` filter. A long list is pushed down as ``ranges`` covering
    all of its tickers, and a semi-join then drops the other rows before any aggregation. Both return the same rows.
    """

    tickers: DataFrame | None = None
    literal: Sequence[str] | None = None
    ranges: Sequence[tuple[str, str]] = ()

    def __call__(self, rows: DataFrame, column: str = "ticker") -> DataFrame:
        if self.tickers is None:
            return rows
        if self.literal is not None:
            return rows.filter(_is_in_tickers(column, self.literal))
        in_range = rows.filter(_is_in_ranges(F.col(column), self.ranges))
        return in_range.join(self.tickers.toDF(column), column, "left_semi").select(
            *rows.columns
        )

    def buckets(self, count: int) -> list[int] | None:
        """Return which of Spark's ``count`` hash buckets hold a long list's tickers, or None to skip bucket pruning.

        Spark prunes buckets automatically for a literal filter.
        """
        if self.tickers is None or self.literal is not None:
            return None
        bucket_ids = self.tickers.agg(
            F.collect_set(F.pmod(F.hash("ticker"), count))
        ).first()[0]
        return bucket_ids if len(bucket_ids) < count else None


all_tickers = TickerFilter()


def create_single_watchlist(
    spark: SparkSession, ticker_spec: str | None = None
) -> DataFrame:
    """Create a watchlist table containing one comma-separated ticker list."""
    return spark.sql(
        "SELECT 1L AS list_id, string(:spec) AS ticker_spec", args={"spec": ticker_spec}
    )


def explode_watchlists(watchlists: DataFrame) -> DataFrame:
    """Return ``list_id, entry_no, ticker`` for every non-blank entry, preserving case and duplicates."""
    tickers = strip_and_drop_blanks(
        F.split(F.coalesce("ticker_spec", F.lit(DEFAULT_SPEC)), ",")
    )
    entries = watchlists.select(
        "list_id", F.posexplode(tickers).alias("position", "ticker")
    )
    return entries.selectExpr("list_id", "position + 1 AS entry_no", "ticker")


def with_list_counts(entries: DataFrame) -> DataFrame:
    """Add ``list_count``, the number of watchlists that contain the entry's ticker."""
    counts = entries.groupBy("ticker").agg(
        F.count_distinct("list_id").alias("list_count")
    )
    return entries.join(prepare_for_skew_join(counts), "ticker").select(
        *entries.columns, "list_count"
    )


def get_listed_tickers(watchlists: DataFrame) -> DataFrame:
    """Return the distinct tickers across all watchlists."""
    return explode_watchlists(watchlists).select("ticker").distinct()


def fits_broadcast(rows: DataFrame, name: str) -> bool:
    """Return whether ``rows`` fit in `BROADCAST_BYTES`, assuming a string column ``name`` and a few short values."""
    return (
        rows.agg(F.sum(F.octet_length(name) + 16 * len(rows.columns))).first()[0] or 0
    ) <= BROADCAST_BYTES


def with_lookup_join_hint(rows: DataFrame, name: str) -> DataFrame:
    """Mark a lookup table with one row per series as the build side of a hash join.

    This avoids sorting the bars, and also avoids shuffling them if the lookup table is small enough to broadcast.
    """
    return rows.hint("broadcast" if fits_broadcast(rows, name) else "shuffle_hash")


def build_ticker_filter(
    df: DataFrame, literal_tickers: int = LITERAL_TICKERS
) -> TickerFilter:
    """Build a filter for the tickers in ``df``. A long list gets one range per ASCII initial, so at most 128."""
    tickers = df.select("ticker").dropna().distinct()
    collected_tickers = [row.ticker for row in tickers.take(literal_tickers + 1)]
    if len(collected_tickers) <= literal_tickers:
        return TickerFilter(tickers, literal=collected_tickers)
    tickers = materialize(tickers)
    by_initial = tickers.groupBy(F.least(F.ascii("ticker"), F.lit(127)))
    range_stats = by_initial.agg(
        F.min("ticker"), F.max("ticker"), F.sum(F.octet_length("ticker") + 16)
    ).collect()
    is_broadcastable = sum(size for *_, size in range_stats) <= BROADCAST_BYTES
    ranges = sorted((low, high) for _, low, high, _ in range_stats)
    return TickerFilter(
        F.broadcast(tickers) if is_broadcastable else tickers, ranges=ranges
    )


def get_first_occurrences(watchlists: DataFrame) -> DataFrame:
    """Return each ticker's first list id and entry number as ``mention``, used to process tickers in list order."""
    return (
        explode_watchlists(watchlists)
        .groupBy("ticker")
        .agg(F.min(F.struct("list_id", "entry_no")).alias("mention"))
    )


def _is_in_tickers(column: str, tickers: Sequence[str]) -> Column:
    """Build a `Column.isin` equivalent in one JVM call rather than one per ticker. Hex literals need no escaping."""
    literals = ", ".join(f"string(X'{ticker.encode().hex()}')" for ticker in tickers)
    return F.expr(f"{column} IN ({literals})" if tickers else "false")


def _is_in_ranges(value: Column, ranges: Sequence[tuple[str, str]]) -> Column:
    """Build a binary-search predicate over sorted ranges that can be pushed down to a Parquet scan."""
    if len(ranges) == 1:
        return value.between(*ranges[0])
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return (value <= lower[-1][1]) & _is_in_ranges(value, lower) | (
        value >= upper[0][0]
    ) & _is_in_ranges(value, upper)
