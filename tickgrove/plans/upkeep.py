"""Maintenance of the ingested series: integrity checks, repair and compaction. No new version is published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrove.functions.dates import ALL_HISTORY
from tickgrove.operators.macro import get_daily_macro
from tickgrove.operators.responses import SERIES_KEY, replacement_series
from tickgrove.operators.series_comparison import find_series_faults
from tickgrove.operators.watchlists import build_ticker_filter
from tickgrove.schemas import SERIES_BAR, SERIES_EXTENT, SERIES_WRITES
from tickgrove.session import materialize
from tickgrove.sources.feeds import Feeds
from tickgrove.sources.series import SERIES_KINDS, SeriesTable
from tickgrove.sources.store import Store


def verify_series(store: Store) -> DataFrame:
    """Scan the current bars once and check each series against its recorded digest with `find_series_faults`.

    This is the only check that detects a missing file, because scans raise no error for one and nightly runs do not
    read the stored bars. An unreadable file does raise an error, which names the file.
    """
    last_commit = store.series.last()
    return find_series_faults(
        store.series.coverage(last_commit), store.series.read(last_commit)
    )


def repair_series(feeds: Feeds, store: Store) -> DataFrame:
    """Rebuild corrupt series from the feeds and return their faults, with ``mended`` flagging the repaired ones.

    A series is replaced only if the rebuilt bars match its recorded digest, so it is left unchanged if its response is
    no longer in the feeds. The current series and later versions use the new bars; earlier versions keep their files.
    """
    faults = materialize(verify_series(store).filter("fault <> 'none'"))
    corrupt_series = store.series.coverage().join(faults, SERIES_KEY, "left_semi")
    rebuilt_bars = materialize(_rebuild_bars_from_feeds(feeds, corrupt_series))
    repair_results = materialize(
        find_series_faults(corrupt_series, rebuilt_bars).selectExpr(
            *SERIES_KEY, "fault = 'none' AS mended"
        )
    )
    if not repair_results.filter("mended").isEmpty():
        _rewrite_series(
            store.series, "mend", repair_results.filter("mended"), rebuilt_bars
        )
    return faults.join(repair_results, SERIES_KEY)


def compact_series(store: Store, min_live_ratio: float = 0.5) -> list[int]:
    """Compact the writes whose fraction of live rows is below ``min_live_ratio``, and return their write numbers.

    A single delisted ticker keeps an entire run's files in every later scan. After compaction, read amplification is
    at most ``1 / min_live_ratio``. A series is rewritten together with its appended tails, which can push other
    writes below the threshold; those are compacted in turn.
    """
    if not 0 < min_live_ratio <= 1:
        raise ValueError("min_share must be above 0 and at most 1.")
    series = store.series
    write_range = F.sequence("write_no", F.coalesce("last_write_no", "write_no"))
    compacted_writes = []
    while sparse_writes := _find_sparse_writes(series, min_live_ratio):
        _rewrite_series(
            series,
            "repack",
            series.coverage().filter(
                F.arrays_overlap(write_range, F.lit(sparse_writes))
            ),
            series.read(),
        )
        compacted_writes += sparse_writes
    return sorted(compacted_writes)


def _rebuild_bars_from_feeds(feeds: Feeds, coverage: DataFrame) -> DataFrame:
    """Rebuild each series' covered date range from the feeds, excluding rows added to a response after its ingest."""
    responses = coverage.filter("kind = 'ticker'").selectExpr(
        "symbol AS ticker", "fetch_id", "last_bar_id"
    )
    deliveries = build_ticker_filter(responses)(feeds.read("price_bars")).join(
        responses, ["ticker", "fetch_id"]
    )
    ticker_bars = replacement_series(
        deliveries.filter("bar_id <= last_bar_id"), responses, ALL_HISTORY
    )
    macro_bars = get_daily_macro(feeds.read("macro_bars"), ALL_HISTORY).withColumn(
        "kind", F.lit("macro")
    )
    extents = coverage.select(*SERIES_KEY, *SERIES_EXTENT)
    bars = ticker_bars.unionByName(macro_bars, allowMissingColumns=True).join(
        extents, SERIES_KEY
    )
    return bars.filter("bar_date BETWEEN first_date AND last_date").select(*SERIES_BAR)


def _find_sparse_writes(series: SeriesTable, min_live_ratio: float) -> list[int]:
    live_writes = (
        [write.number for write in last_commit.live]
        if (last_commit := series.last())
        else []
    )
    total_counts = (
        series.all_written()
        .filter(F.col("write_no").isin(live_writes))
        .groupBy("write_no")
        .count()
    )
    live_counts = (
        DataFrame.union(*map(series.bars, SERIES_KINDS))
        .groupBy("write_no")
        .agg(F.count("*").alias("in_use"))
    )
    sparse_writes = (
        total_counts.join(live_counts, "write_no", "left")
        .fillna(0)
        .filter(F.col("in_use") < min_live_ratio * F.col("count"))
    )
    return sparse_writes.agg(F.collect_set("write_no")).first()[0]


def _rewrite_series(
    series: SeriesTable, commit_prefix: str, selected_series: DataFrame, bars: DataFrame
) -> None:
    """Commit a single new write containing the ``bars`` of ``selected_series``, and point their coverage at it."""
    rewrite_flags = selected_series.select(*SERIES_KEY, F.lit(True).alias("moves"))
    coverage = series.coverage().join(rewrite_flags, SERIES_KEY, "left")
    bars_to_write = bars.join(rewrite_flags, SERIES_KEY, "left_semi").withColumn(
        "is_tail", F.lit(False)
    )

    def build_coverage(written_bars: DataFrame) -> DataFrame:
        new_write_no = written_bars.agg(F.max("write_no")).scalar()
        updates = zip(SERIES_WRITES, (new_write_no, new_write_no, F.col("last_date")))
        return coverage.withColumns(
            {
                column: F.when(F.col("moves"), value).otherwise(F.col(column))
                for column, value in updates
            }
        )

    series.advance(
        f"{commit_prefix}-{series.version()}",
        series.clustered(bars_to_write),
        build_coverage,
    )
