"""Data quality checks on the raw price feed, upstream of the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickgrove.functions.accuracy import classify_revision
from tickgrove.operators.bars import normalize_deliveries
from tickgrove.operators.keyed import newest_rows, with_trailing_window_columns
from tickgrove.operators.macro import INDEX
from tickgrove.schemas import BAR_VALUES, PRICES

# Report column -> SQL predicate matching the bars that fail the check.
BAR_CHECKS = {
    "incomplete": " OR ".join(f"{name} IS NULL" for name in BAR_VALUES),
    "not_positive": f"least({', '.join(PRICES)}) <= 0",
    "inconsistent": "greatest(open_price, low_price, close_price) > high_price"
    " OR least(open_price, close_price) < low_price",
    "zero_volume": "volume = 0",
    "weekend": "weekday(bar_date) >= 5",
}

# Width of the bar_id range within which a single task sorts the deliveries for a ticker and day.
DELIVERIES_PER_BLOCK = 250_000

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8 percent.
_SKETCH_BITS = 14


def summarize_bar_quality(deliveries: DataFrame) -> DataFrame:
    """Count duplicate rows, superseded rows and the bars that fail each check, per ticker."""
    normalized = normalize_deliveries(
        deliveries.select("ticker", "bar_ts", "bar_id", *BAR_VALUES)
    )
    deduped = newest_rows(
        normalized, ["ticker", "bar_date", "bar_id"], "bar_id", raw_rows=F.count("*")
    )
    bars = newest_rows(
        deduped,
        ["ticker", "bar_date"],
        "bar_id",
        raw_rows=F.sum("raw_rows"),
        versions=F.count("*"),
    )
    return bars.groupBy("ticker").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.expr("sum(raw_rows - versions) AS copies"),
        F.expr("sum(versions - 1) AS superseded"),
        F.count("*").alias("bar_count"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in BAR_CHECKS.items()
        ),
    )


def find_missing_sessions(
    deliveries: DataFrame, macro_deliveries: DataFrame
) -> DataFrame:
    """Find ranges of consecutive index trading days that are missing between each ticker's first and last bar.

    The trading calendar and each ticker's date array hold at most one entry per calendar day.
    """
    index_rows = macro_deliveries.filter(F.col("symbol") == INDEX).select(
        "symbol", "bar_ts"
    )
    index_days = normalize_deliveries(index_rows).distinct()
    session_no = F.row_number().over(Window.partitionBy("symbol").orderBy("bar_date"))
    sessions = index_days.select("bar_date", session_no.alias("session_no"))
    missing_dates = (
        normalize_deliveries(deliveries.select("ticker", "bar_ts"))
        .distinct()
        .groupBy("ticker")
        .agg(F.collect_list("bar_date").alias("days"))
        .selectExpr(
            "ticker",
            "explode(array_except(sequence(array_min(days), array_max(days)), days)) AS bar_date",
        )
    )
    # Gaps and islands: the session number minus the row number is constant across consecutive missing sessions.
    gap_id = F.col("session_no") - F.row_number().over(
        Window.partitionBy("ticker").orderBy("bar_date")
    )
    return (
        missing_dates.join(F.broadcast(sessions), "bar_date")
        .withColumn("stretch", gap_id)
        .groupBy("ticker", "stretch")
        .agg(
            F.min("bar_date").alias("first_missing"),
            F.max("bar_date").alias("last_missing"),
            F.count("*").alias("sessions"),
        )
        .drop("stretch")
    )


def find_close_revisions(deliveries: DataFrame) -> DataFrame:
    """Find deliveries whose close differs from the previous delivery for the same ticker and day.

    No deduplication is needed first: a duplicate sorts next to its original and has the same close.
    """
    keys = ["ticker", "bar_date"]
    closes = normalize_deliveries(
        deliveries.select(
            "ticker", "bar_ts", "bar_id", F.col("close_price").alias("new_close")
        )
    )

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_bar_id": F.lag("bar_id").over(window),
            "old_close": F.lag("new_close").over(window),
        }

    old_close = F.col("old_close")
    new_close = F.col("new_close")
    return (
        with_trailing_window_columns(
            closes,
            keys,
            ["bar_id"],
            1,
            lag_columns,
            F.expr(f"bar_id div {DELIVERIES_PER_BLOCK}"),
        )
        .filter(F.isnotnull("previous_bar_id") & ~old_close.eqNullSafe(new_close))
        .select("bar_id", *keys, "previous_bar_id", old_close, new_close)
        .withColumns(
            {
                "kind": classify_revision(old_close, new_close),
                "close_ratio": F.try_divide(new_close, old_close),
            }
        )
    )


def summarize_feed_coverage(deliveries: DataFrame) -> DataFrame:
    """Compute row counts and approximate distinct tickers and ticker-days per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall estimates.
    """
    monthly = (
        normalize_deliveries(deliveries.select("ticker", "bar_ts"))
        .groupBy(F.trunc("bar_date", "month").alias("month"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_agg(F.xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
            F.hll_sketch_agg(F.xxhash64("ticker", "bar_date"), _SKETCH_BITS).alias(
                "ticker_days"
            ),
        )
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    estimates = [
        _estimate_distinct_count(F.hll_union_agg(name)).alias(name)
        for name in ("tickers", "ticker_days")
    ]
    per_period = monthly.withColumn("period", F.explode(periods)).groupBy("period")
    return per_period.agg(F.sum("raw_rows").alias("raw_rows"), *estimates)


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, because an unmerged sketch's estimate depends on row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
