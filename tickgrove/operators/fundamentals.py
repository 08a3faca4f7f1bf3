"""Parse company fundamentals from raw JSON lookups and derive valuation ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgrove.functions.dates import utc_date
from tickgrove.operators.keyed import join_as_of, newest_rows

# Column -> (the provider's JSON key, the default that replaces a missing or zero value).
FUNDAMENTALS = {
    "trailing_eps": ("trailingEps", 1.0),
    "revenue_per_share": ("revenuePerShare", 1.0),
    "revenue_growth": ("revenueGrowth", 0.0),
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_lookups(lookups: DataFrame) -> DataFrame:
    """Parse ``payload`` into the three fundamentals, with defaults applied, and a ``missing_values`` count.

    Only top-level JSON numbers are accepted, and only if the payload is exactly one valid object. Spark's parser stops
    after the first value, so the payload is wrapped in an array with a final sentinel element to detect trailing
    content. The sentinel holds the payload's own digest, which the payload can't contain.
    """
    fields = ", ".join(f"{key}: double" for key, _ in FUNDAMENTALS.values())
    digest = F.sha2("payload", 256)
    wrapped = F.concat(
        F.lit("["), "payload", F.lit(',{"endOfPayload":"'), digest, F.lit('"}]')
    )
    parsed_array = F.from_json(
        wrapped, f"array<struct<{fields}, endOfPayload: string>>", _STRICT_JSON_OPTIONS
    )
    is_valid = (F.array_size("parsed") == 2) & (
        F.get("parsed", 1)["endOfPayload"] == digest
    )
    parsed = lookups.withColumn("parsed", parsed_array).withColumn(
        "parsed", F.when(is_valid, F.get("parsed", 0))
    )
    raw_values = {
        name: F.col(f"parsed.{key}") for name, (key, _) in FUNDAMENTALS.items()
    }
    null_count = sum(value.isNull().cast("int") for value in raw_values.values())
    return fill_default_fundamentals(
        parsed.withColumns({**raw_values, "missing_values": null_count}).drop(
            "payload", "parsed"
        )
    )


def fill_default_fundamentals(df: DataFrame) -> DataFrame:
    """Replace null and zero fundamentals with their defaults. Negative values are kept."""
    return df.withColumns(
        {
            name: F.expr(f"IF({name} <> 0, {name}, {default}D)")
            for name, (_, default) in FUNDAMENTALS.items()
        }
    )


def get_latest_fundamentals(lookups: DataFrame) -> DataFrame:
    """Return the latest lookup per ticker, even if it failed. Payloads are parsed before the shuffle."""
    return newest_rows(
        parse_lookups(lookups.select("ticker", "info_id", "payload")),
        ["ticker"],
        "info_id",
    )


def join_fundamentals(bars: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Add ``pe_ratio``, ``ps_ratio`` and ``revenue_growth``, using each ticker's single row for all of its dates."""
    joined = bars.join(fundamentals.select("ticker", *FUNDAMENTALS), "ticker", "left")
    return fill_default_fundamentals(joined).withColumns(_valuation_ratios())


def compute_point_in_time_valuation(bars: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compute valuation ratios as of each bar's date, alongside those based on the ticker's latest lookup."""
    dated_lookups = lookups.select(
        "ticker", utc_date("fetched_at").alias("bar_date"), "info_id", "payload"
    )
    daily = newest_rows(
        parse_lookups(dated_lookups).drop("missing_values"),
        ["ticker", "bar_date"],
        "info_id",
    )
    window = Window.partitionBy("ticker")
    latest_values = {
        f"{name}_today": F.max_by(name, "info_id").over(window)
        for name in ("trailing_eps", "revenue_per_share")
    }
    closes = bars.select("ticker", "bar_date", "close_price")
    joined = join_as_of(
        closes, daily.withColumns(latest_values), "ticker", "bar_date", "info_id"
    )
    return joined.withColumns(
        {**_valuation_ratios(), **_valuation_ratios("_today")}
    ).select(
        "ticker",
        "bar_date",
        "info_id",
        "pe_ratio",
        "ps_ratio",
        "revenue_growth",
        "pe_ratio_today",
        "ps_ratio_today",
    )


def _valuation_ratios(suffix: str = "") -> dict[str, Column]:
    return {
        f"pe_ratio{suffix}": F.try_divide("close_price", f"trailing_eps{suffix}"),
        f"ps_ratio{suffix}": F.try_divide("close_price", f"revenue_per_share{suffix}"),
    }
