"""DuckDB SQL equivalents of the feature queries."""

from tickgrove.queries.common_sql import (
    FEATURE_COLUMNS,
    IS_COMPLETE,
    LAST_FIVE_YEARS_FILTER,
    LAST_TWO_YEARS_FILTER,
    LISTED_TICKERS,
    TODAY,
    bars,
    macro,
)
from tickgrove.queries.ingest_sql import (
    FILE_SERIES,
    IMPORT_HISTORY_FILES,
    INGESTED_BARS,
)


def _json_number(key: str) -> str:
    return f"""CASE WHEN json_type(document, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN CAST(json_extract(document, '$.{key}') AS DOUBLE) END"""


def _rolling_aggregate(agg_func: str, expr: str, window_size: int) -> str:
    window = f"(series ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count({expr}) OVER {window} = {window_size} THEN {agg_func}({expr}) OVER {window} END"


FUNDAMENTALS_LOOKUPS = f"""
SELECT ticker, info_id, fetched_at,
       coalesce(nullif(eps, 0), 1) AS trailing_eps, coalesce(nullif(revenue, 0), 1) AS revenue_per_share,
       coalesce(growth, 0) AS revenue_growth, CAST(3 - list_count([eps, revenue, growth]) AS INT) AS missing_values
FROM (SELECT *, {_json_number("trailingEps")} AS eps, {_json_number("revenuePerShare")} AS revenue,
             {_json_number("revenueGrowth")} AS growth
      FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM ticker_info))"""

TICKER_FUNDAMENTALS = f"""
SELECT * EXCLUDE (fetched_at) FROM ({FUNDAMENTALS_LOOKUPS})
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY info_id DESC) = 1"""


def indicators(bars_sql: str, partition_by: str = "ticker") -> str:
    window = f"WINDOW series AS (PARTITION BY {partition_by} ORDER BY bar_date)"
    return f"""
    SELECT *, (close_price - ma_200) / nullif(ma_200, 0) AS distance_to_ma200,
           100 - 100 / (1 + avg_gain / CASE WHEN avg_loss = 0 THEN 1e-9 ELSE avg_loss END) AS rsi_14,
           (close_price - open_price) / nullif(open_price, 0) AS intraday_return,
           (high_price - low_price) / nullif(low_price, 0) AS day_range,
           (open_price - previous) / nullif(previous, 0) AS gap,
           CAST(isodow(bar_date) - 1 AS INT) AS day_of_week,
           CAST(month(bar_date) IN (1, 4, 7, 10) AS INT) AS earnings_season
    FROM (SELECT *, {_rolling_aggregate("avg", "close_price", 5)} AS ma_5, {_rolling_aggregate("avg", "close_price", 20)} AS ma_20,
                 {_rolling_aggregate("avg", "close_price", 200)} AS ma_200,
                 {_rolling_aggregate("stddev_samp", "daily_return", 5)} AS volatility_5,
                 volume / nullif({_rolling_aggregate("avg", "CAST(volume AS DOUBLE)", 15)}, 0) AS volume_ratio,
                 {_rolling_aggregate("avg", "greatest(coalesce(close_price - previous, 0), 0)", 14)} AS avg_gain,
                 {_rolling_aggregate("avg", "greatest(coalesce(previous - close_price, 0), 0)", 14)} AS avg_loss
          FROM (SELECT *, lag(close_price) OVER series AS previous,
                       close_price / nullif(lag(close_price) OVER series, 0) - 1 AS daily_return
                FROM ({bars_sql}) {window})
          {window})"""


def _with_macro(bars_sql: str, macro_sql: str, defaults: bool = True) -> str:
    def with_default(column: str, symbol: str, default: int) -> str:
        use_default = (
            f"{defaults} AND NOT EXISTS (FROM closes WHERE symbol = '{symbol}')"
        )
        return f"CASE WHEN {use_default} THEN {default} ELSE {column} END AS {column}"

    return f"""
    WITH closes AS ({macro_sql})
    SELECT b.*, {with_default("sp500_return", "SP500", 0)}, {with_default("vix_close", "VIX", 15)}
    FROM ({bars_sql}) b
    LEFT JOIN (SELECT bar_date, close_price / nullif(lag(close_price) OVER (ORDER BY bar_date), 0) - 1 AS sp500_return
               FROM closes WHERE symbol = 'SP500') USING (bar_date)
    LEFT JOIN (SELECT bar_date, close_price AS vix_close FROM closes WHERE symbol = 'VIX') USING (bar_date)"""


def _with_valuation(bars_sql: str) -> str:
    return f"""
    SELECT b.*, close_price / coalesce(trailing_eps, 1) AS pe_ratio,
           close_price / coalesce(revenue_per_share, 1) AS ps_ratio, coalesce(revenue_growth, 0) AS revenue_growth
    FROM ({bars_sql}) b LEFT JOIN ({TICKER_FUNDAMENTALS}) USING (ticker)"""


def build_features_sql(bars_sql: str, macro_sql: str) -> str:
    features_sql = _with_valuation(_with_macro(indicators(bars_sql), macro_sql))
    return f"SELECT ticker, bar_date, {FEATURE_COLUMNS} FROM ({features_sql})"


def latest_valid_features_sql(
    bars_sql: str, macro_condition: str, partition_by: str = "ticker"
) -> str:
    features_sql = _with_valuation(
        _with_macro(
            indicators(bars_sql, partition_by), macro(macro_condition), defaults=False
        )
    )
    return f"""
    SELECT {partition_by}, bar_date, {FEATURE_COLUMNS}
    FROM (SELECT *, count(capital_gains) OVER (PARTITION BY {partition_by}) AS reported_gains FROM ({features_sql}))
    WHERE {IS_COMPLETE} AND dividends IS NOT NULL AND stock_splits IS NOT NULL
      AND (capital_gains IS NOT NULL OR reported_gains = 0)
    QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY bar_date DESC) = 1"""


MOVING_AVERAGES = f"SELECT ticker, bar_date, ma_5, ma_20, ma_200, distance_to_ma200 FROM ({indicators(bars())})"

RETURN_VOLATILITY = (
    f"SELECT ticker, bar_date, daily_return, volatility_5 FROM ({indicators(bars())})"
)

SESSION_FEATURES = f"""
SELECT ticker, bar_date, intraday_return, day_range, gap, volume_ratio, day_of_week, earnings_season
FROM ({indicators(bars())})"""

RELATIVE_STRENGTH = (
    f"SELECT ticker, bar_date, avg_gain, avg_loss, rsi_14 FROM ({indicators(bars())})"
)

MACRO_CONTEXT = f"SELECT ticker, bar_date, sp500_return, vix_close FROM ({_with_macro(bars(), macro())})"

VALUATION_RATIOS = f"SELECT ticker, bar_date, pe_ratio, ps_ratio, revenue_growth FROM ({_with_valuation(bars())})"

FEATURE_MATRIX = build_features_sql(
    bars(LAST_FIVE_YEARS_FILTER), macro(LAST_FIVE_YEARS_FILTER)
)

FEATURES_FROM_INGESTED_STORE = build_features_sql(
    INGESTED_BARS, macro(LAST_FIVE_YEARS_FILTER)
)

_RECENT_FILE_SERIES = f"SELECT * FROM ({FILE_SERIES}) WHERE {LAST_FIVE_YEARS_FILTER}"
_RECENT_FILE_BARS = (
    f"SELECT * FROM ({IMPORT_HISTORY_FILES}) WHERE {LAST_FIVE_YEARS_FILTER}"
)

FEATURES_FROM_HISTORY_FILES = build_features_sql(_RECENT_FILE_BARS, _RECENT_FILE_SERIES)

LATEST_FEATURES = f"""
SELECT * FROM (SELECT *, CAST(max(bar_date) OVER (PARTITION BY ticker) - bar_date AS INT) AS days_behind
               FROM ({FEATURE_MATRIX}))
WHERE {IS_COMPLETE} QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) = 1"""

INFERENCE_FEATURES = latest_valid_features_sql(
    bars(LAST_TWO_YEARS_FILTER), LAST_TWO_YEARS_FILTER
)

_FETCHED_BEFORE_TODAY = f"fetch_id IN (SELECT fetch_id FROM fetch_log WHERE make_timestamp(epoch_us(fetched_at)) < {TODAY})"

REFRESH_FEATURE_TABLE = f"""
WITH compared AS (
    SELECT ticker, bar_date, CASE WHEN o.bar_id IS NULL THEN 'insert' ELSE 'update' END AS action,
           o.bar_id IS NULL OR [o.open_price, o.high_price, o.low_price, o.close_price, o.volume]
               IS DISTINCT FROM [n.open_price, n.high_price, n.low_price, n.close_price, n.volume] AS touched
    FROM ({bars(LAST_FIVE_YEARS_FILTER)}) n
    LEFT JOIN ({bars(f"{LAST_FIVE_YEARS_FILTER} AND {_FETCHED_BEFORE_TODAY}")}) o USING (ticker, bar_date))
SELECT ticker, bar_date, action, {FEATURE_COLUMNS} FROM compared JOIN ({FEATURE_MATRIX}) USING (ticker, bar_date)
QUALIFY bool_or(touched) OVER (PARTITION BY ticker ORDER BY bar_date ROWS 199 PRECEDING)"""

_LABELLED_FEATURES = f"""
SELECT *, lead(close_price, 1) OVER series / nullif(close_price, 0) - 1 AS target_1d,
       lead(close_price, 5) OVER series / nullif(close_price, 0) - 1 AS target_5d
FROM ({FEATURE_MATRIX}) WHERE {IS_COMPLETE}
WINDOW series AS (PARTITION BY ticker ORDER BY bar_date)
QUALIFY target_1d IS NOT NULL AND target_5d IS NOT NULL"""

TRAINING_SET = f"""
SELECT *, CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) <= 20 THEN 'test' ELSE 'train'
          END AS split
FROM ({_LABELLED_FEATURES}) QUALIFY count(*) OVER (PARTITION BY ticker) > 20"""

SERIES_STATUS = f"""
WITH delivered AS (
    SELECT ticker, count(*) AS bars, count(*) FILTER ({IS_COMPLETE}) AS complete, max(bar_date) AS last_bar_date
    FROM ({FEATURE_MATRIX}) GROUP BY ticker)
SELECT ticker, ticker IN ({LISTED_TICKERS}) AS listed, coalesce(bars, 0) AS bar_count,
       coalesce(complete, 0) AS complete_rows, coalesce(labelled, 0) AS labelled_rows,
       CASE WHEN bar_count = 0 THEN 'no_data' WHEN complete_rows = 0 THEN 'no_complete_rows'
            WHEN labelled_rows <= 20 THEN 'too_short' ELSE 'ok' END AS status,
       last_bar_date
FROM delivered FULL JOIN ({LISTED_TICKERS}) USING (ticker)
LEFT JOIN (SELECT ticker, count(*) AS labelled FROM ({_LABELLED_FEATURES}) GROUP BY ticker) USING (ticker)"""
