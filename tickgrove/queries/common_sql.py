"""Shared fragments for the DuckDB SQL equivalents of the queries.

These favour readability over performance and share only the list of feature names with the Spark implementation.
"""

from tickgrove.schemas import FEATURES

FEATURE_COLUMNS = ", ".join(FEATURES)
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
TODAY = "DATE '2025-07-18'"
MONTH_AGO = "DATE '2025-06-18'"
LAST_TWO_YEARS_FILTER = f"bar_date > DATE '2023-07-18' AND bar_date <= {TODAY}"
LAST_FIVE_YEARS_FILTER = f"bar_date > DATE '2020-07-18' AND bar_date <= {TODAY}"
BAR_DATE = "CAST(make_timestamp(epoch_us(bar_ts)) AS DATE)"
BAR_COLUMNS = "open_price, high_price, low_price, close_price, volume"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def next_weekday(date_expr: str) -> str:
    return f"({date_expr} + CASE isodow({date_expr}) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END)"


def fifth_weekday(date_expr: str) -> str:
    return f"({date_expr} + CASE isodow({date_expr}) WHEN 6 THEN 6 WHEN 7 THEN 5 ELSE 7 END)"


def wins(actual_col: str = "actual_price") -> str:
    predicted_sign, actual_sign = (
        f"coalesce(sign({p} - current_price), 0)"
        for p in ("predicted_price", actual_col)
    )
    return f"CAST({predicted_sign} = {actual_sign} AS INT)"


def unpivot_features(features_sql: str, sql_type: str = "FLOAT") -> str:
    names = ", ".join(f"'{name}'" for name in FEATURES)
    values = ", ".join(
        f"CAST(CAST({name} AS {sql_type}) AS DOUBLE)" for name in FEATURES
    )
    return f"SELECT *, unnest([{names}]) AS feature, unnest([{values}]) AS x FROM ({features_sql})"


def _nan_to_null(*columns: str) -> str:
    """Build a select list that replaces NaN with NULL in the given columns.

    Values are compared as text because DuckDB folds ``isnan`` to false based on Parquet statistics, which exclude NaN.
    """
    return ", ".join(
        f"CASE WHEN {name}::VARCHAR NOT LIKE '%nan' THEN {name} END AS {name}"
        for name in columns
    )


DELIVERIES = f"""
SELECT bar_id, fetch_id, ticker, {BAR_DATE} AS bar_date,
       {_nan_to_null("open_price", "high_price", "low_price", "close_price")}, volume,
       {_nan_to_null("dividends", "stock_splits", "capital_gains")}
FROM price_bars"""


def bars(condition: str = "true", series: str = "ticker") -> str:
    return f"""
    SELECT * FROM ({DELIVERIES}) WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY {series}, bar_date ORDER BY bar_id DESC) = 1"""


def macro(condition: str = "true") -> str:
    return f"""
    SELECT * FROM (SELECT bar_id, symbol, {BAR_DATE} AS bar_date, {_nan_to_null("close_price")} FROM macro_bars)
    WHERE symbol IN ('SP500', 'VIX') AND {condition}
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY bar_id DESC) = 1"""


WATCHLIST_ENTRIES = f"""
SELECT list_id, CAST(row_number() OVER (PARTITION BY list_id ORDER BY place) AS INT) AS entry_no, ticker
FROM (SELECT list_id, place, {strip_whitespace("entry")} AS ticker
      FROM (SELECT list_id, unnest(parts) AS entry, generate_subscripts(parts, 1) AS place
            FROM (SELECT list_id, string_split(coalesce(ticker_spec, 'AAPL'), ',') AS parts FROM watchlists)))
WHERE ticker <> ''"""

LISTED_TICKERS = f"SELECT DISTINCT ticker FROM ({WATCHLIST_ENTRIES})"

ERROR_METRICS = f"""
abs(actual_price - predicted_price) AS mae_usd,
100 * abs(actual_price - predicted_price) / nullif(actual_price, 0) AS mae_pct,
{wins()} AS direction_correct"""

SCORED_LEDGER = f"SELECT *, {ERROR_METRICS} FROM audit_ledger"

SCORECARD_AGGREGATES = "count(*) AS audited, avg(mae_pct) AS mean_mae_pct, 100 * avg(direction_correct) AS win_rate"


def split_csv_lines(table: str) -> str:
    """Build SQL that returns ``line_no`` and the field list ``f`` for each line of a table holding one CSV file."""
    return rf"""
    SELECT row_number() OVER (ORDER BY line_id) AS line_no,
           string_split(regexp_replace(line, '^\x{{feff}}|\r$', '', 'g'), ',') AS f
    FROM {table}"""


def parse_date(expr: str) -> str:
    is_iso = rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d')"
    return f"CASE WHEN {is_iso} AND {expr} > '0001' THEN try_cast({expr} AS DATE) END"


def parse_number(expr: str) -> str:
    is_decimal = rf"regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"
