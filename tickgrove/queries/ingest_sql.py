"""DuckDB reference SQL for the ingest queries."""

from tickgrove.queries.common_sql import (
    BAR_COLUMNS,
    DELIVERIES,
    WATCHLIST_ENTRIES,
    LAST_FIVE_YEARS_FILTER,
    LISTED_TICKERS,
    bars,
    macro,
)

WATCHLIST_TICKERS = f"SELECT *, count(DISTINCT list_id) OVER (PARTITION BY ticker) AS list_count FROM ({WATCHLIST_ENTRIES})"

INGESTED_BARS = f"""
SELECT * FROM (SELECT * FROM ({DELIVERIES})
               WHERE ticker IN ({LISTED_TICKERS}) AND fetch_id IN (SELECT fetch_id FROM fetch_log WHERE span = '5y')
               QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY ticker))
WHERE {LAST_FIVE_YEARS_FILTER} QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY bar_id DESC) = 1"""

INGEST_PRICE_HISTORY = f"""
SELECT 'ticker' AS kind, ticker AS symbol, bar_date, {BAR_COLUMNS} FROM ({INGESTED_BARS})
UNION ALL
SELECT 'macro', symbol, bar_date, NULL, NULL, NULL, close_price, NULL FROM ({macro(LAST_FIVE_YEARS_FILTER)})"""

_VERSIONED_BARS = f"""
delivered AS (
    SELECT d.*, run_seq AS source_run_seq FROM ({DELIVERIES}) d JOIN fetch_log USING (fetch_id)
    WHERE span = '5y' AND d.ticker IN ({LISTED_TICKERS})),
versions AS (
    SELECT run_seq, run_date, row_number() OVER (ORDER BY run_seq) AS version_no FROM nightly_runs
    WHERE run_seq IN (SELECT source_run_seq FROM delivered)),
responses AS (
    SELECT versions.*, 'ticker' AS kind, ticker AS symbol, delivered.*
    FROM versions JOIN delivered ON source_run_seq <= run_seq
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY version_no, ticker)
    UNION ALL BY NAME
    SELECT *, 'macro' AS kind FROM versions JOIN ({macro()}) ON bar_date <= run_date),
held AS (
    SELECT *, struct_pack({BAR_COLUMNS}) AS bar FROM responses
    WHERE bar_date > run_date - INTERVAL 5 YEAR AND bar_date <= run_date
    QUALIFY row_number() OVER (PARTITION BY version_no, kind, symbol, bar_date ORDER BY bar_id DESC) = 1)"""

INGEST_SUCCESSIVE_NIGHTS = f"""
WITH {_VERSIONED_BARS},
earlier AS (SELECT version_no + 1 AS version_no, kind, symbol, bar_date, bar AS old_bar, true AS had_date FROM held)
SELECT run_seq, version_no, kind, symbol, source_run_seq, fetch_id, count(*) AS bar_count,
       min(bar_date) AS first_date, max(bar_date) AS last_date, last(close_price ORDER BY bar_date) AS last_close,
       count(*) - count(had_date) AS added, coalesce(max(old_count), 0) - count(had_date) AS removed,
       count(had_date) FILTER (bar IS DISTINCT FROM old_bar) AS restated
FROM held LEFT JOIN earlier USING (version_no, kind, symbol, bar_date)
LEFT JOIN (SELECT version_no, kind, symbol, count(*) AS old_count FROM earlier GROUP BY ALL)
    USING (version_no, kind, symbol)
GROUP BY run_seq, version_no, kind, symbol, source_run_seq, fetch_id"""

# Assumes run dates never decrease and there are too few versions for a series to reach its tail segment limit.
INGEST_WRITE_COSTS = f"""
WITH {_VERSIONED_BARS},
series AS (
    SELECT run_seq, version_no, kind, symbol, run_date - INTERVAL 5 YEAR AS expired,
           list(struct_pack(bar_date, bar, dividends, stock_splits, capital_gains) ORDER BY bar_date) AS bars
    FROM held GROUP BY ALL),
remaining AS (
    SELECT now.*, list_filter(earlier.bars, lambda old: old.bar_date > now.expired) AS kept
    FROM series now LEFT JOIN series earlier
        ON (earlier.version_no + 1, earlier.kind, earlier.symbol) = (now.version_no, now.kind, now.symbol)),
sized AS (
    SELECT *, len(bars) AS size, coalesce(IF(bars[:len(kept)] IS NOT DISTINCT FROM kept, len(kept), 0), 0) AS reused
    FROM remaining)
SELECT version_no, run_seq, count(*) FILTER (reused = size) AS shared,
       count(*) FILTER (reused BETWEEN 1 AND size - 1) AS extended, count(*) FILTER (reused = 0) AS written_whole,
       CAST(sum(size) AS BIGINT) AS bars_held, CAST(sum(size - reused) AS BIGINT) AS bars_written
FROM sized GROUP BY version_no, run_seq"""

NEWEST_VERSION_CHANGES = f"""
WITH {_VERSIONED_BARS},
aged AS (
    SELECT kind, symbol, bar_date, (SELECT max(version_no) FROM versions) - version_no AS age,
           struct_pack({BAR_COLUMNS}, dividends, stock_splits, capital_gains) AS content
    FROM held)
SELECT kind, symbol, bar_date,
       CASE WHEN earlier.age IS NULL THEN 'added' WHEN newest.age IS NULL THEN 'removed' ELSE 'restated' END AS change,
       earlier.content.close_price AS old_close, unnest(newest.content)
FROM (SELECT * FROM aged WHERE age = 0) newest
FULL JOIN (SELECT * FROM aged WHERE age = 1) earlier USING (kind, symbol, bar_date)
WHERE newest.content IS DISTINCT FROM earlier.content"""

VERIFY_SERIES_STORE = f"""
WITH {_VERSIONED_BARS}
SELECT kind, symbol, count(*) AS bar_count, min(bar_date) AS first_date, max(bar_date) AS last_date,
       count(*) AS bars_found, 'none' AS fault
FROM held WHERE version_no = (SELECT max(version_no) FROM versions) GROUP BY kind, symbol"""

INGEST_SUMMARY = f"""
WITH requests AS (SELECT ticker, max(fetch_id) AS fetch_id FROM fetch_log WHERE span = '5y' GROUP BY ticker),
sizes AS (SELECT fetch_id, count(DISTINCT bar_id) AS delivered FROM price_bars GROUP BY fetch_id)
SELECT list_id, count(entry_no) AS requested, count(delivered) AS succeeded,
       CAST(coalesce(sum(delivered), 0) AS BIGINT) AS rows_fetched,
       coalesce(string_agg(ticker, ',' ORDER BY entry_no) FILTER (delivered IS NULL), '') AS failed_tickers,
       count(delivered) > 0 AS publish
FROM watchlists LEFT JOIN ({WATCHLIST_ENTRIES}) USING (list_id) LEFT JOIN requests USING (ticker) LEFT JOIN sizes USING (fetch_id)
GROUP BY list_id"""

MERGE_DAILY_BARS = f"""
SELECT ticker, bar_date, {BAR_COLUMNS}, dividends, stock_splits, capital_gains, bar_id, fetch_id FROM ({bars()})"""

PUBLISH_SNAPSHOT_VERSIONS = f"""
WITH responses AS (
    SELECT f.run_seq, f.ticker, fetch_id, count(DISTINCT bar_date) AS bar_count,
           min(bar_date) AS first_date, max(bar_date) AS last_date
    FROM fetch_log f JOIN ({DELIVERIES}) USING (fetch_id) WHERE span = '5y' AND run_seq IS NOT NULL GROUP BY ALL)
SELECT v.run_seq, ticker, fetch_id, r.run_seq = v.run_seq AS refreshed, bar_count, first_date, last_date
FROM (SELECT DISTINCT run_seq FROM responses) v JOIN responses r ON r.run_seq <= v.run_seq
QUALIFY row_number() OVER (PARTITION BY v.run_seq, ticker ORDER BY fetch_id DESC) = 1"""

READ_SNAPSHOT_VERSION = f"""
SELECT newest.ticker, bar_date, {BAR_COLUMNS}, fetch_id
FROM (SELECT * FROM ({PUBLISH_SNAPSHOT_VERSIONS}) QUALIFY run_seq = max(run_seq) OVER ()) newest
JOIN ({bars(series="fetch_id")}) USING (fetch_id)"""

_FILES = """
SELECT *, CASE WHEN ends_with(file_name, '_history.csv') THEN left(file_name, length(file_name) - 12) END AS symbol
FROM history_files"""

_PARSED_LINES = rf"""
WITH split AS (
    SELECT file_id, symbol, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS parts FROM ({_FILES}))
    WHERE symbol IS NOT NULL),
fields AS (SELECT *, string_split(line, ',') AS f FROM split WHERE line_no > 1 AND line <> '')
SELECT file_id, symbol, line_no, line,
       CASE WHEN len(f) >= 6
             AND regexp_full_match(f[1], '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-](0\d|1[0-7]):[0-5]\d')
             AND regexp_full_match(array_to_string(f[2:6], ',') || ',', '(([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?,)*')
            THEN CAST(try_cast(f[1][:19] AS TIMESTAMP) - to_minutes(
                      60 * try_cast(f[1][20:22] AS INT) + try_cast(f[1][20] || f[1][24:25] AS INT)) AS DATE)
       END AS bar_date,
       try_cast(f[2] AS DOUBLE) AS open_price, try_cast(f[3] AS DOUBLE) AS high_price,
       try_cast(f[4] AS DOUBLE) AS low_price, try_cast(f[5] AS DOUBLE) AS close_price,
       try_cast(trunc(try_cast(f[6] AS DOUBLE)) AS BIGINT) AS volume
FROM fields"""

FILE_SERIES = f"""
SELECT * FROM ({_PARSED_LINES}) WHERE bar_date IS NOT NULL
QUALIFY file_id = max(file_id) OVER (PARTITION BY symbol)
    AND line_no = max(line_no) OVER (PARTITION BY file_id, bar_date)"""

HISTORY_FILE_CHECK = f"""
WITH counted AS (
    SELECT file_id, files.symbol, count(bar_date) AS good, count(line_no) - count(bar_date) AS bad,
           min(line_no) FILTER (bar_date IS NULL) AS first_bad_line, count(DISTINCT bar_date) AS dates
    FROM ({_FILES}) files LEFT JOIN ({_PARSED_LINES}) USING (file_id) GROUP BY ALL)
SELECT file_id, symbol,
       CASE WHEN symbol IS NULL THEN 'ignored' WHEN good = 0 THEN 'empty'
            WHEN file_id = max(file_id) FILTER (good > 0) OVER (PARTITION BY symbol) THEN 'current'
            ELSE 'superseded' END AS status,
       CASE WHEN symbol IS NOT NULL THEN good END AS good_lines,
       CASE WHEN symbol IS NOT NULL THEN bad END AS bad_lines,
       first_bad_line,
       CASE WHEN symbol IS NOT NULL THEN good - dates END AS repeated_dates
FROM counted"""

IMPORT_HISTORY_FILES = f"""
SELECT symbol AS ticker, bar_date, {BAR_COLUMNS}, file_id FROM ({FILE_SERIES}) WHERE symbol NOT IN ('SP500', 'VIX')"""

QUARANTINED_LINES = f"""
SELECT file_id, symbol || '_history.csv' AS file_name, line_no, line AS bad_line
FROM ({_PARSED_LINES}) WHERE bar_date IS NULL"""

IMPORT_MACRO_FILES = f"""
WITH series AS ({FILE_SERIES})
SELECT bar_date, sp500_close, sp500_return, vix_close
FROM (SELECT bar_date, close_price AS sp500_close,
             close_price / nullif(lag(close_price) OVER (ORDER BY bar_date), 0) - 1 AS sp500_return
      FROM series WHERE symbol = 'SP500')
FULL JOIN (SELECT bar_date, close_price AS vix_close FROM series WHERE symbol = 'VIX') USING (bar_date)"""

EXPORT_HISTORY_FILES = f"""
SELECT ticker || '_history.csv' AS file_name, 1 + row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS line_no,
       ticker, bar_date, {BAR_COLUMNS}
FROM ({bars()})"""
