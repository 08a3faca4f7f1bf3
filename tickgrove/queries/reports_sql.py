"""DuckDB reference SQL for the report queries."""

from tickgrove.queries.audit_sql import IN_LOOKBACK, build_evaluations_sql
from tickgrove.queries.common_sql import WATCHLIST_ENTRIES, strip_whitespace
from tickgrove.queries.scoring_sql import HOLDOUT_ERROR, INFER_FROM_STORED_MODELS

FORECAST_DIGEST = f"""
WITH parts AS (
    SELECT ticker, answer.current_price, unnest([1, 2, 3]) AS part, unnest(['current', '1d', '5d']) AS kind,
           unnest([answer.current_price, pred_1d, pred_5d]) AS price, unnest([NULL, trend_1d, trend_5d]) AS trend,
           unnest([NULL, target_date_1d, target_date_5d]) AS due, unnest([NULL, mae_1d_pct, mae_5d_pct]) AS mae_pct
    FROM ({INFER_FROM_STORED_MODELS}) answer LEFT JOIN ({HOLDOUT_ERROR}) USING (ticker) WHERE status = 'ok')
SELECT list_id, row_number() OVER (PARTITION BY list_id ORDER BY entry_no, part) AS line_no, ticker, kind, price, trend,
       ['Понеділок', 'Вівторок', 'Середа', 'Четвер', 'П''ятниця'][isodow(due)]
           || strftime(due, ' (%d.%m)') AS day_label,
       mae_pct, current_price * mae_pct / 100 AS mae_usd,
       CASE WHEN kind = 'current' THEN printf('%s current $%.2f', ticker, price)
            ELSE concat(printf('  %s %s %s: $%.2f', day_label, kind, trend, price),
                        printf(' | MAE %.2f%% ($%.2f)', mae_pct, mae_usd)) END AS line
FROM ({WATCHLIST_ENTRIES}) JOIN parts USING (ticker)"""

AUDIT_DIGEST = f"""
WITH tonight AS (SELECT * FROM ({build_evaluations_sql()}) WHERE {IN_LOOKBACK}),
parts AS (
    SELECT 'total' AS kind, count(*) AS audited FROM tonight HAVING count(*) > 0
    UNION ALL BY NAME
    SELECT 'scorecard' AS kind, horizon, count(*) AS audited, 100 * avg(direction_correct) AS win_rate,
           avg(mae_pct) AS mae_pct
    FROM tonight GROUP BY horizon
    UNION ALL BY NAME
    SELECT ['miss', 'hit'][direction_correct + 1] AS kind, horizon, log_id, ticker, actual_price, predicted_price,
           mae_pct
    FROM tonight)
SELECT row_number() OVER (ORDER BY horizon NULLS FIRST, log_id NULLS FIRST) AS line_no,
       kind, horizon, audited, win_rate, ticker, actual_price, predicted_price, mae_pct,
       CASE kind
           WHEN 'total' THEN printf('Newly audited forecasts: %d', audited)
           WHEN 'scorecard' THEN printf('Horizon %s: %d audited | MAE %s | win rate %.1f%%',
                                        horizon, audited, shown_error, win_rate)
           ELSE printf('  %s %s %s: actual $%.2f | forecast %s | error %s', kind, ticker, horizon, actual_price,
                       coalesce(printf('$%.2f', predicted_price), 'n/a'), shown_error) END AS line
FROM (SELECT *, coalesce(printf('%.2f%%', mae_pct), 'n/a') AS shown_error FROM parts)"""


def _chunk_reports_sql(reports_sql: str, key: str) -> str:
    return f"""
    WITH RECURSIVE lines AS MATERIALIZED (
        SELECT *, sum(length(line) + 1) OVER (PARTITION BY {key} ORDER BY line_no) AS line_end
        FROM (SELECT {key}, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
              FROM (SELECT {key}, string_split(body, chr(10)) AS parts FROM ({reports_sql})))),
    chunks AS (
        SELECT DISTINCT {key}, CAST(0 AS HUGEINT) AS chunk_start, CAST(0 AS HUGEINT) AS chunk_end FROM lines
        UNION ALL
        SELECT {key}, chunk_end, coalesce(max(line_end) FILTER (line_end <= chunk_end + 4000), min(line_end))
        FROM chunks JOIN lines USING ({key}) WHERE line_end > chunk_end GROUP BY {key}, chunk_end)
    SELECT {key}, CAST(row_number() OVER (PARTITION BY {key} ORDER BY chunk_start) AS INT) AS chunk_no, chunk_text,
           CAST(length(chunk_text) AS INT) AS chars
    FROM (SELECT {key}, chunk_start, {strip_whitespace("string_agg(line, chr(10) ORDER BY line_no)")} AS chunk_text
          FROM chunks JOIN lines USING ({key}) WHERE line_end > chunk_start AND line_end <= chunk_end
          GROUP BY {key}, chunk_start)
    WHERE chunk_text <> ''"""


_AUDIT_REPORT = f"SELECT 1 AS report_id, string_agg(line, chr(10) ORDER BY line_no) AS body FROM ({AUDIT_DIGEST})"

AUDIT_REPORT_MESSAGES = f"SELECT * EXCLUDE (report_id) FROM ({_chunk_reports_sql(_AUDIT_REPORT, 'report_id')})"

_LIST_REPORTS = "SELECT list_id, string_agg(line, chr(10) ORDER BY line_no) AS body FROM digest GROUP BY list_id"

FORECAST_REPORT_MESSAGES = f"""
WITH digest AS MATERIALIZED ({FORECAST_DIGEST})
SELECT * FROM (SELECT list_id, count(*) AS line_count,
                      list(ticker ORDER BY line_no) FILTER (kind = 'current') AS tickers
               FROM digest GROUP BY list_id)
JOIN (SELECT list_id, list(chunk_text ORDER BY chunk_no) AS messages
      FROM ({_chunk_reports_sql(_LIST_REPORTS, "list_id")}) GROUP BY list_id) USING (list_id)"""

REPORT_CHUNKS = _chunk_reports_sql("SELECT * FROM report_texts", "report_id")
