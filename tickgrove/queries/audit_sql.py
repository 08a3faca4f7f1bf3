"""DuckDB SQL equivalents of the audit queries."""

from tickgrove.queries.common_sql import (
    ERROR_METRICS,
    MONTH_AGO,
    SCORED_LEDGER,
    TODAY,
    parse_date,
    parse_number,
    bars,
    fifth_weekday,
    next_weekday,
    split_csv_lines,
    wins,
)

LEDGER_COLUMNS = """eval_id, prediction_date, target_date, ticker, horizon, current_price, predicted_price,
actual_price, mae_usd, mae_pct, direction_correct"""

IN_LOOKBACK = f"target_date > {MONTH_AGO} AND target_date <= {TODAY}"

FORECASTS = f"""
SELECT *, CAST(prediction_date AS VARCHAR) || '_' || ticker || '_' || horizon AS eval_id
FROM (SELECT log_id, run_seq AS logged_run_seq, prediction_date, ticker, current_price,
             unnest(['1d', '5d']) AS horizon, unnest([pred_1d, pred_5d]) AS predicted_price,
             unnest([{next_weekday("prediction_date")}, {fifth_weekday("prediction_date")}]) AS target_date
      FROM forecast_log WHERE log_id IN (SELECT min(log_id) FROM forecast_log GROUP BY ticker, prediction_date))"""

UNAUDITED = f"SELECT * FROM ({FORECASTS}) WHERE eval_id NOT IN (SELECT eval_id FROM audit_ledger)"

_CLOSES_SQL = (
    f"SELECT ticker, bar_date AS target_date, close_price, bar_id FROM ({bars()})"
)


def build_evaluations_sql(closes_sql: str = _CLOSES_SQL) -> str:
    return f"""
    SELECT *, {ERROR_METRICS}
    FROM (SELECT *, close_price AS actual_price FROM ({UNAUDITED}) JOIN ({closes_sql}) USING (ticker, target_date))
    WHERE actual_price IS NOT NULL"""


AUDIT_FORECASTS = (
    f"SELECT {LEDGER_COLUMNS} FROM ({build_evaluations_sql()}) WHERE {IN_LOOKBACK}"
)

AUDIT_BACKFILL = f"SELECT {LEDGER_COLUMNS} FROM ({build_evaluations_sql()}) WHERE target_date <= {MONTH_AGO}"

AUDIT_CATCH_UP = f"""
SELECT {LEDGER_COLUMNS}, min(run_seq) AS run_seq
FROM ({build_evaluations_sql()})
JOIN nightly_runs ON logged_run_seq <= run_seq AND target_date > run_date - INTERVAL 1 MONTH AND target_date <= run_date
WHERE run_seq > ALL (SELECT run_seq FROM audit_ledger) GROUP BY ALL"""

UNAUDITED_FORECASTS = f"""
SELECT eval_id, log_id, ticker, horizon, prediction_date, target_date, predicted_price,
       CASE WHEN target_date > {TODAY} THEN 'pending' WHEN bar_id IS NULL THEN 'no_bar'
            WHEN close_price IS NULL THEN 'no_close' WHEN target_date <= {MONTH_AGO} THEN 'lapsed'
            ELSE 'due' END AS status
FROM ({UNAUDITED}) LEFT JOIN ({_CLOSES_SQL}) USING (ticker, target_date)"""

HORIZON_SCORECARD = f"""
SELECT horizon, count(*) AS audited, count(DISTINCT ticker) AS tickers, avg(mae_pct) AS mean_mae_pct,
       100 * avg(direction_correct) AS win_rate
FROM ({AUDIT_FORECASTS}) GROUP BY horizon"""

PUBLISH_AUDIT_LEDGER = (
    f"SELECT {LEDGER_COLUMNS} FROM ({SCORED_LEDGER}) UNION ALL {AUDIT_FORECASTS}"
)

IMPORT_AUDIT_LEDGER = f"""
SELECT * EXCLUDE (f) REPLACE (CAST(direction_correct AS INT) AS direction_correct),
       count(*) OVER (PARTITION BY eval_id) - 1 AS repeats
FROM (SELECT f, f[1] AS eval_id, {parse_date("f[2]")} AS prediction_date, {parse_date("f[3]")} AS target_date,
             f[4] AS ticker, f[5] AS horizon, {parse_number("f[6]")} AS current_price,
             {parse_number("f[7]")} AS predicted_price, {parse_number("f[8]")} AS actual_price,
             {parse_number("f[9]")} AS mae_usd, {parse_number("f[10]")} AS mae_pct,
             {parse_number("f[11]")} AS direction_correct, line_no
      FROM ({split_csv_lines("audit_ledger_lines")}))
WHERE len(f) = 11 AND eval_id = prediction_date || '_' || ticker || '_' || horizon AND target_date IS NOT NULL
  AND ticker <> '' AND horizon IN ('1d', '5d') AND current_price IS NOT NULL AND direction_correct IN (0, 1)
  AND (predicted_price IS NOT NULL OR f[7] = '') AND (actual_price IS NOT NULL OR f[8] = '')
  AND (mae_usd IS NOT NULL OR f[9] = '') AND (mae_pct IS NOT NULL OR f[10] = '')
QUALIFY line_no = min(line_no) OVER (PARTITION BY eval_id)"""

LEDGER_RECONCILIATION = f"""
SELECT eval_id, ticker, target_date, actual_price, close_price AS close_now,
       CASE WHEN actual_price IS NULL THEN 'filled' WHEN close_price IS NULL THEN 'withdrawn'
            ELSE 'restated' END AS kind,
       {wins()} <> {wins("close_price")} AS verdict_changes
FROM audit_ledger LEFT JOIN ({_CLOSES_SQL}) USING (ticker, target_date) WHERE actual_price IS DISTINCT FROM close_price"""
