"""DuckDB SQL equivalents of the forecast log queries."""

from tickgrove.queries.audit_sql import FORECASTS
from tickgrove.queries.common_sql import parse_date, parse_number, split_csv_lines
from tickgrove.queries.scoring_sql import INFER_FROM_STORED_MODELS

_LOG_ENTRY_COLUMNS = "prediction_date, ticker, current_price, pred_1d, pred_5d"

APPEND_FORECAST_LOG = f"""
SELECT run_seq, {_LOG_ENTRY_COLUMNS} FROM forecast_log
UNION ALL
SELECT (SELECT coalesce(max(run_seq), 0) + 1 FROM forecast_log), {_LOG_ENTRY_COLUMNS}
FROM ({INFER_FROM_STORED_MODELS}) WHERE status = 'ok'"""

EXPORT_FORECAST_LOG = f"SELECT row_number() OVER (ORDER BY log_id) AS log_position, {_LOG_ENTRY_COLUMNS} FROM forecast_log"

IMPORT_FORECAST_LOG = f"""
SELECT line_no, {_LOG_ENTRY_COLUMNS}, line_no = min(line_no) OVER (PARTITION BY ticker, prediction_date) AS is_first
FROM (SELECT *, {parse_date("f[1]")} AS prediction_date, f[2] AS ticker, {parse_number("f[3]")} AS current_price,
             {parse_number("f[4]")} AS pred_1d, {parse_number("f[5]")} AS pred_5d
      FROM ({split_csv_lines("forecast_log_lines")}))
WHERE len(f) = 5 AND prediction_date IS NOT NULL AND ticker <> '' AND current_price IS NOT NULL
  AND (pred_1d IS NOT NULL OR f[4] = '') AND (pred_5d IS NOT NULL OR f[5] = '')"""

TOP_FORECAST_MOVERS = f"""
SELECT prediction_date, horizon, trend, CAST(row_number() OVER largest AS INT) AS place, ticker, current_price,
       predicted_price, predicted_return
FROM (SELECT *, predicted_price / current_price - 1 AS predicted_return,
             CASE WHEN predicted_price > current_price THEN 'up' ELSE 'down' END AS trend
      FROM ({FORECASTS}) WHERE predicted_price IS NOT NULL AND current_price > 0)
WINDOW largest AS (PARTITION BY prediction_date, horizon, trend ORDER BY abs(predicted_return) DESC, ticker)
QUALIFY place <= 10"""

RERUN_CONFLICTS = """
SELECT ticker, prediction_date, count(*) AS log_rows, count(DISTINCT run_seq) AS runs, min(log_id) AS first_log_id,
       count(DISTINCT [current_price, pred_1d, pred_5d]) AS variants,
       max(pred_1d) - min(pred_1d) AS spread_1d, max(pred_5d) - min(pred_5d) AS spread_5d,
       count(*) FILTER (pred_1d > current_price) * count(*) FILTER (pred_1d < current_price) > 0 AS opposed_1d,
       count(*) FILTER (pred_5d > current_price) * count(*) FILTER (pred_5d < current_price) > 0 AS opposed_5d
FROM forecast_log GROUP BY ticker, prediction_date HAVING count(*) > 1"""

RUN_COUNTS = """
SELECT run_seq, run_date,
       (SELECT count(DISTINCT ticker) FROM forest_trees WHERE run_seq = night.run_seq) AS models_trained,
       (SELECT count(*) FROM forecast_log WHERE run_seq = night.run_seq) AS forecasts_logged,
       (SELECT count(*) FROM audit_ledger WHERE run_seq = night.run_seq) AS newly_audited,
       (SELECT count(*) FROM forecast_log WHERE run_seq <= night.run_seq) AS log_rows,
       (SELECT count(DISTINCT ticker) FROM forecast_log WHERE run_seq <= night.run_seq) AS logged_tickers,
       (SELECT count(DISTINCT eval_id) FROM audit_ledger WHERE run_seq <= night.run_seq) AS ledger_keys
FROM nightly_runs night"""
