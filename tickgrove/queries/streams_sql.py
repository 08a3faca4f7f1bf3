"""DuckDB reference SQL for the final results of the streaming queries."""

from tickgrove.queries.audit_sql import (
    IN_LOOKBACK,
    LEDGER_COLUMNS,
    UNAUDITED,
    build_evaluations_sql,
)
from tickgrove.queries.common_sql import (
    BAR_COLUMNS,
    DELIVERIES,
    ERROR_METRICS,
    MONTH_AGO,
    SCORECARD_AGGREGATES,
    SCORED_LEDGER,
    TODAY,
    bars,
)
from tickgrove.queries.features_sql import indicators
from tickgrove.queries.ingest_sql import FILE_SERIES
from tickgrove.queries.scoring_sql import ON_DEMAND_ANSWERS

STREAM_DAILY_BARS = f"""
SELECT ticker, bar_date, {BAR_COLUMNS}, bar_id, first_bar_id
FROM ({bars()}) JOIN (SELECT ticker, bar_date, min(bar_id) AS first_bar_id FROM ({DELIVERIES}) GROUP BY ALL)
USING (ticker, bar_date)"""

STREAM_HISTORY_FILES = f"""
SELECT symbol, file_id, count(*) AS bar_count, min(bar_date) AS first_date, max(bar_date) AS last_date,
       last(close_price ORDER BY bar_date) AS last_close
FROM ({FILE_SERIES}) GROUP BY symbol, file_id"""

STREAM_LATEST_INDICATORS = f"""
SELECT ticker, bar_date, close_price, ma_5, ma_20, distance_to_ma200, daily_return, volatility_5, volume_ratio, rsi_14
FROM ({indicators(bars())}) QUALIFY bar_date = max(bar_date) OVER (PARTITION BY ticker)"""

_FIRST_CLOSES = f"""
SELECT ticker, bar_date AS target_date, close_price, bar_id FROM ({DELIVERIES}) WHERE close_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY bar_id) = 1"""

STREAM_AUDIT = f"SELECT {LEDGER_COLUMNS}, bar_id FROM ({build_evaluations_sql(_FIRST_CLOSES)}) WHERE {IN_LOOKBACK}"

STREAM_FORECAST_OUTCOMES = f"""
WITH forecast_log AS (
    SELECT *, make_timestamp(epoch_us(started_at)) AS logged_at FROM main.forecast_log JOIN nightly_runs USING (run_seq)
    WHERE logged_at < {TODAY} + 1
    QUALIFY row_number() OVER (PARTITION BY ticker, prediction_date ORDER BY logged_at, log_id) = 1),
closes AS (
    SELECT d.ticker, bar_date, bar_id, close_price, make_timestamp(epoch_us(fetched_at)) AS closed_at
    FROM ({DELIVERIES}) d JOIN fetch_log USING (fetch_id) WHERE close_price IS NOT NULL AND closed_at < {TODAY} + 1
    QUALIFY row_number() OVER (PARTITION BY d.ticker, bar_date ORDER BY closed_at, bar_id) = 1),
waiting AS (
    SELECT *, CAST(target_date + INTERVAL 1 MONTH AS DATE) AS deadline
    FROM ({UNAUDITED}) JOIN (SELECT log_id, logged_at FROM forecast_log) USING (log_id)),
matched AS (
    SELECT eval_id, IF(bar_id IS NULL, 'lapsed', 'audited') AS outcome,
           IF(bar_id IS NULL, deadline, CAST(greatest(logged_at, closed_at) AS DATE)) AS decided_on, log_id,
           prediction_date, target_date, w.ticker, horizon, current_price, predicted_price, bar_id,
           close_price AS actual_price
    FROM waiting w LEFT JOIN closes c
        ON c.ticker = w.ticker AND bar_date = target_date AND greatest(logged_at, closed_at) < deadline)
SELECT * REPLACE (IF(bar_id IS NULL, NULL, direction_correct) AS direction_correct)
FROM (SELECT *, {ERROR_METRICS} FROM matched) WHERE decided_on <= {TODAY}"""

STREAM_OPEN_FORECASTS = f"""
SELECT eval_id, log_id, ticker, horizon, prediction_date, target_date, predicted_price
FROM ({UNAUDITED}) ANTI JOIN ({_FIRST_CLOSES}) USING (ticker, target_date) WHERE target_date > {MONTH_AGO}"""

STREAM_RUN_SCORECARD = f"SELECT run_seq, horizon, {SCORECARD_AGGREGATES} FROM ({SCORED_LEDGER}) GROUP BY run_seq, horizon"

STREAM_ON_DEMAND_FORECASTS = ON_DEMAND_ANSWERS
