"""DuckDB SQL equivalents of the accuracy queries."""

from tickgrove.queries.audit_sql import FORECASTS
from tickgrove.queries.common_sql import (
    WATCHLIST_ENTRIES,
    SCORECARD_AGGREGATES,
    SCORED_LEDGER,
    TODAY,
    bars,
    macro,
    wins,
)

TICKER_SCORECARD = f"""
SELECT *, mean_mae_pct / nullif(no_change_mae_pct, 0) AS error_ratio
FROM (SELECT ticker, horizon, count(*) AS audited, 100 * avg(direction_correct) AS win_rate, count(mae_pct) AS scored,
             avg(mae_pct) AS mean_mae_pct, avg(mae_usd) FILTER (mae_pct IS NOT NULL) AS mean_mae_usd,
             avg(100 * abs(actual_price - current_price) / nullif(actual_price, 0)) FILTER (mae_pct IS NOT NULL)
                 AS no_change_mae_pct
      FROM ({SCORED_LEDGER}) GROUP BY ticker, horizon)"""

ROLLING_ACCURACY = f"""
SELECT eval_id, ticker, horizon, prediction_date, CAST(count(*) OVER span AS INT) AS span_rows,
       avg(mae_pct) OVER span AS rolling_mae_pct, 100 * avg(direction_correct) OVER span AS rolling_win_rate
FROM ({SCORED_LEDGER})
WINDOW span AS (PARTITION BY ticker, horizon ORDER BY prediction_date, eval_id ROWS 19 PRECEDING)"""

DIRECTION_CONFUSION = """
SELECT *, forecasts / sum(forecasts) OVER (PARTITION BY horizon, predicted_direction) AS share
FROM (SELECT horizon, CAST(sign(predicted_price - current_price) AS INT) AS predicted_direction,
             CAST(sign(actual_price - current_price) AS INT) AS actual_direction, count(*) AS forecasts
      FROM audit_ledger WHERE predicted_price IS NOT NULL AND actual_price IS NOT NULL GROUP BY ALL)"""

ACCURACY_BY_MARKET_STATE = f"""
SELECT horizon, CAST(coalesce(floor(close_price / 5) * 5, -1) AS BIGINT) AS vix_band,
       CAST(month(prediction_date) IN (1, 4, 7, 10) AS INT) AS earnings_season, {SCORECARD_AGGREGATES}
FROM ({SCORED_LEDGER}) LEFT JOIN ({macro("symbol = 'VIX'")}) ON bar_date = prediction_date GROUP BY ALL"""

WATCHLIST_SCORECARD = f"""
SELECT list_id, horizon, count(DISTINCT ticker) AS tickers, {SCORECARD_AGGREGATES}
FROM (SELECT DISTINCT list_id, ticker FROM ({WATCHLIST_ENTRIES})) JOIN ({SCORED_LEDGER}) USING (ticker) GROUP BY ALL"""

WORST_MISSES = f"""
SELECT run_seq, horizon,
       CAST(row_number() OVER (PARTITION BY run_seq, horizon ORDER BY mae_pct DESC, eval_id) AS INT) AS place,
       eval_id, ticker, predicted_price, actual_price, mae_pct
FROM ({SCORED_LEDGER}) WHERE mae_pct IS NOT NULL QUALIFY place <= 10"""

BACKTEST_FORECAST_SIGNALS = f"""
WITH moves AS (
    SELECT ticker, bar_date AS prediction_date, lead(bar_date) OVER series AS exit_date,
           lead(close_price) OVER series / close_price - 1 AS move
    FROM ({bars(f"bar_date <= {TODAY}")}) WHERE close_price > 0
    WINDOW series AS (PARTITION BY ticker ORDER BY bar_date)),
days AS (
    SELECT list_id, exit_date, count(*) AS candidates, count(*) FILTER (pred_1d > current_price) AS bought,
           coalesce(avg(move) FILTER (pred_1d > current_price), 0) AS signal_return, avg(move) AS hold_return
    FROM (SELECT * FROM forecast_log QUALIFY log_id = min(log_id) OVER (PARTITION BY ticker, prediction_date))
    JOIN moves USING (ticker, prediction_date) JOIN (SELECT DISTINCT list_id, ticker FROM ({WATCHLIST_ENTRIES})) USING (ticker)
    WHERE pred_1d IS NOT NULL AND exit_date IS NOT NULL GROUP BY ALL)
SELECT *, greatest(max(signal_value) OVER (PARTITION BY list_id ORDER BY exit_date), 1) AS peak_value
FROM (SELECT *, product(1 + signal_return) OVER so_far AS signal_value,
             product(1 + hold_return) OVER so_far AS hold_value
      FROM days WINDOW so_far AS (PARTITION BY list_id ORDER BY exit_date))"""

CORPORATE_ACTION_EFFECTS = f"""
SELECT eval_id, ticker, horizon, action_days, split_factor, payout,
       (actual_price + payout) * split_factor AS adjusted_actual, mae_pct,
       100 * abs(adjusted_actual - predicted_price) / nullif(adjusted_actual, 0) AS adjusted_mae_pct,
       direction_correct, {wins("adjusted_actual")} AS adjusted_direction_correct
FROM ({SCORED_LEDGER})
JOIN (SELECT eval_id, count(*) AS action_days,
             coalesce(product(stock_splits) FILTER (stock_splits > 0), 1) AS split_factor,
             coalesce(sum(dividends) FILTER (dividends > 0), 0)
                 + coalesce(sum(capital_gains) FILTER (capital_gains > 0), 0) AS payout
      FROM audit_ledger JOIN ({bars()}) USING (ticker)
      WHERE bar_date > prediction_date AND bar_date <= target_date
        AND (stock_splits > 0 OR dividends > 0 OR capital_gains > 0)
      GROUP BY eval_id) USING (eval_id)"""

CALIBRATE_FORECAST_INTERVALS = f"""
WITH histories AS (
    SELECT f.*, coalesce((SELECT list_sort(list(abs(l.actual_price - l.predicted_price) / l.current_price))
                          FROM audit_ledger l
                          WHERE l.ticker = f.ticker AND l.horizon = f.horizon AND l.run_seq < f.logged_run_seq
                            AND l.current_price > 0 AND l.actual_price + l.predicted_price IS NOT NULL), []) AS errors
    FROM ({FORECASTS}) f WHERE predicted_price IS NOT NULL AND current_price > 0)
SELECT eval_id, ticker, horizon, prediction_date, predicted_price, len(errors) AS history_rows,
       errors[(9 * (len(errors) + 1) + 9) // 10] AS margin,
       predicted_price - margin * current_price AS low_price, predicted_price + margin * current_price AS high_price,
       actual_price BETWEEN low_price AND high_price AS covered
FROM histories LEFT JOIN (SELECT eval_id, actual_price FROM audit_ledger) USING (eval_id)"""
