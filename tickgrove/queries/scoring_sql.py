"""DuckDB reference SQL for the scoring queries. Trees are traversed with a recursive CTE."""

from tickgrove.queries.common_sql import (
    IS_COMPLETE,
    LAST_TWO_YEARS_FILTER,
    LISTED_TICKERS,
    bars,
    fifth_weekday,
    macro,
    next_weekday,
)
from tickgrove.queries.features_sql import (
    FEATURE_MATRIX,
    INFERENCE_FEATURES,
    LATEST_FEATURES,
    TRAINING_SET,
    build_features_sql,
    latest_valid_features_sql,
)
from tickgrove.queries.ingest_sql import INGESTED_BARS
from tickgrove.schemas import FEATURES

_TREE_NODES = """
SELECT ticker, run_seq, tree_id, generate_subscripts(feature, 1) - 1 AS node, unnest(feature) AS feature,
       unnest(threshold) AS threshold, unnest(left_child) AS left_child, unnest(right_child) AS right_child,
       unnest(value_1d) AS value_1d, unnest(value_5d) AS value_5d
FROM forest_trees"""

_LATEST_MODEL_RUNS = (
    "SELECT ticker, max(run_seq) AS run_seq FROM forest_trees GROUP BY ticker"
)


def _join_latest_model_run(features_sql: str) -> str:
    return f"SELECT * FROM ({features_sql}) JOIN ({_LATEST_MODEL_RUNS}) USING (ticker)"


def _decision_paths_sql(features_sql: str, series_key: str = "ticker") -> str:
    """Build SQL that returns each feature row's decision path through every tree of its ``run_seq``."""
    path_cols = f"{series_key}, bar_date, close_price, run_seq, tree_id, x"
    feature_exprs = ", ".join(
        f"CAST(CAST({name} AS FLOAT) AS DOUBLE)" for name in FEATURES
    )
    return f"""
    WITH RECURSIVE nodes AS MATERIALIZED ({_TREE_NODES}),
    inputs AS MATERIALIZED (SELECT *, [{feature_exprs}] AS x FROM ({features_sql})),
    walk AS (
        SELECT {path_cols}, 0 AS step, 0 AS node FROM inputs JOIN forest_trees USING (ticker, run_seq)
        UNION ALL
        SELECT {path_cols}, step + 1, CASE WHEN x[feature + 1] <= threshold THEN left_child ELSE right_child END
        FROM walk JOIN nodes USING (ticker, run_seq, tree_id, node) WHERE feature >= 0)
    SELECT * FROM walk JOIN nodes USING (ticker, run_seq, tree_id, node)"""


def _predictions_sql(features_sql: str, series_key: str = "ticker") -> str:
    return f"""
    SELECT {series_key}, bar_date, close_price, run_seq AS model_run_seq,
           avg(value_1d) AS return_1d, avg(value_5d) AS return_5d,
           close_price * (1 + avg(value_1d)) AS pred_1d, close_price * (1 + avg(value_5d)) AS pred_5d
    FROM ({_decision_paths_sql(features_sql, series_key)}) WHERE feature < 0 GROUP BY {series_key}, bar_date, close_price, run_seq"""


def answers(requests_sql: str, features_sql: str, series_key: str = "ticker") -> str:
    return f"""
    SELECT {series_key},
           CASE WHEN ticker NOT IN (SELECT ticker FROM forest_trees) THEN 'no_model'
                WHEN bar_date IS NULL THEN 'no_features' ELSE 'ok' END AS status,
           model_run_seq, bar_date AS prediction_date, close_price AS current_price, pred_1d, pred_5d,
           {next_weekday("bar_date")} AS target_date_1d, {fifth_weekday("bar_date")} AS target_date_5d,
           CASE pred_1d > close_price WHEN true THEN 'up' WHEN false THEN 'down' END AS trend_1d,
           CASE pred_5d > close_price WHEN true THEN 'up' WHEN false THEN 'down' END AS trend_5d
    FROM ({requests_sql}) LEFT JOIN ({_predictions_sql(_join_latest_model_run(features_sql), series_key)}) USING ({series_key})"""


PUBLISH_MODEL_REGISTRY = f"""
WITH RECURSIVE nodes AS MATERIALIZED (SELECT * FROM ({_TREE_NODES}) JOIN ({_LATEST_MODEL_RUNS}) USING (ticker, run_seq)),
levels AS (
    SELECT ticker, tree_id, node, 0 AS depth FROM nodes WHERE node = 0
    UNION ALL
    SELECT ticker, tree_id, unnest([left_child, right_child]), depth + 1
    FROM levels JOIN nodes USING (ticker, tree_id, node) WHERE feature >= 0)
SELECT ticker, run_seq, versions, count(DISTINCT tree_id) AS trees, count(*) AS nodes,
       count(*) FILTER (feature < 0) AS leaves, max(depth) AS max_depth
FROM nodes JOIN levels USING (ticker, tree_id, node)
JOIN (SELECT ticker, count(DISTINCT run_seq) AS versions FROM forest_trees GROUP BY ticker) USING (ticker)
GROUP BY ticker, run_seq, versions"""

INFER_FROM_STORED_MODELS = answers(LISTED_TICKERS, INFERENCE_FEATURES)

_LONGEST_LIST = "SELECT list_id FROM watchlists WHERE ticker_spec NOT NULL ORDER BY length(ticker_spec) DESC, 1 DESC"

INFER_TICKER_LIST = answers(
    f"{LISTED_TICKERS} WHERE list_id = ({_LONGEST_LIST} LIMIT 1)", INFERENCE_FEATURES
)

_INGESTED_FEATURES = latest_valid_features_sql(
    f"SELECT * FROM ({INGESTED_BARS}) WHERE {LAST_TWO_YEARS_FILTER}",
    LAST_TWO_YEARS_FILTER,
)

INFER_FROM_INGESTED_STORE = f"""
SELECT * FROM (SELECT ticker, count(bar_date) AS stored_bars, count(*) FILTER (dividends <> 0) AS dividend_days,
                      count(*) FILTER (stock_splits <> 0) AS split_days,
                      count(*) FILTER (capital_gains <> 0) AS gain_days
               FROM ({LISTED_TICKERS}) LEFT JOIN ({INGESTED_BARS}) USING (ticker) GROUP BY ticker)
JOIN ({answers(LISTED_TICKERS, _INGESTED_FEATURES)}) USING (ticker)"""

_COMPLETE_FEATURES = f"SELECT * FROM ({FEATURE_MATRIX}) WHERE {IS_COMPLETE}"

SCORE_HISTORY = f"SELECT * EXCLUDE (close_price) FROM ({_predictions_sql(_join_latest_model_run(_COMPLETE_FEATURES))})"

_HOLDOUT_BY_VERSION = f"""
SELECT * FROM ({TRAINING_SET}) JOIN (SELECT DISTINCT ticker, run_seq FROM forest_trees) USING (ticker)
WHERE split = 'test'"""

MODEL_VERSION_COMPARISON = f"""
WITH holdout AS MATERIALIZED ({_HOLDOUT_BY_VERSION})
SELECT *, run_seq = max(run_seq) OVER (PARTITION BY ticker) AS is_newest,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY round(mae_1d_pct + mae_5d_pct, 10), run_seq DESC) AS INT)
           AS version_rank
FROM (SELECT ticker, run_seq, 100 * avg(abs(target_1d - return_1d)) AS mae_1d_pct,
             100 * avg(abs(target_5d - return_5d)) AS mae_5d_pct
      FROM holdout JOIN ({_predictions_sql("SELECT * FROM holdout")}) USING (ticker, bar_date)
      WHERE run_seq = model_run_seq GROUP BY ticker, run_seq)"""

HOLDOUT_ERROR = f"""
SELECT ticker, run_seq AS model_run_seq, close_price AS current_price, mae_1d_pct, mae_5d_pct,
       close_price * mae_1d_pct / 100 AS mae_1d_usd, close_price * mae_5d_pct / 100 AS mae_5d_usd
FROM ({MODEL_VERSION_COMPARISON}) JOIN ({LATEST_FEATURES}) USING (ticker) WHERE is_newest"""

HOLDOUT_VS_LIVE_ERROR = f"""
SELECT ticker, horizon, holdout_pct, count(live) AS live_rows, avg(live) AS live_pct,
       avg(live) / nullif(holdout_pct, 0) AS error_ratio
FROM (SELECT ticker, unnest(['1d', '5d']) AS horizon, unnest([mae_1d_pct, mae_5d_pct]) AS holdout_pct
      FROM ({HOLDOUT_ERROR}))
LEFT JOIN (SELECT ticker, horizon, 100 * abs((actual_price - predicted_price) / nullif(current_price, 0)) AS live
           FROM audit_ledger) USING (ticker, horizon)
GROUP BY ticker, horizon, holdout_pct"""

_UNLOGGED_FEATURES = f"""
SELECT * FROM ({_COMPLETE_FEATURES})
ANTI JOIN (SELECT ticker, prediction_date AS bar_date FROM forecast_log) USING (ticker, bar_date)
JOIN (SELECT DISTINCT ticker, run_seq, run_date FROM forest_trees JOIN nightly_runs USING (run_seq)) USING (ticker)
WHERE run_date <= bar_date QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY run_seq DESC) = 1"""

REBUILD_MISSING_FORECASTS = f"""
SELECT ticker, bar_date AS prediction_date, model_run_seq, close_price AS current_price, pred_1d, pred_5d
FROM ({_predictions_sql(_UNLOGGED_FEATURES)})"""

_LATEST_DECISION_PATHS = _decision_paths_sql(_join_latest_model_run(LATEST_FEATURES))

FORECAST_SPREAD = f"""
SELECT ticker, horizon, trees, mean_price, prices[(trees + 9) // 10] AS low_price,
       prices[(trees + 1) // 2] AS median_price, prices[(9 * trees + 9) // 10] AS high_price, up_share
FROM (SELECT ticker, horizon, count(*) AS trees, avg(price) AS mean_price, list(price ORDER BY price) AS prices,
             avg(CAST(price > close_price AS INT)) AS up_share
      FROM (SELECT ticker, close_price, unnest(['1d', '5d']) AS horizon,
                   close_price * (1 + unnest([value_1d, value_5d])) AS price
            FROM ({_LATEST_DECISION_PATHS}) WHERE feature < 0)
      GROUP BY ticker, horizon)"""

FORECAST_CONTRIBUTIONS = f"""
WITH credits AS (
    SELECT ticker, tree_id, coalesce({list(FEATURES)}[lag(feature) OVER steps + 1], 'base') AS credited,
           value_1d - lag(value_1d, 1, 0) OVER steps AS credit_1d,
           value_5d - lag(value_5d, 1, 0) OVER steps AS credit_5d
    FROM ({_LATEST_DECISION_PATHS}) WINDOW steps AS (PARTITION BY ticker, tree_id ORDER BY step))
SELECT ticker, credited AS feature, coalesce(sum(credit_1d), 0) / trees AS contribution_1d,
       coalesce(sum(credit_5d), 0) / trees AS contribution_5d
FROM (SELECT ticker, count(DISTINCT tree_id) AS trees, unnest({[*FEATURES, "base"]}) AS credited
      FROM credits GROUP BY ticker)
LEFT JOIN credits USING (ticker, credited) GROUP BY ticker, credited, trees"""

_REQUEST_KEY = "fetch_id, ticker"
_REQUESTS = f"SELECT {_REQUEST_KEY} FROM fetch_log WHERE span = '2y'"
_SERVING_FEATURES = latest_valid_features_sql(
    bars(f"fetch_id IN (SELECT fetch_id FROM ({_REQUESTS}))", _REQUEST_KEY),
    "true",
    _REQUEST_KEY,
)

ON_DEMAND_ANSWERS = answers(_REQUESTS, _SERVING_FEATURES, _REQUEST_KEY)

_SKEWED_FEATURES = ", ".join(
    f"IF(abs(settled.{name} - served.{name}) <= 1e-6 * greatest(1, abs(served.{name})), NULL, '{name}')"
    for name in FEATURES
)

TRAINING_SERVING_SKEW = f"""
WITH served AS MATERIALIZED (SELECT * FROM ({_SERVING_FEATURES}) SEMI JOIN ({_REQUESTS}) USING ({_REQUEST_KEY})),
settled AS MATERIALIZED (
    SELECT * FROM (SELECT {_REQUEST_KEY}, bar_date FROM served)
    LEFT JOIN ({build_features_sql(bars(), macro())}) USING (ticker, bar_date))
SELECT {_REQUEST_KEY}, served.bar_date AS prediction_date,
       list_filter([{_SKEWED_FEATURES}], lambda feature: feature IS NOT NULL) AS changed_features,
       a.pred_1d, a.pred_5d, b.pred_1d AS settled_pred_1d, b.pred_5d AS settled_pred_5d,
       (a.pred_1d > a.close_price) <> (b.pred_1d > b.close_price) AS trend_flips_1d,
       (a.pred_5d > a.close_price) <> (b.pred_5d > b.close_price) AS trend_flips_5d
FROM served JOIN settled USING ({_REQUEST_KEY})
JOIN ({_predictions_sql(_join_latest_model_run("FROM served"), _REQUEST_KEY)}) a USING ({_REQUEST_KEY})
LEFT JOIN ({_predictions_sql(_join_latest_model_run(f"FROM settled WHERE {IS_COMPLETE}"), _REQUEST_KEY)}) b USING ({_REQUEST_KEY})"""
