"""DuckDB reference SQL for the training queries that involve no random sampling."""

from tickgrove.queries.common_sql import unpivot_features
from tickgrove.queries.features_sql import TRAINING_SET

_TRAIN_SPLIT = f"SELECT * FROM ({TRAINING_SET}) WHERE split = 'train'"

FEATURE_SPLIT_GAINS = f"""
WITH cuts AS (
    SELECT ticker, feature, x, lead(x) OVER below AS next_x, count(*) OVER below AS left_rows,
           count(*) OVER above AS right_rows,
           (avg(target_1d) OVER below - avg(target_1d) OVER above) ** 2
               + (avg(target_5d) OVER below - avg(target_5d) OVER above) ** 2 AS distance,
           count(*) OVER pool * (var_pop(target_1d) OVER pool + var_pop(target_5d) OVER pool) AS total_error
    FROM ({unpivot_features(_TRAIN_SPLIT)})
    WINDOW pool AS (PARTITION BY ticker, feature),
           below AS (PARTITION BY ticker, feature ORDER BY x, bar_date ROWS UNBOUNDED PRECEDING),
           above AS (PARTITION BY ticker, feature ORDER BY x, bar_date
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
tied AS (
    SELECT *, distance * left_rows * right_rows / (left_rows + right_rows) AS gain FROM cuts
    WHERE next_x > x AND left_rows >= 3 AND right_rows >= 3
    QUALIFY gain > 1e-12 AND gain >= (1 - 1e-9) * max(gain) OVER (PARTITION BY ticker, feature))
SELECT ticker, feature, (x + next_x) / 2 AS threshold, left_rows, right_rows, gain / total_error AS gain_share
FROM tied QUALIFY row_number() OVER (PARTITION BY ticker, feature ORDER BY x) = 1"""
