"""DuckDB reference SQL for the data quality queries."""

from tickgrove.queries.common_sql import BAR_DATE, DELIVERIES, bars, unpivot_features
from tickgrove.queries.features_sql import (
    FEATURE_MATRIX,
    FUNDAMENTALS_LOOKUPS,
    TICKER_FUNDAMENTALS,
    TRAINING_SET,
)

BAR_QUALITY_REPORT = f"""
SELECT ticker, raw_rows, raw_rows - deliveries AS copies, deliveries - count(*) AS superseded, count(*) AS bar_count,
       count(*) FILTER (open_price + high_price + low_price + close_price + volume IS NULL) AS incomplete,
       count(*) FILTER (open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0) AS not_positive,
       count(*) FILTER (high_price < low_price OR open_price > high_price OR close_price > high_price
                        OR open_price < low_price OR close_price < low_price) AS inconsistent,
       count(*) FILTER (volume = 0) AS zero_volume, count(*) FILTER (isodow(bar_date) > 5) AS weekend
FROM ({bars()})
JOIN (SELECT ticker, count(*) AS raw_rows, count(DISTINCT bar_id) AS deliveries FROM price_bars GROUP BY ticker)
USING (ticker)
GROUP BY ticker, raw_rows, deliveries"""

MISSING_SESSIONS = f"""
WITH present AS (SELECT DISTINCT ticker, bar_date, 1 AS has_row FROM ({DELIVERIES})),
sessions AS (SELECT DISTINCT {BAR_DATE} AS bar_date FROM macro_bars WHERE symbol = 'SP500'),
expected AS (
    SELECT ticker, bar_date
    FROM (SELECT ticker, min(bar_date) AS first_date, max(bar_date) AS last_date FROM present GROUP BY ticker)
    JOIN sessions ON bar_date > first_date AND bar_date < last_date)
SELECT ticker, min(bar_date) AS first_missing, max(bar_date) AS last_missing, count(*) AS sessions
FROM (SELECT *, count(has_row) OVER (PARTITION BY ticker ORDER BY bar_date) AS attended
      FROM expected LEFT JOIN present USING (ticker, bar_date))
WHERE has_row IS NULL GROUP BY ticker, attended"""

BAR_REVISIONS = f"""
SELECT *, CASE WHEN old_close IS NULL THEN 'filled' WHEN new_close IS NULL THEN 'withdrawn' ELSE 'restated' END AS kind,
       new_close / nullif(old_close, 0) AS close_ratio
FROM (SELECT bar_id, ticker, bar_date, lag(bar_id) OVER arrival AS previous_bar_id,
             lag(close_price) OVER arrival AS old_close, close_price AS new_close
      FROM (SELECT DISTINCT bar_id, ticker, bar_date, close_price FROM ({DELIVERIES}))
      WINDOW arrival AS (PARTITION BY ticker, bar_date ORDER BY bar_id))
WHERE previous_bar_id IS NOT NULL AND old_close IS DISTINCT FROM new_close"""

POINT_IN_TIME_VALUATION = f"""
SELECT ticker, bar_date, known.info_id, close_price / known.trailing_eps AS pe_ratio,
       close_price / known.revenue_per_share AS ps_ratio, known.revenue_growth,
       close_price / today.trailing_eps AS pe_ratio_today, close_price / today.revenue_per_share AS ps_ratio_today
FROM ({bars()}) JOIN ({FUNDAMENTALS_LOOKUPS}) known USING (ticker) JOIN ({TICKER_FUNDAMENTALS}) today USING (ticker)
WHERE CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) <= bar_date
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY known.info_id DESC) = 1"""

_AFTER_WARM_UP = f"""
SELECT * FROM ({FEATURE_MATRIX}) QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_date) >= 200"""

INCOMPLETE_ROW_CAUSES = f"""
SELECT ticker, feature, count(*) AS null_rows, count(*) FILTER (lacking = 1) AS sole_cause_rows,
       min(bar_date) AS first_date, max(bar_date) AS last_date
FROM (SELECT ticker, bar_date, feature, count(*) OVER (PARTITION BY ticker, bar_date) AS lacking
      FROM ({unpivot_features(_AFTER_WARM_UP, "DOUBLE")}) WHERE x IS NULL)
GROUP BY ticker, feature"""

FEATURE_DRIFT = f"""
SELECT ticker, feature, train_min, train_max, count(*) FILTER (x < train_min) AS rows_below,
       count(*) FILTER (x > train_max) AS rows_above, max(abs(train_share - test_share)) AS cdf_gap
FROM (SELECT ticker, feature, x,
             min(x) FILTER (split = 'train') OVER pool AS train_min,
             max(x) FILTER (split = 'train') OVER pool AS train_max,
             count(*) FILTER (split = 'train') OVER up_to / count(*) FILTER (split = 'train') OVER pool AS train_share,
             count(*) FILTER (split = 'test') OVER up_to / count(*) FILTER (split = 'test') OVER pool AS test_share
      FROM ({unpivot_features(TRAINING_SET)})
      WINDOW pool AS (PARTITION BY ticker, feature), up_to AS (PARTITION BY ticker, feature ORDER BY x))
GROUP BY ticker, feature, train_min, train_max"""
