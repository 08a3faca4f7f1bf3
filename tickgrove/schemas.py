"""Explicit schemas and shared column groups for the input feeds and stored tables. Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Horizon label -> trading days ahead.
HORIZONS = {"1d": 1, "5d": 5}

PRICES = dict(
    open_price=DOUBLE, high_price=DOUBLE, low_price=DOUBLE, close_price=DOUBLE
)
BAR_VALUES = dict(**PRICES, volume=LONG)
CORPORATE_ACTIONS = dict(dividends=DOUBLE, stock_splits=DOUBLE, capital_gains=DOUBLE)

# Model input features. Stored trees reference features by index, so the order must never change.
FEATURES = dict(
    close_price=DOUBLE,
    volume=LONG,
    ma_5=DOUBLE,
    ma_20=DOUBLE,
    daily_return=DOUBLE,
    volatility_5=DOUBLE,
    intraday_return=DOUBLE,
    day_range=DOUBLE,
    gap=DOUBLE,
    day_of_week=INT,
    volume_ratio=DOUBLE,
    sp500_return=DOUBLE,
    vix_close=DOUBLE,
    rsi_14=DOUBLE,
    distance_to_ma200=DOUBLE,
    earnings_season=INT,
    pe_ratio=DOUBLE,
    ps_ratio=DOUBLE,
    revenue_growth=DOUBLE,
)
TARGETS = [f"target_{horizon}" for horizon in HORIZONS]

# A tree is six parallel arrays indexed by node. Node 0 is the root; leaves use -1 for the feature and children.
TREE_ARRAYS = dict(
    feature=ArrayType(INT),
    threshold=ArrayType(DOUBLE),
    left_child=ArrayType(INT),
    right_child=ArrayType(INT),
    value_1d=ArrayType(DOUBLE),
    value_5d=ArrayType(DOUBLE),
)

FORECAST = dict(
    prediction_date=DATE, current_price=DOUBLE, pred_1d=DOUBLE, pred_5d=DOUBLE
)
TARGET_DATES = dict(target_date_1d=DATE, target_date_5d=DATE)
TRENDS = dict(trend_1d=STRING, trend_5d=STRING)
HOLDOUT_ERRORS = dict(
    mae_1d_pct=DOUBLE, mae_5d_pct=DOUBLE, mae_1d_usd=DOUBLE, mae_5d_usd=DOUBLE
)
FORECAST_RESPONSE = dict(
    status=STRING, model_run_seq=LONG, **FORECAST, **TARGET_DATES, **TRENDS
)

LOG_ENTRY = dict(
    prediction_date=DATE,
    ticker=STRING,
    current_price=DOUBLE,
    pred_1d=DOUBLE,
    pred_5d=DOUBLE,
)
LOG_CSV = dict(
    date=DATE, ticker=STRING, current_price=DOUBLE, pred_1d=DOUBLE, pred_5d=DOUBLE
)
MATURED_FORECAST = dict(
    eval_id=STRING,
    prediction_date=DATE,
    target_date=DATE,
    ticker=STRING,
    horizon=STRING,
    current_price=DOUBLE,
    predicted_price=DOUBLE,
    actual_price=DOUBLE,
)
EVALUATION = dict(
    **MATURED_FORECAST, mae_usd=DOUBLE, mae_pct=DOUBLE, direction_correct=INT
)
OPEN_FORECAST = dict(
    eval_id=STRING,
    log_id=LONG,
    ticker=STRING,
    horizon=STRING,
    prediction_date=DATE,
    target_date=DATE,
    predicted_price=DOUBLE,
)

LATEST_INDICATORS = dict(
    bar_date=DATE,
    close_price=DOUBLE,
    ma_5=DOUBLE,
    ma_20=DOUBLE,
    distance_to_ma200=DOUBLE,
    daily_return=DOUBLE,
    volatility_5=DOUBLE,
    volume_ratio=DOUBLE,
    rsi_14=DOUBLE,
)
RECENT_BARS = ArrayType(struct(bar_date=DATE, bar_id=LONG, **BAR_VALUES))

_PRICE_FILES = struct(
    file_id=LONG, file_name=STRING, landed_at=TIMESTAMP, csv_text=STRING
)
_FILE_LINES = struct(line_id=LONG, line=STRING)

FEEDS = {
    "price_bars": struct(
        bar_id=LONG,
        fetch_id=LONG,
        ticker=STRING,
        bar_ts=TIMESTAMP,
        **BAR_VALUES,
        **CORPORATE_ACTIONS,
    ),
    "fetch_log": struct(
        fetch_id=LONG, ticker=STRING, span=STRING, fetched_at=TIMESTAMP, run_seq=LONG
    ),
    "macro_bars": struct(
        bar_id=LONG, symbol=STRING, bar_ts=TIMESTAMP, close_price=DOUBLE
    ),
    "history_files": _PRICE_FILES,
    "training_files": _PRICE_FILES,
    "ticker_info": struct(
        info_id=LONG, ticker=STRING, fetched_at=TIMESTAMP, payload=STRING
    ),
    "watchlists": struct(list_id=LONG, ticker_spec=STRING),
    "nightly_runs": struct(run_seq=LONG, run_date=DATE, started_at=TIMESTAMP),
    "forecast_log": struct(log_id=LONG, run_seq=LONG, **LOG_ENTRY),
    "audit_ledger": struct(**MATURED_FORECAST, run_seq=LONG),
    "forest_trees": struct(ticker=STRING, run_seq=LONG, tree_id=LONG, **TREE_ARRAYS),
    "report_texts": struct(report_id=LONG, run_seq=LONG, body=STRING),
    "forecast_log_lines": _FILE_LINES,
    "audit_ledger_lines": _FILE_LINES,
}

SERIES_BAR = dict(
    kind=STRING, symbol=STRING, bar_date=DATE, **BAR_VALUES, **CORPORATE_ACTIONS
)
WRITTEN_BAR = dict(**SERIES_BAR, is_tail=BOOLEAN)
SERIES_WRITES = dict(write_no=LONG, last_write_no=LONG, written_through=DATE)
SERIES_EXTENT = dict(bar_count=LONG, first_date=DATE, last_date=DATE)
EXPIRING_BARS = dict(
    expiring=ArrayType(struct(bar_date=DATE, digest=LONG)), unlisted_from=DATE
)
FETCH_RESPONSE = dict(
    fetch_id=LONG,
    request_run_seq=LONG,
    delivered_from=DATE,
    delivered_through=DATE,
    last_bar_id=LONG,
)
FEED_WATERMARKS = dict(seen_fetch_id=LONG, seen_run_seq=LONG, seen_bar_id=LONG)
# Series metadata that is only populated for versions written by the nightly ingest.
INGESTED_VERSION = dict(
    version_no=LONG, request_run_seq=LONG, **SERIES_WRITES, last_close=DOUBLE
)

_SERIES = struct(**SERIES_BAR, fetch_id=LONG, run_seq=LONG)
_MODEL_VALIDATION_RESULT = dict(
    ticker=STRING, run_seq=LONG, fault=STRING, faulty_tree_id=LONG
)
_MESSAGE = dict(chunk_no=INT, chunk_text=STRING, chars=INT)
_RUN_SCORECARD = struct(
    run_seq=LONG, horizon=STRING, audited=LONG, mean_mae_pct=DOUBLE, win_rate=DOUBLE
)

STORE_SCHEMAS = {
    "bars": struct(
        ticker=STRING,
        bar_date=DATE,
        **BAR_VALUES,
        **CORPORATE_ACTIONS,
        bar_id=LONG,
        fetch_id=LONG,
        first_bar_id=LONG,
    ),
    "series": _SERIES,
    "coverage": struct(
        kind=STRING,
        symbol=STRING,
        succeeded=BOOLEAN,
        **FETCH_RESPONSE,
        covered_after=DATE,
        covered_through=DATE,
        **SERIES_EXTENT,
        last_close=DOUBLE,
        digest=LONG,
        **EXPIRING_BARS,
        **SERIES_WRITES,
        run_seq=LONG,
        **FEED_WATERMARKS,
    ),
    "past_series": _SERIES,
    "snapshots": struct(
        run_seq=LONG,
        kind=STRING,
        symbol=STRING,
        source_run_seq=LONG,
        fetch_id=LONG,
        **SERIES_EXTENT | INGESTED_VERSION,
    ),
    "ingest_nights": struct(run_seq=LONG, run_date=DATE, succeeded_tickers=LONG),
    "ingest_results": struct(
        run_seq=LONG,
        ticker=STRING,
        succeeded=BOOLEAN,
        rows_saved=LONG,
        stored_bars=LONG,
    ),
    "file_series": struct(symbol=STRING, bar_date=DATE, **BAR_VALUES, file_id=LONG),
    "seen_files": struct(
        path=STRING, file_name=STRING, modified_at=TIMESTAMP, size=LONG
    ),
    "quarantine": struct(file_id=LONG, file_name=STRING, line_no=LONG, bad_line=STRING),
    "macro": struct(
        bar_date=DATE, sp500_close=DOUBLE, sp500_return=DOUBLE, vix_close=DOUBLE
    ),
    "features": struct(ticker=STRING, bar_date=DATE, action=STRING, **FEATURES),
    "indicators": struct(ticker=STRING, **LATEST_INDICATORS, recent_bars=RECENT_BARS),
    "models": struct(
        ticker=STRING, run_seq=LONG, tree_id=LONG, train_rows=LONG, **TREE_ARRAYS
    ),
    "models_index": struct(**_MODEL_VALIDATION_RESULT, trees=LONG, train_rows=LONG),
    "model_repairs": struct(
        repair_run_seq=LONG, **_MODEL_VALIDATION_RESULT, outcome=STRING
    ),
    "training_results": struct(
        run_seq=LONG,
        ticker=STRING,
        status=STRING,
        bar_count=LONG,
        train_rows=LONG,
        **FORECAST,
        sp500_return=DOUBLE,
        vix_close=DOUBLE,
        **TARGET_DATES,
        **HOLDOUT_ERRORS,
        **TRENDS,
    ),
    "defaulted_series": struct(run_seq=LONG, symbol=STRING),
    "forecast_log": FEEDS["forecast_log"],
    "rejected_lines": struct(target=STRING, line_no=LONG, line=STRING, reason=STRING),
    "import_counts": struct(
        target=STRING, imported=LONG, repeated=LONG, bad=LONG, skipped=LONG
    ),
    "answers": struct(fetch_id=LONG, ticker=STRING, **FORECAST_RESPONSE),
    "ledger": struct(
        **EVALUATION,
        run_seq=LONG,
        log_id=LONG,
        bar_id=LONG,
        line_no=LONG,
        repeats=LONG,
        decided_on=DATE,
        extra=MapType(STRING, STRING),
    ),
    "lapses": struct(
        **OPEN_FORECAST, current_price=DOUBLE, decided_on=DATE, run_seq=LONG
    ),
    "early_closes": struct(
        ticker=STRING, bar_date=DATE, bar_id=LONG, close_price=DOUBLE
    ),
    "closed_days": struct(ticker=STRING, target_date=DATE),
    "open_forecasts": struct(**OPEN_FORECAST, closed=BOOLEAN),
    "audit_scorecards": _RUN_SCORECARD,
    "live_scorecards": _RUN_SCORECARD,
    "forecast_messages": struct(list_id=LONG, **_MESSAGE),
    "audit_messages": struct(**_MESSAGE),
}
