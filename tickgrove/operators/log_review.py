"""Reports on the forecast log: top predicted movers, rerun conflicts and nightly run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickgrove.functions.accuracy import trend
from tickgrove.functions.arithmetic import simple_return
from tickgrove.operators.audit import get_first_forecasts, unpivot_horizons
from tickgrove.operators.keyed import get_top_n_rows
from tickgrove.schemas import HORIZONS


def get_top_movers(log_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` tickers with the largest absolute predicted return per prediction date, horizon and trend."""
    current_price = F.col("current_price")
    predicted_price = F.col("predicted_price")
    returns_df = (
        unpivot_horizons(get_first_forecasts(log_df))
        .filter(predicted_price.isNotNull() & (current_price > 0))
        .withColumns(
            {
                "trend": trend(predicted_price, current_price),
                "predicted_return": simple_return(predicted_price, current_price),
            }
        )
    )
    keys = ["prediction_date", "horizon", "trend"]
    top_movers_df = get_top_n_rows(
        returns_df, keys, [F.abs("predicted_return").desc(), "ticker"], n
    )
    return top_movers_df.select(
        *keys, "place", "ticker", current_price, predicted_price, "predicted_return"
    )


def find_rerun_conflicts(log_df: DataFrame) -> DataFrame:
    """Measure how much the log entries differ for each ticker and date that was logged more than once."""
    return (
        log_df.groupBy("ticker", "prediction_date")
        .agg(
            F.count("*").alias("log_rows"),
            F.count_distinct("run_seq").alias("runs"),
            F.min("log_id").alias("first_log_id"),
            F.count_distinct(F.struct("current_price", "pred_1d", "pred_5d")).alias(
                "variants"
            ),
            *(F.expr(f"max(pred_{h}) - min(pred_{h}) AS spread_{h}") for h in HORIZONS),
            *(
                F.expr(
                    f"(any(pred_{h} > current_price) AND any(pred_{h} < current_price)) IS TRUE AS opposed_{h}"
                )
                for h in HORIZONS
            ),
        )
        .filter("log_rows > 1")
    )


def summarize_runs(
    runs_df: DataFrame, log_df: DataFrame, trees_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Count the models trained and the forecasts logged and audited in each nightly run, with running totals.

    All tables are first aggregated to one row per run, so the running-total window covers only one row per night.
    A ticker is counted in the run that first logged it.
    """
    metric_sources = {
        "models_trained": trees_df.select("ticker", "run_seq").distinct(),
        "forecasts_logged": log_df,
        "newly_audited": ledger_df,
        "new_tickers": log_df.groupBy("ticker").agg(F.min("run_seq").alias("run_seq")),
    }
    events_df = runs_df.select("run_seq", "run_date")
    for metric, source_df in metric_sources.items():
        events_df = events_df.unionByName(
            source_df.select("run_seq", F.lit(1).alias(metric)),
            allowMissingColumns=True,
        )
    run_counts_df = events_df.groupBy("run_seq").agg(
        F.max("run_date").alias("run_date"),
        *(F.count(metric).alias(metric) for metric in metric_sources),
    )
    running_totals = {
        "log_rows": "forecasts_logged",
        "logged_tickers": "new_tickers",
        "ledger_keys": "newly_audited",
    }
    cumulative_window = Window.orderBy("run_seq")
    summary_df = run_counts_df.withColumns(
        {
            total_col: F.sum(metric).over(cumulative_window)
            for total_col, metric in running_totals.items()
        }
    )
    return summary_df.filter("run_date IS NOT NULL").drop("new_tickers")
