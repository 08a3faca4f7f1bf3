"""Forward-return labels and the split of each ticker's rows into training, holdout and forecast input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgrove.functions.arithmetic import simple_return
from tickgrove.operators.features import date_ordered_window, is_complete, whole
from tickgrove.schemas import FEATURES, HORIZONS, TARGETS

HOLDOUT_ROWS = 20


def with_forward_returns(features_df: DataFrame) -> DataFrame:
    """Add the target columns and the flags ``is_complete`` and ``is_latest`` (the ticker's latest complete row).

    A target is the return to the close 1 or 5 complete rows later. Incomplete rows are skipped and get null targets.
    """
    df = features_df.withColumn(
        "complete_close", F.when(is_complete(), F.col("close_price"))
    )
    close = F.col("complete_close")
    window = date_ordered_window()

    def lead_close(offset: int) -> Column:
        return F.expr(f"lead(complete_close, {offset}) IGNORE NULLS").over(window)

    targets = {
        f"target_{horizon}": simple_return(lead_close(days), close)
        for horizon, days in HORIZONS.items()
    }
    flags = {
        "is_complete": close.isNotNull(),
        "is_latest": close.isNotNull() & lead_close(1).isNull(),
    }
    return df.withColumns({**targets, **flags}).drop("complete_close")


def is_labelled() -> Column:
    """Return a condition that is true when both targets are non-null."""
    return F.expr(" AND ".join(f"{target} IS NOT NULL" for target in TARGETS))


def with_holdout_split(df: DataFrame, holdout_rows: int = HOLDOUT_ROWS) -> DataFrame:
    """Add ``split``, ``age`` and ``train_rows`` to the output of `with_forward_returns`.

    ``age`` ranks a ticker's labelled rows, latest first. The first ``holdout_rows`` are ``test`` and the older ones
    ``train``, provided there is at least one training row. The latest complete row is ``latest``; all other rows have a
    null split.
    """
    window = date_ordered_window()
    has_labels = is_labelled()
    total_count = F.count_if(has_labels).over(whole(window))
    running_count = F.count_if(has_labels).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = df.withColumns(
        {
            "age": F.when(has_labels, total_count - running_count + 1),
            "train_rows": F.greatest(total_count - holdout_rows, F.lit(0)),
        }
    )
    split_sql = f"""
        CASE WHEN age > {holdout_rows} THEN 'train'
             WHEN age IS NOT NULL AND train_rows > 0 THEN 'test'
             WHEN is_latest THEN 'latest' END"""
    return ranked_df.withColumn("split", F.expr(split_sql))


def label_and_split(features_df: DataFrame) -> DataFrame:
    """Add labels and a split to every feature row, reusing the input's partitioning and sort order."""
    return with_holdout_split(with_forward_returns(features_df))


def get_training_set(df: DataFrame) -> DataFrame:
    """Return the labelled rows of trainable tickers from the output of `label_and_split`."""
    return df.filter("split IN ('train', 'test')").selectExpr(
        "ticker", "bar_date", *FEATURES, *TARGETS, "split"
    )


def train_rows(df: DataFrame) -> DataFrame:
    """Return the rows used to fit models from the output of `label_and_split`."""
    return df.filter("split = 'train'")


def get_training_eligibility(split_df: DataFrame, listed_df: DataFrame) -> DataFrame:
    """Return the training eligibility status and row counts of each ticker in either input.

    ``split_df`` is the output of `label_and_split`.
    """
    counts_df = split_df.groupBy("ticker").agg(
        F.count("*").alias("bar_count"),
        F.count_if("is_complete").alias("complete_rows"),
        F.count_if(is_labelled()).alias("labelled_rows"),
        F.max("bar_date").alias("last_bar_date"),
    )
    return counts_df.join(
        listed_df.withColumn("listed", F.lit(True)), "ticker", "full"
    ).selectExpr(
        "ticker",
        "listed IS NOT NULL AS listed",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("bar_count", "complete_rows", "labelled_rows")
        ),
        f"""CASE WHEN last_bar_date IS NULL THEN 'no_data'
                 WHEN complete_rows = 0 THEN 'no_complete_rows'
                 WHEN labelled_rows <= {HOLDOUT_ROWS} THEN 'too_short'
                 ELSE 'ok' END AS status""",
        "last_bar_date",
    )
