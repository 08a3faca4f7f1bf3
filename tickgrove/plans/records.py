"""Records that persist across runs: the run history, the forecast log and the audit ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrove.operators.audit import with_error_metrics
from tickgrove.operators.watchlists import get_first_occurrences
from tickgrove.sources.folders import Folder
from tickgrove.sources.store import Store, format_run_name
from tickgrove.sources.tables import Table

_IMPORT_COMMIT_NAME = "import"


def begin_run(store: Store, run_seq: int, as_of: date) -> None:
    """Record the start of a run. ``run_seq`` must exceed all earlier ones, unless the same run is being restarted."""
    commit_name = f"{run_seq}-as-of-{as_of}"
    last_commit = store.runs.last()
    if last_commit and not store.runs.has(commit_name):
        last_seq, last_date = last_commit.name.split("-as-of-")
        if run_seq <= int(last_seq):
            raise ValueError(
                f"Run {last_seq} was as of {last_date}. A new run needs a higher number than that."
            )
    store.runs.commit(
        commit_name,
        lambda commit: Folder(store.spark, commit.path).publish(
            "as_of.txt", f"{as_of}\n"
        ),
    )


def get_last_started_run(store: Store) -> int | None:
    """Return the sequence number of the most recently started run, whether or not it finished."""
    return (
        int(last_commit.name.split("-as-of-")[0])
        if (last_commit := store.runs.last())
        else None
    )


def get_next_run_seq(df: DataFrame) -> int:
    """Return the maximum ``run_seq`` plus one, or 1 if ``df`` is empty."""
    return (_get_max_run_seq(df) or 0) + 1


def filter_newer_runs(df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the rows whose ``run_seq`` exceeds every ``run_seq`` in ``processed_df``."""
    max_run_seq = _get_max_run_seq(processed_df)
    return df if max_run_seq is None else df.filter(F.col("run_seq") > max_run_seq)


def seed_table(table: Table, df: DataFrame) -> None:
    """Write externally sourced rows as the table's first commit. Repeated calls are no-ops."""
    if table.version() and not table.has(_IMPORT_COMMIT_NAME):
        raise ValueError(
            f"{table.path} already has rows of its own; earlier ones can't be put before them."
        )
    table.append(df, _IMPORT_COMMIT_NAME)


def import_forecast_log(store: Store, forecast_log: DataFrame) -> None:
    """Seed the store's forecast log from an external log. This is done once, before the first run."""
    seed_table(store.forecast_log, forecast_log)


def import_ledger(store: Store, ledger: DataFrame) -> None:
    """Seed the store's ledger from an external ledger, computing the error metrics from its prices."""
    seed_table(store.ledger, with_error_metrics(ledger))


def append_forecasts(
    store: Store, forecasts: DataFrame, watchlists: DataFrame, run_seq: int
) -> None:
    """Append a run's forecasts to the log in watchlist order, once per run. ``log_id`` is increasing but has gaps."""
    ordered_forecasts = forecasts.join(
        get_first_occurrences(watchlists), "ticker"
    ).orderBy("mention")

    def build_entries(existing_log: DataFrame) -> DataFrame:
        first_id = (
            existing_log.agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0] + 1
        )
        return ordered_forecasts.withColumns(
            {
                "log_id": F.monotonically_increasing_id() + first_id,
                "run_seq": F.lit(run_seq),
            }
        )

    store.forecast_log.extend(build_entries, format_run_name(run_seq))


def _get_max_run_seq(df: DataFrame) -> int | None:
    return df.agg(F.max("run_seq")).first()[0]
