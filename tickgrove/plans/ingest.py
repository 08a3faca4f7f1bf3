"""Ingest the latest price series and publish each nightly dataset as a numbered version."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrove.functions.dates import TRAINING_MONTHS, Period
from tickgrove.operators.bars import prepare_bar_batch
from tickgrove.operators.coverage import (
    after_expiry,
    after_write,
    describe_series,
    needs_reading,
    newest_responses,
    next_coverage,
    plan_refresh,
    unstored_bars,
    version_changes,
    version_costs,
)
from tickgrove.operators.features import MarketData
from tickgrove.operators.fundamentals import get_latest_fundamentals
from tickgrove.operators.macro import get_daily_macro
from tickgrove.operators.responses import (
    SERIES_KEY,
    answered_tickers,
    ingest_requests,
    nightly_responses,
    replacement_series,
    requested_rows,
    response_outlines,
    response_series,
    series_extents,
    version_manifests,
)
from tickgrove.operators.series_comparison import (
    diff_bars,
    find_changed_series,
    select_bars_to_compare,
)
from tickgrove.operators.watchlists import (
    TickerFilter,
    all_tickers,
    with_lookup_join_hint,
    get_listed_tickers,
    build_ticker_filter,
)
from tickgrove.plans.records import begin_run, get_last_started_run, filter_newer_runs
from tickgrove.schemas import FEED_WATERMARKS, SERIES_WRITES
from tickgrove.session import materialize, partitioned_copy
from tickgrove.sources.feeds import Feeds
from tickgrove.sources.series import EMPTY, SERIES_KINDS, SeriesTable
from tickgrove.sources.store import Store, format_run_name
from tickgrove.sources.tables import Commit

log = logging.getLogger(__name__)

# Sentinel watermark for a feed with no processed rows yet.
_NOTHING = -(2**63)

# A growing series is fully rewritten after this many writes, to bound the number of files that a read opens.
MAX_TAILS = 32

# Approximate cost of writing a row to Parquet and reading it back, relative to scanning one row.
COPY_COST = 5


@dataclass(frozen=True)
class _Backlog:
    """Shared backfill inputs: ``outlines`` of all unprocessed responses and a staged ``copy`` of some runs' rows."""

    outlines: DataFrame
    copied_runs: frozenset[int] = frozenset()
    copy: DataFrame | None = None

    def source_of(self, responses: DataFrame, deliveries: DataFrame) -> DataFrame:
        """Return the staged partitions containing ``responses``, or ``deliveries`` if any response is not staged."""
        if self.copy is None:
            return deliveries
        request_runs = (
            responses.filter("fetch_id IS NOT NULL")
            .select("request_run_seq")
            .distinct()
        )
        run_seqs = {run_seq for (run_seq,) in request_runs.collect()}
        return (
            self.copy.filter(F.col("run_seq").isin(run_seqs)).drop("run_seq")
            if run_seqs <= self.copied_runs
            else deliveries
        )


def run_ingest(
    feeds: Feeds, store: Store, watchlists: DataFrame, as_of: date, run_seq: int
) -> DataFrame:
    """Refresh the listed tickers and both macro series for the five years through ``as_of``, and publish a version.

    The result is identical to a full load into an empty store, but a series is fully rewritten only if its history
    changed. Otherwise only new bars are appended, and stored bars are not read unless they were last read about two
    months ago or the date has moved back. Series of unlisted tickers are neither read nor modified.

    A ticker has ``succeeded`` if its latest request provided data missing from the store: a new response, or bars of
    that response outside earlier periods. If no ticker succeeds, the run has failed. It publishes nothing and leaves
    the series unchanged, except that an empty store still loads the available data.

    Returns one row per listed ticker with ``succeeded`` and its current ``stored_bars``, which are also reported as
    ``rows_saved`` if this run wrote any of them.
    """
    only = build_ticker_filter(get_listed_tickers(watchlists))
    return _ingest_run(
        feeds, store, only, ingest_requests(feeds.read("fetch_log")), as_of, run_seq
    )


def run_missed_ingests(feeds: Feeds, store: Store, watchlists: DataFrame) -> DataFrame:
    """Backfill the nightly runs missing from the store, in order, each using the requests made up to that run.

    A run succeeds if one of its own requests returned rows for a listed ticker. One scan of the deliveries summarizes
    the responses of all runs, so a failed run adds no further cost. A second scan stages the bars for all runs that
    need only a small fraction of them. Returns every nightly run so far with its ``succeeded_tickers``.
    """
    only = build_ticker_filter(get_listed_tickers(watchlists))
    requests = ingest_requests(feeds.read("fetch_log"))
    missed_runs = filter_newer_runs(
        feeds.read("nightly_runs"), store.ingest_nights.read()
    )
    first_missed_seq = missed_runs.agg(F.min("run_seq")).first()[0]
    if first_missed_seq is None:
        return store.ingest_nights.read()
    unprocessed = read_unprocessed_deliveries(
        feeds, store, only, requests, from_run=first_missed_seq
    )
    outlines = materialize(response_outlines(unprocessed, TRAINING_MONTHS))
    succeeded_tickers = materialize(
        answered_tickers(outlines, requests.join(missed_runs, "run_seq", "left_semi"))
    )
    success_counts = succeeded_tickers.groupBy("run_seq").agg(
        F.count("*").alias("succeeded_tickers")
    )
    run_summaries = materialize(
        missed_runs.select("run_seq", "run_date")
        .join(success_counts, "run_seq", "left")
        .fillna(0)
    )

    sorted_runs = sorted(run_summaries.collect())
    resume_seq = get_last_started_run(store)
    pending_runs = [
        run
        for run in sorted_runs
        if run.succeeded_tickers and (resume_seq is None or run.run_seq >= resume_seq)
    ]
    sizes = {run.run_seq: run.succeeded_tickers for run in pending_runs}
    with _stage_backlog(feeds, only, requests, outlines, sizes) as backlog:
        for run_seq, as_of, _ in pending_runs:
            requests_to_date, succeeded = requests.filter(
                F.col("run_seq") <= run_seq
            ), succeeded_tickers.filter(F.col("run_seq") == run_seq)
            _ingest_run(
                feeds, store, only, requests_to_date, as_of, run_seq, succeeded, backlog
            )
    if failed_runs := [run.run_seq for run in sorted_runs if not run.succeeded_tickers]:
        log.warning(
            "No ticker succeeded in %d nights, the last being run %d.",
            len(failed_runs),
            failed_runs[-1],
        )
    store.ingest_nights.append(run_summaries, format_run_name(sorted_runs[-1].run_seq))
    return store.ingest_nights.read()


def get_version_history(store: Store) -> DataFrame:
    """Return every series in each version published by the ingest, with its changes since the previous version."""
    return version_changes(
        store.snapshots.read().filter("version_no IS NOT NULL"),
        store.series.all_written(),
    )


def get_storage_history(store: Store) -> DataFrame:
    """Return the size of each version published by the ingest and how much of it was newly written."""
    return version_costs(
        store.snapshots.read().filter("version_no IS NOT NULL"),
        store.series.all_written(),
    )


def get_latest_version(store: Store) -> int:
    """Return the latest version number published by the ingest, or 0 if there is none."""
    return sum("-to-" not in commit.name for commit in store.snapshots.named("run-*"))


def diff_versions(store: Store, old_version: int, new_version: int) -> DataFrame:
    """Return the `diff_bars` changes from one published version to another. Version 0 is the empty store.

    Series with equal digests are excluded from the scans, and bars shared by both versions are dropped before the
    shuffle.
    """
    series = store.series
    commits = [
        _get_published_commit(store, version_no)
        for version_no in (old_version, new_version)
    ]
    changed_series = materialize(find_changed_series(*map(series.coverage, commits)))
    only = _build_symbol_filter(changed_series)

    def read_bars_to_compare(commit: Commit, kind: str) -> DataFrame:
        return select_bars_to_compare(
            series.bars(kind, only, commit),
            changed_series.filter(F.col("kind") == kind),
        )

    return diff_bars(
        *(
            DataFrame.union(
                *(read_bars_to_compare(commit, kind) for kind in SERIES_KINDS)
            )
            for commit in commits
        )
    )


def read_unprocessed_deliveries(
    feeds: Feeds,
    store: Store,
    only: TickerFilter,
    requests: DataFrame,
    from_run: int | None = None,
) -> DataFrame:
    """Read the selected tickers' rows that the store may not have processed. The result may contain duplicates.

    For known tickers, these are rows that belong to a new request or were delivered after the watermark. Only new
    tickers require searching the whole feed. All filters are pushed down to the scan. Requests from ``from_run``
    onward are treated as new even if the store has already processed them.
    """
    deliveries = feeds.read("price_bars")
    if not store.series.version():
        return only(deliveries)
    known_tickers = only(
        store.series.coverage()
        .filter("kind = 'ticker'")
        .withColumnRenamed("symbol", "ticker")
    )
    fetch_watermark, run_watermark, bar_watermark = known_tickers.agg(
        *map(F.min, FEED_WATERMARKS)
    ).first()
    is_new = (
        (F.col("fetch_id") > fetch_watermark)
        | (F.col("run_seq") > run_watermark)
        | (F.col("run_seq") >= from_run)
    )
    min_new_fetch_id, max_fetch_id = requests.agg(
        F.min(F.when(is_new, F.col("fetch_id"))), F.max("fetch_id")
    ).first()
    deliveries = deliveries.filter(F.col("fetch_id") <= max_fetch_id)
    recent_deliveries = only(
        deliveries.filter(
            (F.col("fetch_id") >= min_new_fetch_id) | (F.col("bar_id") > bar_watermark)
        )
    )
    return recent_deliveries.unionByName(
        build_ticker_filter(only.tickers.subtract(known_tickers.select("ticker")))(
            deliveries
        )
    )


def publish_past_versions(feeds: Feeds, store: Store) -> list[int]:
    """Publish a version for every run in the fetch log that had a response and is newer than the last published run.

    Each response is stored once, however many versions reference it. A version is only a manifest of stored series,
    written after the series themselves. Returns the new version numbers, at most one per nightly run.
    """
    responses = materialize(
        nightly_responses(feeds.read("price_bars"), feeds.read("fetch_log"))
    )
    unpublished = filter_newer_runs(responses, store.snapshots.read())
    versions = sorted(unpublished.agg(F.collect_set("run_seq")).first()[0])
    if versions:
        commit_name = f"{format_run_name(versions[0])}-to-{versions[-1]}"
        new_responses = filter_newer_runs(responses, store.past_series.read())
        store.past_series.append(
            response_series(feeds.read("price_bars"), new_responses), commit_name
        )
        store.snapshots.append(
            version_manifests(series_extents(store.past_series.read()), versions),
            commit_name,
        )
    return versions


def read_version_by_run(store: Store, run_seq: int) -> DataFrame:
    """Read the series exactly as published for ``run_seq``. Returns no rows if there is no such version."""
    if store.snapshots.has(format_run_name(run_seq)):
        return store.series.read(*store.series.named(format_run_name(run_seq)))
    manifest = store.snapshots.read().filter(F.col("run_seq") == run_seq)
    manifest_keys = manifest.selectExpr(*SERIES_KEY, "source_run_seq AS run_seq")
    series = store.past_series.read().filter(F.col("run_seq") <= run_seq)
    return series.join(
        with_lookup_join_hint(manifest_keys, "symbol"),
        [*SERIES_KEY, "run_seq"],
        "left_semi",
    ).select(*series.columns)


def read_version_by_number(store: Store, version_no: int) -> DataFrame:
    """Read a version published by the ingest, given its 1-based number. See `read_version_by_run`."""
    return read_version_by_run(store, _get_publishing_run(store, version_no))


def stored_market(
    feeds: Feeds, store: Store, period: Period, only: TickerFilter = all_tickers
) -> MarketData:
    """Return the stored series within the period, already partitioned by ticker, with the latest fundamentals."""
    in_period = period.has_date(F.col("bar_date"))
    return MarketData(
        store.series.bars("ticker", only)
        .filter(in_period)
        .withColumnRenamed("symbol", "ticker"),
        store.series.bars("macro").filter(in_period),
        get_latest_fundamentals(only(feeds.read("ticker_info"))),
    )


def merge_deliveries(deliveries: DataFrame, store: Store, num_batches: int = 3) -> None:
    """Upsert a backlog of deliveries into the bar table in ``num_batches`` batches, split by ``bar_id`` range.

    Each batch's commit is named after its range and the backlog's row count, so a restart skips completed batches.
    A batch writes only its own rows, into its tickers' buckets.
    """
    min_bar_id, max_bar_id, row_count = deliveries.agg(
        F.min("bar_id"), F.max("bar_id"), F.count("*")
    ).first()
    if not row_count:
        return
    stride = (max_bar_id - min_bar_id) // num_batches + 1
    for start in range(min_bar_id, max_bar_id + 1, stride):
        end = min(start + stride - 1, max_bar_id)
        batch = prepare_bar_batch(
            deliveries.filter(F.col("bar_id").between(start, end))
        )
        store.bars.append(batch, f"load-{start}-{end}-of-{row_count}")


@contextmanager
def _stage_backlog(
    feeds: Feeds,
    only: TickerFilter,
    requests: DataFrame,
    outlines: DataFrame,
    sizes: Mapping[int, int],
) -> Iterator[_Backlog]:
    """Stage small runs' rows in one scan if cheaper than a scan per run. ``sizes`` is the series count per run."""
    total_series = sum(sizes.values())
    small_runs = frozenset(
        run_seq for run_seq, size in sizes.items() if COPY_COST * size < total_series
    )
    staging_cost = total_series + COPY_COST * sum(
        sizes[run_seq] for run_seq in small_runs
    )
    rescan_cost = total_series * len(small_runs)
    if staging_cost >= rescan_cost:
        yield _Backlog(outlines)
        return
    rows_to_stage = requested_rows(
        only(feeds.read("price_bars")),
        requests.filter(F.col("run_seq").isin(*small_runs)),
    )
    with partitioned_copy(rows_to_stage, "run_seq") as staged_rows:
        yield _Backlog(outlines, small_runs, staged_rows)


def _ingest_run(
    feeds: Feeds,
    store: Store,
    only: TickerFilter,
    requests: DataFrame,
    as_of: date,
    run_seq: int,
    succeeded: DataFrame | None = None,
    backlog: _Backlog | None = None,
) -> DataFrame:
    """Ingest one nightly run. If given, ``succeeded`` lists the successful tickers and overrides the default check.

    With a ``backlog``, the deliveries are read only for data that the backlog does not contain.
    """
    begin_run(store, run_seq, as_of)
    commit_name = format_run_name(run_seq)
    period = Period.trailing(as_of, TRAINING_MONTHS)
    run_seq_col = F.lit(run_seq)
    if store.ingest_results.has(commit_name):
        return store.ingest_results.read_written(commit_name)

    if not store.series.has(commit_name):
        unprocessed = (
            read_unprocessed_deliveries(feeds, store, only, requests)
            if backlog is None
            else backlog.outlines
        )
        latest_responses = newest_responses(unprocessed, requests, period)
        plan = plan_refresh(
            only.tickers, store.series.coverage(), latest_responses, requests, period
        )
        if succeeded is not None:
            success_flags = succeeded.select("ticker", F.lit(True).alias("succeeded"))
            plan = (
                plan.drop("succeeded")
                .join(success_flags, "ticker", "left")
                .fillna({"succeeded": False})
            )
        plan = materialize(plan)
        if (
            succeeded is not None
            or not store.series.version()
            or not plan.filter("succeeded").isEmpty()
        ):
            _refresh_series(
                feeds,
                store,
                only,
                _with_high_water_marks(plan, requests),
                period,
                run_seq,
                backlog,
            )

    coverage = store.series.coverage().withColumn(
        "succeeded", F.col("succeeded") & F.lit(store.series.has(commit_name))
    )
    coverage = coverage.withColumns(
        {"source_run_seq": F.col("run_seq"), "run_seq": run_seq_col}
    )
    if coverage.filter("succeeded").isEmpty():
        log.warning(
            "No ticker succeeded in run %d, which publishes no version.", run_seq
        )
    else:
        version_no = get_latest_version(store) + 1
        store.snapshots.append(
            coverage.filter("bar_count > 0").withColumn(
                "version_no", F.lit(version_no)
            ),
            commit_name,
        )

    ticker_stats = coverage.filter("kind = 'ticker'").selectExpr(
        "symbol AS ticker",
        "succeeded",
        "IF(source_run_seq = run_seq, bar_count, 0) AS rows_saved",
        "bar_count AS stored_bars",
    )
    results = only.tickers.join(ticker_stats, "ticker", "left").fillna(0).fillna(False)
    store.ingest_results.append(results.withColumn("run_seq", run_seq_col), commit_name)
    return store.ingest_results.read_written(commit_name)


def _with_high_water_marks(plan: DataFrame, requests: DataFrame) -> DataFrame:
    sources = (requests, "fetch_id"), (requests, "run_seq"), (plan, "last_bar_id")
    watermarks = (
        F.coalesce(df.agg(F.max(column)).scalar(), F.lit(_NOTHING))
        for df, column in sources
    )
    return plan.withColumns(dict(zip(FEED_WATERMARKS, watermarks)))


def _refresh_series(
    feeds: Feeds,
    store: Store,
    only: TickerFilter,
    plan: DataFrame,
    period: Period,
    run_seq: int,
    backlog: _Backlog | None,
) -> None:
    """Rebuild the stale ticker series and the macro series, and write the bars that are missing from the store."""
    series = store.series
    coverage = store.series.coverage()
    write_count = store.series.version()
    trimmed_coverage = _trim_series_to_period(series, only, period)
    emptied_keys = plan.filter("is_emptied").selectExpr(
        "'ticker' AS kind", "ticker AS symbol"
    )
    retained_coverage = (
        materialize(trimmed_coverage.join(emptied_keys, SERIES_KEY, "left_anti"))
        if write_count
        else trimmed_coverage
    )

    macro_bars = get_daily_macro(feeds.read("macro_bars"), period).withColumn(
        "kind", F.lit("macro")
    )
    deliveries = only(feeds.read("price_bars"))
    stale_tickers = plan.filter("is_stale")
    ticker_bars = replacement_series(
        backlog.source_of(stale_tickers, deliveries) if backlog else deliveries,
        stale_tickers,
        period,
    )
    refreshed_bars = series.clustered(
        ticker_bars.unionByName(macro_bars, allowMissingColumns=True)
    )
    if write_count:
        # Cluster both sides; otherwise the join reshuffles the bars and every task writes to many buckets.
        bars_to_write = unstored_bars(
            refreshed_bars,
            series.clustered(retained_coverage),
            write_count + 1 - MAX_TAILS,
        )
    else:
        bars_to_write = refreshed_bars.withColumn("is_tail", F.lit(False))

    def build_coverage(written_bars: DataFrame) -> DataFrame:
        return next_coverage(
            coverage,
            plan,
            after_write(retained_coverage, written_bars, period, run_seq),
            period,
        )

    series.advance(format_run_name(run_seq), bars_to_write, build_coverage)


def _trim_series_to_period(
    series: SeriesTable, only: TickerFilter, period: Period
) -> DataFrame:
    """Trim the selected series' coverage to the period. Bars are read only where the metadata is insufficient."""
    coverage = series.coverage().filter("bar_count > 0")
    if not series.version():
        return after_expiry(coverage, period)
    coverage = only(coverage.filter("kind = 'ticker'"), "symbol").unionByName(
        coverage.filter("kind = 'macro'")
    )
    series_to_scan = coverage.filter(needs_reading(period)).select(
        *SERIES_KEY, *SERIES_WRITES, "run_seq"
    )
    derived_coverage = after_expiry(coverage.filter(~needs_reading(period)), period)
    symbol_filter = _build_symbol_filter(series_to_scan)
    if symbol_filter.literal == []:
        return derived_coverage
    return derived_coverage.unionByName(
        describe_series(series.read(only=symbol_filter), period).join(
            series_to_scan, SERIES_KEY
        )
    )


def _build_symbol_filter(series: DataFrame) -> TickerFilter:
    return build_ticker_filter(series.selectExpr("symbol AS ticker"))


def _get_publishing_run(store: Store, version_no: int) -> int | None:
    return (
        store.snapshots.read()
        .filter(F.col("version_no") == version_no)
        .agg(F.max("run_seq"))
        .first()[0]
    )


def _get_published_commit(store: Store, version_no: int) -> Commit:
    if not 0 <= version_no <= get_latest_version(store):
        raise ValueError(f"{store.folder} has no version {version_no}.")
    return (
        store.series.named(format_run_name(_get_publishing_run(store, version_no)))[0]
        if version_no
        else EMPTY
    )
