import pytest

from tests.comparison import assert_same_rows
from tickgrove.cli import main
from tickgrove.schemas import EVALUATION, LOG_ENTRY
from tickgrove.sources.store import Store


@pytest.fixture
def run(spark, odd_dir):
    """Run a CLI command with options passed as keyword arguments. ``night=True`` sets ``--feeds`` and ``--as-of``."""

    def run_command(*args, night=False, **options):
        options |= {"feeds": odd_dir, "as_of": "2025-07-18"} if night else {}
        main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )

    return run_command


def test_nightly_run_round_trips_between_stores_via_csv(
    spark, odd_dir, tmp_path, run, capsys
):
    source = Store(spark, str(tmp_path / "a"))
    target = Store(spark, str(tmp_path / "b"))
    csv_dir = tmp_path / "csv"
    run("import-records", feeds=odd_dir, store=source.folder)
    run("nightly", night=True, store=source.folder, run=9, tickers="^IDX, .EAST")
    assert ".EAST" in capsys.readouterr().out

    run("export-csv", store=source.folder, output=csv_dir)
    (log_csv,), (ledger_csv,) = csv_dir.glob("forecast_log/data/*/*"), csv_dir.glob(
        "ledger/data/*/*"
    )
    run("import-csv", store=target.folder, log_csv=log_csv, ledger_csv=ledger_csv)
    logs = [
        store.forecast_log.read().orderBy("log_id").select(*LOG_ENTRY).collect()
        for store in (source, target)
    ]
    assert logs[0] == logs[1]
    assert_same_rows(
        *(store.ledger.read().select(*EVALUATION) for store in (source, target))
    )

    run("import-files", folder=csv_dir / "prices", store=target.folder, run=9)
    run(
        "train",
        night=True,
        store=target.folder,
        run=9,
        tickers="^IDX,.EAST",
        prices="files",
    )
    assert_same_rows(target.training_results.read(), source.training_results.read())


def test_query_writes_parquet_output(spark, tmp_path, run):
    run("query", "horizon_scorecard", night=True, output=tmp_path / "result")
    assert sorted(
        row.horizon for row in spark.read.parquet(str(tmp_path / "result")).collect()
    ) == ["1d", "5d"]


def test_watch_bars_stops_after_processing_available_data(odd, store, run):
    run("watch-bars", feeds=odd.folder, store=store.folder)
    assert store.bars.read().count() == odd.market().bars.count()


def test_job_requires_as_of_date(run, capsys):
    with pytest.raises(SystemExit):
        run("audit", feeds="in", store="out", run=1)
    assert "--as-of" in capsys.readouterr().err
