from datetime import date
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import TODAY, make_log_row
from tickgrove.operators.audit import with_error_metrics
from tickgrove.sources.log_csv import (
    get_latest_publication,
    publish_ledger_csv,
    publish_log_csv,
    read_ledger_csv,
    read_log_csv,
)


def test_log_order_is_preserved_across_files_and_splits(
    spark, make_feeds, tmp_path, set_conf, uncoalesced
):
    tickers = ["^A", " padded ", 'quo"te', "back\\slash", "", "null", "#1"]
    log_rows = [
        make_log_row(-3 * n, tickers[n % 7], TODAY, pred_1d=n / 7, pred_5d=None)
        for n in range(400)
    ]
    published_path = publish_log_csv(
        make_feeds(forecast_log=log_rows).read("forecast_log"), str(tmp_path)
    )
    files = sorted(Path(published_path).glob("*.csv"))
    assert len(files) > 1
    assert {path.read_text().splitlines()[0] for path in files} == {
        "date,ticker,current_price,pred_1d,pred_5d"
    }

    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    set_conf("spark.sql.files.openCostInBytes", "1")
    expected = [
        (n, TODAY, row["ticker"], 100, row["pred_1d"], None)
        for n, row in enumerate(reversed(log_rows), 1)
    ]
    assert sorted(read_log_csv(spark, published_path).collect()) == expected


def test_interrupted_publish_leaves_previous_ledger_readable(
    spark, odd, tmp_path, stop_before_commit
):
    ledger_df = with_error_metrics(odd.read("audit_ledger")).drop("run_seq")
    output_dir = str(tmp_path / "published")
    publish_ledger_csv(ledger_df, output_dir)
    stop_before_commit("published")
    with pytest.raises(InterruptedError):
        publish_ledger_csv(ledger_df.filter("ticker = 'FLAT'"), output_dir)
    assert_same_rows(
        read_ledger_csv(spark, get_latest_publication(spark, output_dir)), ledger_df
    )
