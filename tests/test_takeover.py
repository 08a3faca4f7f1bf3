"""Tests for importing forecast logs and ledgers from CSV. The malformed lines are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.comparison import assert_same_rows, snapshot_files
from tests.made_up import DIRTY_LEDGER_LINES, DIRTY_LOG_LINES
from tests.plans import get_physical_plan
from tickgrove.operators.record_lines import parse_ledger_lines
from tickgrove.plans.takeover import take_over_ledger, take_over_log
from tickgrove.sources.log_csv import read_lines

DAY = date(2025, 7, 17)


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(lines):
        path = tmp_path / f"{len(lines)}.csv"
        path.write_bytes("".join(f"{line or ''}\n" for line in lines).encode())
        return str(path)

    return write_csv


def get_rejection_reasons(store):
    return dict(store.rejected_lines.read().select("line_no", "reason").collect())


def test_log_import_is_idempotent_and_keeps_valid_lines_in_order(
    store, csv_file, stop_before_commit
):
    stop_before_commit("rejected_lines")
    with pytest.raises(InterruptedError):
        take_over_log(store, csv_file(DIRTY_LOG_LINES))
    for _ in range(2):
        take_over_log(store, csv_file(DIRTY_LOG_LINES))
    expected_rows = [
        (2, 0, DAY, "T", 100, 110, None),
        (4, 0, DAY, "T", 100, 90, 90),
        (11, 0, DAY, "NULL", -0.5, 0.5, 5),
    ]
    assert_same_rows(store.forecast_log.read(), expected_rows)
    expected_reasons = [
        "wrong number of fields",
        "bad date",
        "bad ticker",
        "bad current_price",
        "bad pred_1d",
        "bad pred_5d",
    ]
    assert get_rejection_reasons(store) == dict(enumerate(expected_reasons, 5))
    assert store.import_counts.read().collect() == [("forecast_log", 3, 0, 6, 4)]


def test_duplicate_key_check_does_not_reparse_lines(spark, csv_file):
    parsed_df = parse_ledger_lines(read_lines(spark, csv_file(DIRTY_LEDGER_LINES)))
    assert get_physical_plan(parsed_df).count("split(") <= 1


def test_only_valid_lines_count_as_duplicates_and_keyless_lines_are_quarantined(
    store, csv_file
):
    header, invalid_line, valid_line, *_ = DIRTY_LEDGER_LINES
    keyless_line = valid_line.removeprefix("2025-07-17_T_1d")
    take_over_ledger(
        store,
        csv_file(
            [
                None,
                invalid_line,
                valid_line,
                keyless_line,
                valid_line,
                invalid_line,
                keyless_line,
                header,
                valid_line,
                "",
            ]
        ),
    )
    assert store.ledger.read().select("eval_id", "line_no", "repeats").collect() == [
        ("2025-07-17_T_1d", 3, 2)
    ]
    lines_by_reason = {
        "bad actual_price": (2, 6),
        "bad eval_id": (4, 7),
        "repeated": (5, 9),
    }
    assert get_rejection_reasons(store) == {
        line_no: reason
        for reason, line_nos in lines_by_reason.items()
        for line_no in line_nos
    }
    assert store.import_counts.read().collect() == [("ledger", 1, 2, 4, 3)]


def test_empty_ledger_file_imports_no_rows(store, csv_file):
    take_over_ledger(store, csv_file([]))
    assert store.ledger.read().isEmpty()
    assert store.import_counts.read().collect() == [("ledger", 0, 0, 0, 0)]


@pytest.mark.parametrize("take_over", [take_over_log, take_over_ledger])
def test_missing_or_unreadable_file_leaves_store_unchanged(store, tmp_path, take_over):
    take_over(store, str(tmp_path / "missing.csv"))
    Path(tmp_path, "damaged.csv.gz").write_text("not compressed")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        take_over(store, str(tmp_path / "damaged.csv.gz"))
    assert snapshot_files(store.folder) == {}
