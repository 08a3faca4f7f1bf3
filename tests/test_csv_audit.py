"""Tests for auditing CSV files with differing schemas. All lines, including the malformed ones, are synthetic."""

import csv
import random
from datetime import date

import pytest

from tests.comparison import assert_same_rows, snapshot_files
from tests.made_up import TODAY, bar, make_df
from tests.plans import get_physical_plan
from tickgrove.cli import main
from tickgrove.operators import quoted_records
from tickgrove.operators.quoted_records import parse_csv_fields
from tickgrove.plans.csv_audit import run_csv_audit
from tickgrove.schemas import STRING
from tickgrove.sources.headed_csv import InvalidHeaderError, read_by_header

FILES = {
    "log/night-10.csv": "date,ticker,current_price,pred_1d,pred_5d\n2025-07-17,A,100,90,90\n2025-07-17,OLD,1,1,1\n",
    "log/night-9.csv": '\ufeffwhy,pred_1d,ticker,current_price,date\r\n"a, b",110,A,100,2025-07-17\r\n'
    ",50,A,100,2025-07-17\r\n\r\nwhy,pred_1d,ticker,current_price,date\r\n,,NULL,100,2025-07-11\r\n",
    "log/2024/night-8.csv": "ticker,date,current_price\nA,2025-07-17,#ERR\nA,2025-07-17\n,2025-07-17,1",
    "log/night-7.csv": "",
    "ledger/1.csv": 'Checked By,eval_id,mae_usd\n"Kim, ""the desk""",2025-07-17_OLD_1d,1e-3\n',
    "ledger/2.csv": "eval_id,direction_correct\n2025-07-17_OLD_1d,1\n2025-07-16_OLD_1d,1.0\n",
}


@pytest.fixture
def files(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, "utf-8")
    return tmp_path


@pytest.fixture
def feeds(make_feeds):
    return make_feeds(
        price_bars=[
            bar(ticker, date(2025, 7, 18), 105.0) for ticker in ("A", "NULL", "OLD")
        ]
    )


def test_matches_columns_by_name_and_rerun_is_idempotent(
    feeds, store, files, stop_before_commit
):
    stop_before_commit("audit_scorecards")
    with pytest.raises(InterruptedError):
        run_csv_audit(feeds, store, f"{files}/log", f"{files}/ledger", TODAY, 20)
    assert (
        run_csv_audit(
            feeds, store, f"{files}/log", f"{files}/ledger", TODAY, 20
        ).count()
        == 2
    )
    reasons = [
        row.reason for row in store.rejected_lines.read().orderBy("line_no").collect()
    ]
    assert reasons == ["bad current_price", "wrong number of fields", "bad ticker"]

    path_args = (
        f"--log-folder={files}/log",
        f"--ledger-folder={files}/ledger",
        f"--output={files}/published",
    )
    main(
        [
            "audit-csv",
            f"--feeds={feeds.folder}",
            f"--store={store.folder}",
            f"--as-of={TODAY}",
            "--run=21",
            *path_args,
        ]
    )
    part_files = files.glob("published/**/*.csv")
    published_rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    columns = "eval_id", "predicted_price", "mae_usd", "direction_correct", "Checked By"
    assert sorted([row[name] for name in columns] for row in published_rows) == [
        ["2025-07-11_NULL_5d", "", "", "0", ""],
        ["2025-07-16_OLD_1d", "", "", "1", ""],
        ["2025-07-17_A_1d", "110.0", "5.0", "1", ""],
        ["2025-07-17_OLD_1d", "", "0.001", "", 'Kim, "the desk"'],
    ]


@pytest.mark.parametrize(
    ("name", "header", "fault"),
    [
        ("ledger/3.csv", "ticker", "lacks eval_id"),
        ("log/3.csv", "date,ticker,current_price,date", "names a column"),
    ],
)
def test_invalid_header_raises_with_file_name_and_writes_nothing(
    feeds, store, files, name, header, fault
):
    (files / name).write_text(header)
    before = snapshot_files(store.folder)
    with pytest.raises(InvalidHeaderError, match=f"{name} {fault}"):
        run_csv_audit(feeds, store, f"{files}/log", f"{files}/ledger", TODAY, 1)
    assert snapshot_files(store.folder) == before


def test_field_parsing_matches_stdlib_csv_reader(spark):
    lines = [
        "a",
        ",",
        '"",""""',
        '"a,b",,c,',
        '5" disk, x ,"y"',
        '"' + 'ab""' * 20_000 + '",z',
    ]
    lines_df = make_df(spark, "line string", zip(lines))
    assert_same_rows(
        lines_df.select("line", parse_csv_fields(lines_df.line)),
        zip(lines, csv.reader(lines)),
    )


def test_multiline_fields_are_preserved_across_input_splits(
    spark, tmp_path, set_conf, uncoalesced
):
    set_conf("spark.sql.files.maxPartitionBytes", "1500")
    rng = random.Random(0)
    notes = ["".join(rng.choices('a,"\n', k=rng.randrange(6))) for _ in range(1200)]
    rows = [(notes.pop(), f"k{i}", notes.pop()) for i in range(600)]
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file).writerows([("first", "key", "second\nnote"), *rows])
    parsed_rows = (
        read_by_header(spark, str(tmp_path), dict(first=STRING, key=STRING), ["key"])
        .orderBy("line_no")
        .collect()
    )
    assert [
        (row.first or "", row.key, row.extra.get("second\nnote", ""))
        for row in parsed_rows
    ] == rows
    assert not any(row.reason for row in parsed_rows)


def test_unclosed_quote_rejects_only_its_own_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quoted_records, "MAX_RECORD_LINES", 3)
    records = [
        'a,"cut, short',
        "b,good",
        'c,"one\n\nthree"',
        'd,"cut, short',
        "e,good",
        "f,good",
        'g,5"',
        'h,"the, end',
    ]
    (tmp_path / "1.csv").write_text("\n".join(["key,note", *records]))
    (tmp_path / "2.csv").write_text('key,note\ni,7"')
    parsed_rows = (
        read_by_header(spark, str(tmp_path), dict(key=STRING, note=STRING), ["key"])
        .orderBy("line_no")
        .collect()
    )
    notes = {row.key: row.note for row in parsed_rows if not row.reason}
    assert notes == dict(b="good", c="one\n\nthree", e="good", f="good", g='5"', i='7"')
    assert [row.line[0] for row in parsed_rows if row.reason] == ["a", "d", "h"]


def test_filtering_does_not_reparse_lines(spark, tmp_path):
    (tmp_path / "1.csv").write_text('note,key\n"a, b",first\nno key,\n')
    valid_df = read_by_header(spark, str(tmp_path), dict(key=STRING), ["key"]).filter(
        "reason IS NULL"
    )
    assert "split(" not in get_physical_plan(valid_df)
    assert valid_df.select("key", "extra").collect() == [("first", {"note": "a, b"})]
