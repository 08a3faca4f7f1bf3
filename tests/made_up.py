"""Builders for small test feeds. All tickers, prices, payloads and corrupt files here are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickgrove.schemas import EVALUATION, FEEDS

TODAY = date(2025, 7, 18)
HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits"

DIRTY_LOG_LINES = [
    "\ufeffdate,ticker,current_price,pred_1d,pred_5d\r",
    "2025-07-17,T,100,1.1e2,\r",
    None,
    "2025-07-17,T,100,90,90",
    "2025-07-17,T,10",
    "2025-02-30,T,1,1,1",
    "2025-07-17,,1,1,1",
    "2025-07-17,T,,1,1",
    "2025-07-17,T,1,NaN,1",
    "2025-07-17,T,1,1,1e999",
    "\ufeff2025-07-17,NULL,-0.5,.5,5.",
    "date,ticker,current_price,pred_1d,pred_5d",
    "",
]
DIRTY_LEDGER_LINES = [
    ",".join(EVALUATION),
    "2025-07-17_T_1d,2025-07-17,2025-07-18,T,1d,100,110,#ERR,1,1,1",
    "2025-07-17_T_1d,2025-07-17,2025-07-18,T,1d,100,110,,7,7,1.0\r",
    "2025-07-17_T_1d,2025-07-17,2025-07-18,T,1d,100,90,95,5,5,0",
    "2025-07-17_T_5d,2025-07-17,2025-07-24,t,5d,1,1,1,1,1,1",
    "2025-07-17_T_2d,2025-07-17,2025-07-21,T,2d,1,1,1,1,1,1",
    "2025-07-17_T_5d,2025-07-17,2025-07-24,T,5d,1,1,1,1,1,2e10",
    "<<<<<<< HEAD",
]

_file_counter = count(1)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so that no Python workers are needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def write_feeds(folder: Path, **tables: list[dict]) -> str:
    for name in FEEDS:
        append_to_feed(folder, name, tables.get(name, []))
    return str(folder)


def append_to_feed(folder: str | Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a feed, using an atomic rename so a running stream never reads a partial file."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(FEEDS[name])),
        table_dir / "_unfinished",
    )
    (table_dir / "_unfinished").rename(part_path)


def last_weekdays(num_days: int, end_date: date = TODAY) -> list[date]:
    days = (end_date - timedelta(days_ago) for days_ago in range(2 * num_days + 7))
    return [day for day in days if day.weekday() < 5][:num_days][::-1]


def midnight(day: date, utc_offset: int = -4) -> datetime:
    return datetime.combine(day, time(), timezone(timedelta(hours=utc_offset)))


def bar(ticker: str, day: date, close: float | None, **overrides) -> dict:
    """Build a raw price bar with an auto-incrementing ``bar_id``, making it newer than all previous bars."""
    prices = dict(
        open_price=close, high_price=close, low_price=close, close_price=close
    )
    defaults = dict(fetch_id=1, volume=1000, dividends=0.0, stock_splits=0.0)
    return (
        dict(
            bar_id=next(_file_counter),
            ticker=ticker,
            bar_ts=midnight(day),
            **prices,
            **defaults,
        )
        | overrides
    )


def make_price_bars(
    ticker: str, days: Sequence[date], utc_offset: int = -4, **overrides
) -> list[dict]:
    """Generate bars where high volume precedes a price rise, giving models a signal to learn."""
    rng = random.Random(ticker)
    close = 100.0
    volume = 0
    rows = []
    for day in days:
        open_price = close * rng.uniform(0.998, 1.002)
        close *= 1 + (0.01 if volume > 1500 else -0.01) + rng.gauss(0, 0.002)
        volume = rng.randrange(1000, 2000)
        low, high = sorted([open_price, close])
        prices = dict(open_price=open_price, high_price=high + 1, low_price=low - 1)
        rows.append(
            bar(
                ticker,
                day,
                close,
                bar_ts=midnight(day, utc_offset),
                volume=volume,
                **prices,
            )
            | overrides
        )
    return rows


def make_macro_bars(
    days: Sequence[date], symbols: Sequence[str] = ("SP500", "VIX")
) -> list[dict]:
    return [
        row | {"symbol": symbol}
        for symbol in symbols
        for row in make_price_bars(symbol, days)
    ]


def fetch(
    fetch_id: int,
    ticker: str,
    span: str = "5y",
    run_seq: int | None = 1,
    day: date = date(2025, 7, 1),
) -> dict:
    return dict(
        fetch_id=fetch_id,
        ticker=ticker,
        span=span,
        run_seq=run_seq,
        fetched_at=midnight(day, 0),
    )


def make_log_row(
    log_id: int,
    ticker: str,
    day: date,
    pred_1d=110.0,
    pred_5d=90.0,
    current_price=100.0,
    run_seq: int = 1,
) -> dict:
    prices = dict(current_price=current_price, pred_1d=pred_1d, pred_5d=pred_5d)
    return dict(
        log_id=log_id, run_seq=run_seq, prediction_date=day, ticker=ticker, **prices
    )


def make_dirty_feeds() -> dict[str, list[dict]]:
    """Build a small version of every feed table, covering each kind of data quality issue it may contain."""
    rng = random.Random(7)
    price_bars, fetch_log = _make_dirty_prices(rng)
    forecast_log, audit_ledger = _make_dirty_log_and_ledger(rng)
    macro_bars = make_macro_bars(last_weekdays(330), ["SP500", "VIX", "vix"])
    macro_bars = [
        row
        for row in macro_bars
        if (row["symbol"], row["bar_ts"].date()) != ("VIX", date(2025, 4, 16))
    ]
    macro_bars += [
        macro_bars[270],
        *make_macro_bars([date(2020, 7, 17), date(2025, 7, 21)]),
    ]
    macro_bars += [
        macro_bars[265] | {"bar_id": next(_file_counter), "close_price": math.nan}
    ]
    payloads = [
        ("AAPL", '{"trailingEps": 2, "revenuePerShare": 8.5, "revenueGrowth": 0.1}'),
        ("AAPL", "Too many requests"),
        ("AAPL", '{"trailingEps": -4, "revenuePerShare": 0, "revenueGrowth": 4e-05}'),
        (
            "^IDX",
            '{"trailingEps": "Infinity", "revenuePerShare": null, "old": {"revenueGrowth": 3}}',
        ),
        ("A=F", '{"trailingEps": 5}'),
        ("A=F", '{"trailingEps": 5, "name": "cut o'),
        ("FUND", None),
        ("NOBARS", "[1, 2]"),
    ]
    ticker_info = [
        dict(
            info_id=info_id,
            ticker=ticker,
            fetched_at=midnight(TODAY - timedelta(rng.randrange(90)), 9),
            payload=text,
        )
        for info_id, (ticker, text) in enumerate(payloads)
    ]
    specs = [None, "", " ,\t,", "AAPL,\xa0^IDX ,,AAPL,\naapl,NOBARS"]
    specs += ["A=F,EDGE,SHORT,FUND\u3000,FLAT,.EAST,_GAP,SP500,GONE"]
    bodies = [
        None,
        "",
        " \n\u2003\n",
        "one\r\ntwo\r\n",
        "й😀" * 2500 + "\nafter",
        "\xa0" + ("x" * 1999 + "\n") * 5,
    ]
    return dict(
        price_bars=price_bars,
        fetch_log=fetch_log,
        macro_bars=macro_bars,
        history_files=_make_dirty_files(),
        forecast_log_lines=_to_line_rows(DIRTY_LOG_LINES),
        audit_ledger_lines=_to_line_rows(DIRTY_LEDGER_LINES),
        ticker_info=ticker_info + ticker_info[:3],
        watchlists=[
            dict(list_id=list_id, ticker_spec=spec)
            for list_id, spec in enumerate(specs)
        ],
        nightly_runs=[
            dict(
                run_seq=run_seq,
                run_date=TODAY - timedelta(days_ago),
                started_at=midnight(TODAY - timedelta(days_ago)),
            )
            for run_seq, days_ago in [
                (1, 70),
                (2, 48),
                (4, 30),
                (5, 18),
                (6, 18),
                (7, 5),
                (8, 0),
            ]
        ],
        forecast_log=forecast_log,
        audit_ledger=audit_ledger,
        forest_trees=_make_dirty_trees(),
        report_texts=[
            dict(report_id=report_id, run_seq=1, body=body)
            for report_id, body in enumerate(bodies)
        ],
    )


def make_price_file(file_id: int, symbol: str, bars: Sequence[dict]) -> dict:
    fields = (
        "bar_ts",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
    )
    text = "\n".join(
        [HEADER, *(",".join(str(row[name]) for name in fields) for row in bars)]
    )
    return dict(
        file_id=file_id,
        file_name=f"{symbol}_history.csv",
        landed_at=midnight(TODAY),
        csv_text=text,
    )


def _to_line_rows(lines: Sequence[str | None]) -> list[dict]:
    return [dict(line_id=3 * i, line=line) for i, line in enumerate(lines)][::-1]


def _make_dirty_prices(rng: random.Random) -> tuple[list[dict], list[dict]]:
    days = last_weekdays(300)
    responses = [
        (fetch(1, "AAPL"), make_price_bars("AAPL", [date(2020, 7, 18), *days])),
        (fetch(2, "^IDX"), make_price_bars("^IDX", days, volume=2**33 + 1)),
        (fetch(3, "A=F", run_seq=4), make_price_bars("A=F", days[:-30])),
        (fetch(4, "A=F", run_seq=2), make_price_bars("A=F", days[10:-20])),
        (fetch(5, "EDGE", run_seq=2), make_price_bars("EDGE", days[-225:])),
        (fetch(6, "SHORT", run_seq=None), make_price_bars("SHORT", days[-224:])),
        (
            fetch(7, "FUND"),
            make_price_bars("FUND", days[:-2], capital_gains=0.0)
            + make_price_bars("FUND", days[-2:]),
        ),
        (fetch(8, "FLAT"), [bar("FLAT", day, 8.0) for day in days]),
        (fetch(9, ".EAST"), make_price_bars(".EAST", days, utc_offset=9)),
        (
            fetch(10, "_GAP"),
            make_price_bars(
                "_GAP",
                [*days[-40:-30], date(2025, 6, 14), *days[-20:-9], date(2025, 7, 21)],
            ),
        ),
        (fetch(11, "SP500"), make_price_bars("SP500", days[-3:])),
        (fetch(12, "AAPL", run_seq=5), []),
        (fetch(13, "AAPL", "2y", None), make_price_bars("AAPL", days[:-10])),
        (fetch(14, "AAPL", "2y", None), make_price_bars("AAPL", days[:50])),
        (fetch(15, "aapl", "2y", None), make_price_bars("aapl", days[-210:])),
        (fetch(16, "NOBARS", "2y", None), []),
    ]
    dirty_bars = [
        bar("AAPL", days[3], -5.0, high_price=-7.0),
        bar("AAPL", days[-15], 0.0, volume=0),
        bar(
            "AAPL",
            days[-1],
            101.0,
            bar_ts=midnight(days[-1]) + timedelta(hours=15),
            dividends=math.nan,
        ),
        bar("^IDX", days[-8], None),
        bar("^IDX", days[-8], 97.0),
        bar("^IDX", days[-2], math.nan, volume=None),
        bar("A=F", days[20], 93.0),
        bar("FLAT", days[5], 8.0),
        *(
            bar("FLAT", day, 8.0, dividends=0.5, stock_splits=-1.0)
            for day in days[-35:-28]
        ),
        *(bar("FLAT", day, 8.0, stock_splits=2.0) for day in days[-28:-20]),
        bar("_GAP", days[-5], 50.0),
    ]
    responses.append((fetch(17, "AAPL", "1mo", 8, TODAY), dirty_bars))
    rows = [
        row | {"fetch_id": request["fetch_id"]}
        for request, response in responses
        for row in response
    ]
    rows += [bar("UNASKED", days[-1], 3.0, fetch_id=99), *rng.sample(rows, 200)]
    rng.shuffle(rows)
    return rows, [request for request, _ in responses]


def _make_dirty_log_and_ledger(rng: random.Random) -> tuple[list[dict], list[dict]]:
    entries = [
        (ticker, TODAY - timedelta(days_ago))
        for days_ago in range(50, -1, -1)
        for ticker in ("AAPL", "AAPL", "^IDX", "FLAT", "_GAP", "NOBARS")
        if rng.random() < 0.8
    ]
    log, ledger = [], {}
    for i, (ticker, day) in enumerate(entries):
        current_price = rng.choice([8.0, 100.0, 100.0, 100.0, 0.0])
        candidates = [None, current_price, *(rng.uniform(80, 120) for _ in range(4))]
        run_seq = 1 + 7 * i // len(entries)
        log.append(
            make_log_row(
                7 * i, ticker, day, *rng.sample(candidates, 2), current_price, run_seq
            )
        )
        if day < date(2025, 6, 26) and rng.random() < 0.4:
            eval_id = f"{day}_{ticker}_1d"
            dates = dict(
                prediction_date=day,
                target_date=day + timedelta({4: 3, 5: 2}.get(day.weekday(), 1)),
            )
            prices = dict(
                current_price=current_price,
                predicted_price=rng.choice(candidates),
                actual_price=rng.choice(candidates),
            )
            ledger[eval_id] = dict(
                eval_id=eval_id,
                ticker=ticker,
                horizon="1d",
                run_seq=rng.choice([2, 3]),
                **dates,
                **prices,
            )
    return log, list(ledger.values())


def _make_dirty_files() -> list[dict]:
    def csv_line(
        day: int, values: str = "1,2,0.5,1.5,900.0", offset: str = "-04:00"
    ) -> str:
        return f"2025-06-{day:02d} 00:00:00{offset},{values}"

    mixed_lines = [
        csv_line(2),
        "",
        csv_line(3, ",+2.,.5,-1e2,1.9e1,x"),
        HEADER,
        csv_line(31),
        csv_line(2, "1,2,3,4,5"),
        csv_line(4, "1,2,3"),
    ]
    mixed_lines += [csv_line(5, "1, 2,3,4,5"), csv_line(6, "1,2,3,NaN,5")]
    files = [
        ("AAPL_history.csv", "\n".join([HEADER, csv_line(9), csv_line(10)])),
        ("AAPL_history.csv", "\r\n".join(["\ufeff" + HEADER, *mixed_lines, ""])),
        ("AAPL_history.csv", "<html>\n<body>Try later</body>\n"),
        (
            "^A B+%_history.csv",
            "\n".join([csv_line(2), csv_line(3, offset="+09:00"), csv_line(4, ",,,,")]),
        ),
        ("_GAP_history.csv", "\n".join([HEADER, csv_line(2)])),
        (
            "SP500_history.csv",
            "\n".join(
                [
                    HEADER,
                    csv_line(2),
                    csv_line(3, "1,1,1,0,1"),
                    csv_line(4),
                    csv_line(9, "1,1,1,3,1"),
                ]
            ),
        ),
        ("VIX_history.csv", "\n".join([HEADER, csv_line(3), csv_line(5, "1,1,1,,1")])),
        ("NULL_history.csv", None),
        ("BARE_history.csv", HEADER),
        ("AAPL_HISTORY.CSV", "\n".join([HEADER, csv_line(2)])),
        ("../" + "й" * 200 + ".txt", "hello"),
    ]
    return [
        dict(file_id=file_id, file_name=name, landed_at=midnight(TODAY), csv_text=text)
        for file_id, (name, text) in enumerate(files, 8)
    ]


def _make_dirty_trees() -> list[dict]:
    def make_tree(seed: int) -> dict:
        """Build a tree that splits on weekday and then volume, with child nodes listed before their parent."""
        rng = random.Random(seed)
        return dict(
            feature=[9, -1, -1, -1, 1],
            threshold=[float(seed % 5), 0.0, 0.0, 0.0, rng.choice([1500.0, 2.0**33])],
            left_child=[4, -1, -1, -1, 2],
            right_child=[3, -1, -1, -1, 1],
            value_1d=[rng.gauss(0, 0.01) for _ in range(5)],
            value_5d=[rng.gauss(0, 0.02) for _ in range(5)],
        )

    single_node_tree = dict(
        feature=[-1],
        threshold=[0.0],
        left_child=[-1],
        right_child=[-1],
        value_1d=[0.0],
        value_5d=[0.1],
    )
    forest = [make_tree(seed) for seed in range(11)]
    models = [
        ("AAPL", 1, forest),
        ("AAPL", 3, forest[:2]),
        ("AAPL", 5, forest[::-1]),
        ("^IDX", 4, forest[3:] + [single_node_tree]),
        ("FLAT", 2, [single_node_tree]),
        ("FUND", 6, forest[:3]),
        ("SHORT", 7, forest[:4]),
        ("NOBARS", 7, forest[:1]),
    ]
    return [
        dict(ticker=ticker, run_seq=run_seq, tree_id=tree_id, **node_arrays)
        for ticker, run_seq, trees in models
        for tree_id, node_arrays in enumerate(trees)
    ]
