import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.made_up import make_df, midnight
from tickgrove.functions.accuracy import (
    direction_correct,
    percent_error,
    price_error,
    trend,
)
from tickgrove.functions.arithmetic import reproducible_sum
from tickgrove.functions.dates import Period, add_business_days, day_label, utc_date
from tickgrove.functions.text import WHITE_SPACE, format_fixed, split_into_messages


def values(spark, schema, rows, column):
    return [row[0] for row in make_df(spark, schema, rows).select(column).collect()]


def test_utc_date_of_local_midnight_east_of_utc_is_previous_day(spark):
    timestamps = [
        (midnight(day, offset),)
        for day in (date(2024, 3, 11), date(1969, 5, 2))
        for offset in (-4, 0, 9)
    ]
    assert [
        day.day for day in values(spark, "at timestamp", timestamps, utc_date("at"))
    ] == [11, 11, 10, 2, 2, 1]


@pytest.mark.parametrize("count", [1, 2, 5, 13])
def test_add_business_days_matches_calendar_iteration(spark, count):
    start_dates = [date(2023, 12, 25) + timedelta(n) for n in range(14)]
    following_days = [
        [start + timedelta(n) for n in range(1, 30)] for start in start_dates
    ]
    expected = [
        [day for day in days if day.weekday() < 5][count - 1] for days in following_days
    ]
    assert (
        values(
            spark,
            "day date",
            [(day,) for day in start_dates],
            add_business_days(F.col("day"), count),
        )
        == expected
    )


@pytest.mark.parametrize(
    ("as_of", "months", "after"),
    [
        (date(2025, 7, 18), 60, date(2020, 7, 18)),
        (date(2025, 3, 31), 1, date(2025, 2, 28)),
        (date(2025, 1, 15), 1, date(2024, 12, 15)),
        (date(2024, 2, 29), 24, date(2022, 2, 28)),
    ],
)
def test_trailing_period_start_is_clamped_to_month_end(as_of, months, after):
    assert Period.trailing(as_of, months) == Period(after, as_of)


def test_period_excludes_start_date_and_includes_end_date(spark):
    period = Period(date(2025, 6, 18), date(2025, 7, 18))
    epsilon = timedelta(microseconds=1)
    boundaries = [midnight(date(2025, 6, 19), 0), midnight(date(2025, 7, 19), 0)]
    timestamps = [
        (boundary - offset,)
        for boundary in boundaries
        for offset in (epsilon, timedelta())
    ]
    for in_period in (period.has_instant(F.col("at")), period.has_date(utc_date("at"))):
        assert values(spark, "at timestamp", timestamps, in_period) == [
            False,
            True,
            True,
            False,
        ]


def test_day_label(spark):
    days = [(date(2025, 7, 4),), (date(2025, 7, 21),)]
    assert values(spark, "day date", days, day_label(F.col("day"))) == [
        "П'ятниця (04.07)",
        "Понеділок (21.07)",
    ]


def test_forecast_accuracy_metrics(spark):
    prices = [
        (100, 110, 125),
        (100, 100, 100),
        (100, 100, 101),
        (100, None, 100),
        (100, 90, 0),
    ]
    current, predicted, actual = map(F.col, "cpa")
    errors = price_error(actual, predicted), percent_error(actual, predicted)
    metrics = F.struct(
        *errors,
        direction_correct(current, predicted, actual),
        trend(predicted, current),
    )
    assert values(spark, "c double, p double, a double", prices, metrics) == [
        (15, 12, 1, "up"),
        (0, 0, 1, "down"),
        (1, 100 / 101, 0, "down"),
        (None, None, 1, "down"),
        (90, None, 1, "down"),
    ]


def test_format_fixed_matches_python_rounding(spark):
    amounts = [0.125, 0.375, 2.675, 1234567.891, -0.001, 0.5, 1e-9]
    formatted = values(
        spark, "x double", [(amount,) for amount in amounts], format_fixed("x")
    )
    assert formatted == [f"{amount:.2f}" for amount in amounts]


def test_reproducible_sum_ignores_order_and_partitioning(spark):
    rng = random.Random(0)
    returns = [rng.gauss(0, 10 ** rng.randint(-6, 1)) for _ in range(500)]
    shuffled = [
        (order, value)
        for order in range(10)
        for value in rng.sample(returns, len(returns))
    ]
    sums = (
        make_df(spark, "order int, x double", shuffled)
        .groupBy("order")
        .agg(reproducible_sum(F.col("x")))
        .collect()
    )
    assert len({row[1] for row in sums}) == 1
    assert sums[0][1] == pytest.approx(sum(returns), rel=1e-13)


def reference_message_chunks(text: str, limit: int) -> list[str]:
    groups = [[]]
    for line in text.split("\n"):
        if sum(len(chunk_line) + 1 for chunk_line in [*groups[-1], line]) > limit:
            groups.append([])
        groups[-1].append(line)
    return list(filter(None, ("\n".join(group).strip(WHITE_SPACE) for group in groups)))


@pytest.mark.parametrize("limit", [1, 4, 10])
def test_split_into_messages_matches_greedy_line_packing(spark, limit):
    rng = random.Random(limit)
    texts = [
        "".join(rng.choices("ab😀й\u0301 \xa0\r\u2028\n\n\n", k=rng.randrange(60)))
        for _ in range(300)
    ]
    chunks = values(
        spark,
        "text string",
        [(text,) for text in texts],
        split_into_messages(F.col("text"), limit),
    )
    assert chunks == [reference_message_chunks(text, limit) for text in texts]


def test_split_into_messages_measures_mixed_width_text_in_code_points(spark):
    text = "a😀" * 999 + "\n" + "😀a" * 1000 + "\nnext\n" + "b😀" * 60_000
    (chunks,) = values(
        spark, "text string", [(text,)], split_into_messages(F.col("text"))
    )
    assert [len(chunk) for chunk in chunks] == [3999, 4, 120_000]
