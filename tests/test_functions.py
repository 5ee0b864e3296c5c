import calendar
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.functions import clock, money, text
from orderloom.sources.literals import create_literal_df
from tests.compare import collect_rows


def evaluate(spark, schema, input_rows, expression):
    """Evaluate a column expression on each input row and return the values."""
    return [
        value
        for (value,) in collect_rows(
            create_literal_df(spark, input_rows, schema), expression
        )
    ]


def test_hours_crossed_counts_hour_boundaries(spark):
    cases = {
        (datetime(2014, 6, 30, 10, 59), datetime(2014, 6, 30, 11, 1)): 1,
        (datetime(2014, 6, 30, 10), datetime(2014, 6, 30, 10, 59)): 0,
        (datetime(2014, 6, 30, 15, 30), datetime(2014, 6, 30, 12)): -3,
        (datetime(2014, 3, 8, 12), datetime(2014, 3, 9, 12)): 24,
    }
    hours_expr = clock.hours_crossed(F.col("a"), F.col("b"))
    assert evaluate(
        spark, "a timestamp_ntz, b timestamp_ntz", cases, hours_expr
    ) == list(cases.values())


def test_epoch_micros_are_exact_and_ignore_daylight_saving(spark):
    timestamps = [
        datetime(2014, 3, 9, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime.max,
    ]
    expected = [
        (timestamp - datetime(1970, 1, 1)) // clock.MICROSECOND
        for timestamp in timestamps
    ]
    assert (
        evaluate(
            spark, "a timestamp_ntz", list(zip(timestamps)), clock.epoch_micros("a")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("as_of", "first_weekday", "start"),
    [
        (datetime(2014, 7, 1, 12), calendar.SUNDAY, date(2014, 6, 29)),
        (datetime(2014, 6, 29), calendar.SUNDAY, date(2014, 6, 29)),
        (datetime(2014, 6, 29, 8), calendar.MONDAY, date(2014, 6, 23)),
    ],
)
def test_week_to_date_starts_at_midnight_on_first_weekday(as_of, first_weekday, start):
    assert clock.Period.week_to_date(
        as_of, first_weekday
    ).start == datetime.fromisoformat(start.isoformat())


def test_load_time_defaults_to_now_in_utc():
    assert abs(
        clock.resolve_load_time(None).replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=1)


def test_mean_rate_is_rounded_once_and_half_away_from_zero(spark):
    cases = {
        ("1249.996", "100000"): "0.012",
        ("1250", "100000"): "0.013",
        ("-1250", "100000"): "-0.013",
        ("-1250", "-100000"): "0.013",
        ("-0.0000001", "1"): "0",
        ("5", "0"): "0",
        ("-50", "0.0001"): "-500000",
        ("-1E24", "0.0003"): "-3333333333333333333333333333.333",
    }
    inputs = [tuple(map(Decimal, case)) for case in cases]
    rates = evaluate(
        spark,
        "a decimal(38,7), b decimal(38,4)",
        inputs,
        money.mean_rate(F.col("a"), F.col("b")),
    )
    assert rates == [Decimal(rate) for rate in cases.values()]


def test_net_amount_is_exact_for_boundary_values(spark):
    cases = {
        (1, "0.0001", "0.5"): "0.0001",
        (-1, "0.0001", "9.9999"): "-0.0001",
        (
            2**31 - 1,
            "999999999999999.9999",
            "-9.9999",
        ): "23622105368635299997637789.4631",
    }
    inputs = [
        (quantity, Decimal(price), Decimal(discount))
        for quantity, price, discount in cases
    ]
    schema = "order_qty int, unit_price decimal(19,4), unit_price_discount decimal(5,4)"
    assert evaluate(spark, schema, inputs, money.net_amount()) == [
        Decimal(net) for net in cases.values()
    ]


@pytest.mark.parametrize(
    ("pattern", "matches"),
    [
        ("black", [True, False, False]),
        ("b_ack%y", [True, False, False]),
        ("\\", [False, True, False]),
    ],
)
def test_patterns_ignore_case_and_have_no_escape_character(spark, pattern, matches):
    codes = [("BlackFriday",), ("a\\b",), ("50%",)]
    assert (
        evaluate(
            spark, "code string", codes, text.contains_pattern(F.col("code"), pattern)
        )
        == matches
    )
