"""Tests for column expressions against plain Python results. Malformed inputs are synthetic."""

import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from claimforge.functions import dates, money, text
from claimforge.schema import BIGINT, DOUBLE
from claimforge.session import settings, create_small_df
from tests.datasets import csv_record


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_small_df(spark, zip(values), f"value {data_type}")
    return [result for (result,) in df.select(expression(col("value"))).collect()]


@pytest.mark.parametrize("places", [2, 4])
def test_round_half_up_matches_decimal_rounding_of_float_repr(spark, places):
    rng = random.Random(1)
    ties = [
        (10 * rng.randint(-(10**9), 10**9) + 5) / 10 ** (places + 1)
        for _ in range(2000)
    ]
    products = [
        rng.randint(1, 999) / 2 * round(rng.uniform(0, 99), 2) for _ in range(2000)
    ]
    values = [
        1.005,
        12.5 * 0.01,
        11.5 * 0.35,
        -1e-9,
        123456789012345.67,
        *ties,
        *products,
    ]
    unit = Decimal(1).scaleb(-places)
    expected = [
        float(Decimal(repr(value)).quantize(unit, ROUND_HALF_UP)) for value in values
    ]
    assert (
        evaluate(spark, lambda v: money.round_half_up(v, places), values, "double")
        == expected
    )


def test_sum_money_preserves_cent_precision(spark):
    amounts_df = create_small_df(
        spark, zip([1e16, *[0.01] * 100, -1e16, None]), "amount double"
    )
    assert amounts_df.agg(money.sum_money("amount")).first()[0] == Decimal("1.00")


@pytest.mark.parametrize(
    ("data_type", "good", "garbled"),
    [
        (BIGINT, {"007": 7, "-3": -3, "9" * 18: 10**18 - 1}, ["17.5"]),
        (DOUBLE, {"007": 7.0, "-0.25": -0.25}, ["7.", ".5"]),
    ],
)
def test_parse_as_accepts_only_plain_numeric_strings(spark, data_type, good, garbled):
    garbled = [
        *garbled,
        None,
        "",
        "*",
        "NaN",
        "7F",
        "1e3",
        " 7",
        "7\n",
        "+7",
        "1,234",
        "9" * 19,
    ]
    parsed = evaluate(spark, lambda v: text.parse_as(v, data_type), [*good, *garbled])
    assert parsed == [*good.values(), *[None] * len(garbled)]


@examples(max_examples=15, deadline=None, database=None)
@given(st.lists(st.lists(st.text('a ,"\\\r\né😀'), min_size=1), min_size=10))
def test_csv_records_round_trip_through_split_and_unquote(spark, records):
    def parse_fields(line):
        return transform(text.split_csv_record(line), text.unquote)

    assert evaluate(spark, parse_fields, map(csv_record, records)) == records


def test_labels_are_truncated_after_twenty_code_points(spark):
    labels = ["x" * 20, "😀" * 21, "", None]
    assert evaluate(spark, text.truncate_label, labels) == [
        "x" * 20,
        "😀" * 20 + "...",
        "",
        None,
    ]


def test_format_metric_uses_four_decimals_and_no_thousands_separator(spark):
    formatted = evaluate(
        spark, text.format_metric, [1234.644, 0.12345, -2.0, None], "double"
    )
    assert formatted == ["1234.6440", "0.1235", "-2.0000", None]


def test_calendar_periods_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2023, 4, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        days = evaluate(spark, dates.utc_day, timestamps, "timestamp")
        quarters = evaluate(spark, dates.utc_quarter, timestamps, "timestamp")
    assert days == [date(2023, 4, 1), date(1969, 12, 31)]
    assert quarters == [date(2023, 4, 1), date(1969, 10, 1)]
