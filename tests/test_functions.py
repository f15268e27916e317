"""Test column functions and month arithmetic on hand-written edge cases."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from hashlib import md5
from math import inf, isfinite, nan

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from ridelake import periods
from ridelake.functions import cleaning, clock, labels, money
from ridelake.schemas import DATE, DOUBLE, TEXT, TIME, build_schema
from tests.support import at, make_df

HIGH_PRECISION_CONTEXT = Context(prec=60, rounding=ROUND_HALF_UP)


def evaluate_expression(spark, expression, data_type, values):
    """Evaluate the expression with ``values`` as column ``x`` and return one result per value."""
    df = make_df(spark, [{"x": value} for value in values], build_schema(x=data_type))
    column = F.expr(expression) if isinstance(expression, str) else expression
    return [result for (result,) in df.select(column).collect()]


def assert_expression_results(spark, expression, data_type, cases):
    assert evaluate_expression(spark, expression, data_type, cases) == list(
        cases.values()
    )


def round_to_decimal(value, unit):
    return (
        HIGH_PRECISION_CONTEXT.quantize(Decimal(repr(value)), Decimal(unit))
        if value is not None and isfinite(value)
        else None
    )


@pytest.fixture(scope="module")
def amounts():
    rng = random.Random(1)
    random_amounts = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 11), rng.randint(2, 4))
        for _ in range(3000)
    ]
    return [
        *random_amounts,
        0.1 + 0.2,
        1.005,
        -1.005,
        0.005,
        -0.0,
        9999.995,
        5e-10,
        1e20,
        nan,
        inf,
        -inf,
        None,
    ]


def test_amounts_round_half_up_from_decimal_representation(spark, amounts):
    assert evaluate_expression(spark, money.round_to_cents("x"), DOUBLE, amounts) == [
        round_to_decimal(x, "0.01") for x in amounts
    ]
    assert evaluate_expression(spark, cleaning.to_decimal("x"), DOUBLE, amounts) == [
        round_to_decimal(x, "1e-9") for x in amounts
    ]


def test_sums_of_cents_are_exact_at_any_magnitude(spark, amounts):
    pairs = [{"x": x, "y": y} for x, y in zip(amounts, reversed(amounts), strict=True)]
    df = make_df(spark, pairs, build_schema(x=DOUBLE, y=DOUBLE))
    expected = 2 * sum(round_to_decimal(x, "0.01") or 0 for x in amounts)
    assert df.select(
        money.sum_cents("x", "y"), F.sum(money.add_cents("x", "y"))
    ).first() == (expected, expected)
    assert df.limit(0).select(money.sum_cents("x")).first()[0] == 0


def test_to_decimal_raises_on_overflow(spark):
    with pytest.raises(ArithmeticException):
        evaluate_expression(spark, cleaning.to_decimal("x"), DOUBLE, [1e30])


def test_parses_base_numbers(spark):
    valid_cases = {
        "B00123": 123,
        "BB00123B": 123,
        "00123": 123,
        "B 12\t": 12,
        "B-7": -7,
        "B+7 B": 7,
    }
    invalid_inputs = [
        "b00123",
        "B",
        "",
        " ",
        " B1",
        "B1B ",
        "B1.5",
        "B1e2",
        "B١",
        "B9223372036854775808",
        None,
    ]
    assert_expression_results(
        spark,
        cleaning.base_number("x"),
        TEXT,
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_originating_base_falls_back_only_when_null_or_empty(spark):
    assert_expression_results(
        spark,
        cleaning.base_number_with_fallback("x", "'B7'"),
        TEXT,
        {None: 7, "": 7, "B8": 8, "X1": None, " ": None},
    )


def test_flag_uses_default_only_when_null_or_empty(spark):
    assert_expression_results(
        spark,
        cleaning.flag_or_default("x", "NA"),
        TEXT,
        {None: "NA", "": "NA", " ": " ", "y": "y", "N": "N"},
    )


def test_surrogate_key_hashes_formatted_timestamps_and_null_placeholder(spark):
    timestamp_strings = [
        "2019-03-10 02:30:00.000000",
        "2019-01-01 00:00:00.120000",
        "1969-12-31 23:59:59.999999",
    ]
    cases = {at(text): f"B1-{text}" for text in timestamp_strings} | {None: "B1-_null_"}
    digests = {
        timestamp: md5(text.encode()).hexdigest() for timestamp, text in cases.items()
    }
    assert_expression_results(
        spark,
        cleaning.surrogate_key("'B1'", cleaning.format_timestamp("x")),
        TIME,
        digests,
    )


def test_labels(spark):
    assert_expression_results(
        spark,
        labels.company_name("x"),
        TEXT,
        {"HV0003": "Uber", "hv0003": None, "HV0006": None, None: None},
    )
    codes = {" b00012  ": "B00012", "B00012\n": None, "B0001": None, "00012": None}
    assert_expression_results(spark, labels.base_code("x"), TEXT, codes)
    assert_expression_results(
        spark,
        labels.green_service_zone("x"),
        TEXT,
        {"Boro Zone": "Green Zone", "boro": "boro", None: None},
    )


def test_timestamps_in_session_timezone_dst_gap_are_not_shifted(spark):
    dst_gap_timestamp = at("2019-03-10 02:30:00.5")
    assert_expression_results(
        spark, clock.hour_start("x"), TIME, {dst_gap_timestamp: at("2019-03-10 02:00")}
    )
    elapsed_seconds = clock.seconds_between(
        clock.timestamp_ntz_literal(at("2019-03-10 01:30:00.9")), "x"
    )
    assert_expression_results(spark, elapsed_seconds, TIME, {dst_gap_timestamp: 3599})


def test_is_in_dates_matches_null_only_when_list_contains_null(spark):
    day = date(2019, 1, 1)
    assert evaluate_expression(
        spark, clock.is_in_dates("x", [None]), DATE, [day, None]
    ) == [False, True]
    assert evaluate_expression(
        spark, clock.is_in_dates("x", [day]), DATE, [day, None]
    ) == [True, None]


def test_month_arithmetic_handles_year_boundaries_and_month_ends(spark):
    assert periods.data_month(date(2024, 1, 31), 2) == "2023-11"
    assert periods.get_logical_date("2018-11", 3) == date(2019, 2, 1)
    assert periods.month_range("2018-12", "2019-02") == [
        "2018-12",
        "2019-01",
        "2019-02",
    ]
    assert_expression_results(
        spark, clock.lagged_month("x", 2), DATE, {date(2024, 1, 31): "2023-11"}
    )


@pytest.mark.parametrize("text", ["2019-13", "2019-1", "2019-01/..", "*", ""])
def test_rejects_malformed_months(text):
    with pytest.raises(ValueError, match="yyyy-MM"):
        periods.validate_month(text)
