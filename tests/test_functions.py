"""Tests for column expressions. The malformed inputs are synthetic."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, unix_seconds

from tests.building import parse_utc
from tidegauge.functions import dates, documents, formatting, numbers


def evaluate(spark, column_fn, inputs, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def assert_cases(spark, column_fn, cases, data_type="STRING"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_close_date_is_previous_utc_day(spark):
    cases = {
        parse_utc("2024-01-02T00:00"): date(2024, 1, 1),
        parse_utc("2024-01-02T23:59:59.999999"): date(2024, 1, 1),
        parse_utc("1969-12-31T23:59:59.5"): date(1969, 12, 30),
        None: None,
    }
    assert_cases(spark, dates.close_date, cases, "TIMESTAMP")


def test_utc_hour_truncates_in_utc(spark):
    cases = {
        parse_utc("1970-01-01T01:59:59"): 3_600,
        parse_utc("1969-12-31T23:00:01"): -3_600,
    }
    assert_cases(spark, lambda ts: unix_seconds(dates.utc_hour(ts)), cases, "TIMESTAMP")


def test_weeks_end_on_sunday(spark):
    sunday = date(2024, 1, 7)
    cases = {
        date(2024, 1, 1): sunday,
        sunday: sunday,
        date(2024, 1, 8): date(2024, 1, 14),
    }
    assert_cases(spark, dates.week_end, cases, "DATE")


def test_parse_date_accepts_only_valid_dates(spark):
    invalid_inputs = [
        "2023-02-29",
        "2024-1-5",
        "2024-01",
        " 2024-01-05",
        "2024-01-05\n",
        "0000-01-01",
        None,
    ]
    assert_cases(
        spark,
        dates.parse_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_inputs)},
    )


def test_parse_iso_date_applies_utc_offset(spark):
    cases = {
        "2025-01-31T00:00:00.000000000Z": date(2025, 1, 31),
        "2025-01-31T23:59:59": date(2025, 1, 31),
        "2025-01-31": date(2025, 1, 31),
        "2025-01-31T01:00:00+05:30": date(2025, 1, 30),
        "2025-01-31T22:00:00,5-0200": date(2025, 2, 1),
        "2025-01-31T02:00+02": date(2025, 1, 31),
        **dict.fromkeys(
            ["2025-02-30T00:00:00Z", "2025-01-31T25:00:00Z", "2025", "today", "", None]
        ),
    }
    assert_cases(spark, dates.parse_iso_date, cases)


def test_months_before_clamps_to_month_end():
    assert dates.months_before(date(2024, 2, 29), 12) == date(2023, 2, 28)
    assert dates.months_before(date(2025, 1, 31), 2) == date(2024, 11, 30)


def test_parse_decimal_accepts_only_decimal_numbers(spark):
    valid_cases = {"1.25": 1.25, "-3": -3.0, "+.5e-3": 0.0005, "7.": 7.0, "1E+2": 100.0}
    invalid_inputs = [
        ".",
        "",
        "NaN",
        "Infinity",
        "1d",
        " 1",
        "1\n",
        "0x10",
        "1,000",
        "1e",
        "١",
        None,
    ]
    assert_cases(
        spark, numbers.parse_decimal, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_integer_accepts_only_integers(spark):
    assert_cases(
        spark,
        numbers.parse_integer,
        {"-12": -12, **dict.fromkeys(["1.0", "1e3", "9" * 20, " 1"])},
    )


@pytest.mark.parametrize(
    ("style", "pattern"),
    [
        (formatting.DOLLARS, "${:,.2f}"),
        (formatting.WHOLE_NUMBER, "{:,.0f}"),
        (formatting.ONE_DECIMAL, "{:.1f}"),
        (formatting.TWO_DECIMALS, "{:.2f}"),
    ],
)
def test_number_formatting_matches_python(spark, style, pattern):
    rng = random.Random(1)
    ties = [thousandths / 1000 for thousandths in range(-3_000, 3_000, 5)]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.randrange(-12, 14) for _ in range(3_000)
    ]
    values = [*ties, *random_values, -0.0, 1234.5, 62.5]
    formatted = evaluate(spark, lambda _: style("x"), [*values, None], "DOUBLE")
    assert formatted == [pattern.format(value) for value in [*values, float("nan")]]


def test_parse_object_accepts_only_one_complete_json_object(spark):
    invalid_inputs = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"a":1}]}',
        '{"a":1',
        "{'a':1}",
    ]
    invalid_inputs += [
        '{"a":NaN}',
        '{"a":"1"}',
        '{"a":1,}',
        '[{"a":1}]',
        "null",
        "1",
        "",
        " ",
        None,
    ]
    # Synthetic JSON injection attempts that close and reopen the parser's wrapper object.
    invalid_inputs += [
        '{"a":1}],"x":[1',
        '1],"body":[{"a":1}',
        '1],"body":[{},{"a":1}',
        '{"a":1},{}]} [',
    ]
    cases = {' {"a":1, "b":[{}]}\n': 1.0, **dict.fromkeys(invalid_inputs)}
    assert_cases(
        spark, lambda text: documents.parse_object(text, "a DOUBLE")["a"], cases
    )


def test_leaf_fields_flattens_any_nesting_depth(spark):
    cases = {
        '{"a":{"B":1,"c":{},"d":null},"e":[{"f":1}]}': {
            "a_B": True,
            "a_d": False,
            "e": True,
        },
        '{"a_b":null,"a":{"b":false}}': {"a_b": True},
        '{"k":' * 40 + "0" + "}" * 40: {"_".join("k" * 40): True},
        '{"a":NaN}': {},
        "[1]": {},
        None: {},
    }
    assert_cases(spark, documents.leaf_fields, cases)
