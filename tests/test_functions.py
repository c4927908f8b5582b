"""Tests for parsing dates, numbers and names from strings. All malformed inputs are synthetic."""

import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from chokepoint.functions import dates
from chokepoint.functions.names import apply_aliases, slug_to_title, zero_pad
from chokepoint.functions.numbers import (
    clamp,
    nearest_whole,
    percent_change,
    read_number,
    read_whole,
)
from tests.support import create_df, collect_tuples


def evaluate_expression(spark, expression, inputs, input_type="string"):
    df = create_df(spark, f"x {input_type}", [(value,) for value in inputs])
    return dict(collect_tuples(df.select("x", expression(col("x")))))


@pytest.mark.parametrize(
    ("pattern", "cases"),
    [
        (
            dates.DAY_FIRST,
            {
                "5/3/2024": date(2024, 3, 5),
                "29/02/2024": date(2024, 2, 29),
                "10/10/1582": date(1582, 10, 10),
            }
            | dict.fromkeys(
                [
                    "31/02/2024",
                    " 5/3/2024",
                    "5/3/2024\n",
                    "5/3/24",
                    "005/3/2024",
                    "1/1/0000",
                    "",
                    None,
                ]
            )
            | dict.fromkeys(["05/03/2024 10:11:12", "5/3/+2024", "٥/٣/٢٠٢٤"]),
        ),
        (dates.DAY_FIRST_PADDED, {"05/03/2024": date(2024, 3, 5), "5/3/2024": None}),
        (
            dates.DAY_FIRST_DATETIME,
            {
                "5/3/2024 1:2:3": date(2024, 3, 5),
                "5/3/2024 24:00:00": None,
                "5/3/2024": None,
            },
        ),
        (
            dates.YEAR_FIRST,
            {
                "2024-3-5": date(2024, 3, 5),
                "2024": None,
                "2024-03-05 junk": None,
                " 2024-3-5": None,
            },
        ),
        (
            dates.YEAR_FIRST_TRIMMED,
            {" 2024-3-5  ": date(2024, 3, 5), "\t2024-3-5": None},
        ),
        (
            dates.YEAR_MONTH,
            {"2024-3": date(2024, 3, 1), "2024-13": None, "2024-0": None},
        ),
        (
            dates.COMPACT_MONTH,
            {"202403": date(2024, 3, 1), "202452": None, "2024": None},
        ),
        (dates.COMPACT_DATE, {"20240305": date(2024, 3, 5), "20240230": None}),
    ],
)
def test_date_pattern_requires_full_match_and_valid_date(spark, pattern, cases):
    assert evaluate_expression(spark, pattern.read, cases) == cases


def test_parse_date_uses_first_matching_pattern(spark):
    cases = {
        "03/04/2024": date(2024, 4, 3),
        "3/14/2024": date(2024, 3, 14),
        "14/14/2024": None,
    }
    assert (
        evaluate_expression(
            spark,
            lambda text: dates.parse_date(text, dates.DAY_FIRST, dates.MONTH_FIRST),
            cases,
        )
        == cases
    )


def test_parse_timestamp_preserves_wall_clock_time(spark):
    cases = {
        "2024-03-05T23:10:11+03:00": datetime(2024, 3, 5, 23, 10, 11),
        "2024-03-05T23:10:11.250Z": datetime(2024, 3, 5, 23, 10, 11, 250_000),
        "5/3/2024": datetime(2024, 3, 5),
        "2024-02-30T00:00:00": None,
        "2024-03-05T23:10": None,
    }
    assert (
        evaluate_expression(
            spark, lambda text: dates.parse_timestamp(text, dates.DAY_FIRST), cases
        )
        == cases
    )


def test_date_parsing_is_independent_of_time_zone_and_ansi_mode(spark, configured):
    cases = {"4/11/2018": date(2018, 11, 4), "31/02/2024": None}
    conf_overrides = {
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.ansi.enabled": "false",
    }
    with configured(conf_overrides):
        assert evaluate_expression(spark, dates.DAY_FIRST.read, cases) == cases


def test_quarter_key_and_previous_quarter(spark):
    quarter_keys = {1: 20241, 3: 20241, 4: 20242, 12: 20244, 0: None, 52: None}
    assert (
        evaluate_expression(
            spark,
            lambda month: dates.quarter_key(lit(2024), month),
            quarter_keys,
            "bigint",
        )
        == quarter_keys
    )
    assert evaluate_expression(
        spark, lambda year: dates.quarter_key(year, lit(1)), [2**62], "bigint"
    ) == {2**62: None}
    previous_quarters = {20241: 20234, 20242: 20241, 20244: 20243}
    assert (
        evaluate_expression(spark, dates.previous_quarter, previous_quarters, "bigint")
        == previous_quarters
    )


def test_month_start_is_null_for_out_of_range_year(spark):
    cases = {2024: date(2024, 3, 1), 0: None, 10_000: None, 2**40: None}
    assert (
        evaluate_expression(
            spark, lambda year: dates.month_start(year, lit(3)), cases, "bigint"
        )
        == cases
    )


def test_number_parsing(spark):
    cases = {" 12 ": 12.0, "-1.5": -1.5, "+2E3": 2000.0}
    cases |= dict.fromkeys(
        [
            "1,250",
            "",
            "n/a",
            "NaN",
            "Infinity",
            "1d",
            "0x1p3",
            ".5",
            "1.",
            "1e999",
            "1\n",
            None,
        ]
    )
    assert evaluate_expression(spark, read_number, cases) == cases
    separator_cases = {"1,234.5": 1234.5, ",": None}
    assert (
        evaluate_expression(spark, lambda text: read_number(text, ","), separator_cases)
        == separator_cases
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text(" +-.e019", max_size=6) | st.integers(-(2**64), 2**64).map(str),
        min_size=30,
    )
)
def test_integer_parsing_matches_python(spark, texts):
    parseable = [
        text
        for text in texts
        if re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63
    ]
    assert evaluate_expression(spark, read_whole, texts) == dict.fromkeys(texts) | {
        text: int(text) for text in parseable
    }


def test_rounds_half_away_from_zero(spark):
    cases = {2.5: 3, -2.5: -3, 2.49: 2, 1e30: None, None: None}
    assert evaluate_expression(spark, nearest_whole, cases, "double") == cases


def test_percent_change_is_null_for_zero_base_or_above_cap(spark):
    cases = {10.0: 100.0, 0.0: None, None: None, 1.0: None, -20.0: -200.0}
    assert (
        evaluate_expression(
            spark,
            lambda base: percent_change(lit(20.0), base, cap=1000),
            cases,
            "double",
        )
        == cases
    )


def test_clamp_preserves_null(spark):
    cases = {-300.0: -100.0, 5.0: 5.0, 101.0: 100.0, None: None}
    assert (
        evaluate_expression(
            spark, lambda value: clamp(value, -100.0, 100.0), cases, "double"
        )
        == cases
    )


def test_slug_to_title_with_aliases(spark):
    cases = {
        "iron-ORE": "Iron Ore",
        "olive--oil": "Olive  Oil",
        " wheat ": " Wheat ",
        "AÇAÍ-pulp": "Açaí Pulp",
        "épeautre": "Épeautre",
        "no.2-d'or": "No.2 D'or",
        "lpg": "LPG",
        "": "",
        None: None,
    }
    assert (
        evaluate_expression(
            spark,
            lambda slug: apply_aliases(slug_to_title(slug), {"Lpg": "LPG"}),
            cases,
        )
        == cases
    )


def test_zero_pad_does_not_truncate(spark):
    cases = {71310: "071310", 100199: "100199", 10019900: "10019900", None: None}
    assert (
        evaluate_expression(spark, lambda code: zero_pad(code, 6), cases, "bigint")
        == cases
    )
