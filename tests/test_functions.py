"""Tests for column functions, using synthetic and deliberately malformed strings."""

import math
import re
from collections.abc import Callable, Iterable
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quaybook.functions import codes, dates, numbers, text
from tests.support.compare import collect_rows

NBSP = "\N{NO-BREAK SPACE}"

EXAMPLES = {
    text.sku_of: {
        " 00ab 7": "AB7",
        "003000002316": "3000002316",
        f"kv\N{EN DASH}1{NBSP}\N{EM DASH}2\n": "KV-1-2",
        "000": "0",
        "00-1": "0-1",
        "00é": "0É",
        " \t": None,
        None: None,
    },
    text.normalise_code: {
        " p--l - - ax ": "P-L-AX",
        "P-L-AX": "P-L-AX",
        "P--L": "P-L",
        "a#": "A#",
        " ": None,
    },
    text.normalise_header: {f" Case{NBSP} No.\n": "case_no.", "G.W(kgs)": "g.w(kgs)"},
    text.is_missing_cell: {
        None: True,
        "": True,
        "NaN": True,
        "nano": False,
        "n an": False,
    },
    codes.clean_code: {
        "p-#-l ax_1": "P-LAX_1",
        "größe-7": "GRÖSSE-7",
        "P--L": "P-L",
        "": "",
        None: "",
    },
    codes.trailing_number: {
        "0288": "288",
        "A0100": "100",
        "000": "0",
        "12A": None,
        None: None,
    },
    codes.expand_shorthand: {
        "A-B-C-0435, 38": ["A-B-C-0435", "A-B-C-0038"],
        "A-B-C-0067-1, 0067-2,9": ["A-B-C-0067-1", "A-B-C-0067-2", "A-B-C-0009-1"],
        "A-B-C-0001,0012345,,1,x": ["A-B-C-0001", "A-B-C-12345", "x"],
        "4169,24": ["4169", "24"],
        " a b ": [" a b "],
        ",": [],
    },
    codes.quoted_short_codes: {
        "4169,24": ["4169", "4124"],
        "87, 5,123,87": ["0087", "0123", "8787"],
        "A-1": None,
    },
    codes.short_code_of: {
        "KVBQ416923-4": "4169",
        "A12B3456": "3456",
        "3000002316": None,
    },
    numbers.parse_number: {
        "-12.5": -12.5,
        "007": 7.0,
        "1,250.5": None,
        "12 kg": None,
        "1e3": None,
        "NaN": None,
    },
    numbers.parse_whole_number: {
        "2.9": 2,
        "-2.9": -2,
        "2147483647.9": 2147483647,
        "2147483648": None,
        "x": None,
    },
    dates.parse_timestamp: {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-14 23:59:59": datetime(2024, 3, 14, 23, 59, 59),
        **dict.fromkeys(
            ["2023-02-29", "2024-3-14", "2024-03-14 24:00:00", "2024", "0", "TBA"]
        ),
    },
}


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    dtype: str = "string",
) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [
        result
        for (result,) in collect_rows(
            df.select(function(F.col("value")).alias("result"))
        )
    ]


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples(spark, function):
    examples = EXAMPLES[function]
    assert (
        dict(zip(examples, evaluate(spark, function, examples), strict=True))
        == examples
    )


@pytest.mark.parametrize(
    ("function", "spelt_out"),
    [
        (text.trim, str.strip),
        (
            text.sku_of,
            lambda value: re.sub("^0+(?=[A-Z0-9])", "", "".join(value.upper().split()))
            or None,
        ),
        (
            text.normalise_code,
            lambda value: re.sub("-+", "-", "".join(value.upper().split())) or None,
        ),
        (
            codes.clean_code,
            lambda value: re.sub("-+", "-", re.sub(r"[^\w-]", "", value.upper())),
        ),
    ],
)
def test_string_cleaning_matches_reference_and_is_idempotent(
    spark, function, spelt_out
):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(f"01Aa-~é {NBSP}", repeat=length)
    ]
    expected = list(map(spelt_out, texts))
    assert evaluate(spark, function, texts) == expected
    assert evaluate(spark, lambda value: function(function(value)), texts) == expected


def test_parse_date_uses_default_year_when_missing(spark):
    texts = [
        "14-Mar",
        "1-APR",
        "29-feb",
        "2023-05-06 07:08:09",
        "30-Feb",
        "14-March",
        "",
    ]
    expected = [
        date(2024, 3, 14),
        date(2024, 4, 1),
        date(2024, 2, 29),
        date(2023, 5, 6),
        None,
        None,
        None,
    ]
    assert (
        evaluate(spark, lambda value: dates.parse_date(value, 2024), texts) == expected
    )


def test_full_days_between_counts_elapsed_24_hour_periods(spark):
    start = dates.parse_timestamp(F.lit("2024-01-01 23:00:00"))
    ends = ["2024-01-02 01:00:00", "2024-01-02 23:00:00", "2024-03-01 22:59:59"]
    assert evaluate(
        spark,
        lambda end: dates.full_days_between(start, dates.parse_timestamp(end)),
        ends,
    ) == [0, 1, 59]


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_boundary_value_is_assigned_to_upper_band(spark):
    bands = evaluate(
        spark,
        lambda value: numbers.band(value, (1, 2), "abc"),
        [-1.0, 1.0, 2.0, None],
        "double",
    )
    assert bands == ["a", "b", "c", "c"]
