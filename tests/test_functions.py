"""Tests for the column helpers. The malformed codes and numbers are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support.frames import make_df, values
from therapyflow.functions import codes, dates, numbers, regimens

CASES = {
    "drug codes": (
        codes.pad_drug_code,
        {
            "123": "00000000123",
            "": "00000000000",
            "1234567890123": "12345678901",
            None: None,
        },
    ),
    "dots": (codes.strip_dots, {"C50.1.": "C501", " c.1": " c1", None: None}),
    "well-formed drug codes": (
        codes.is_drug_code,
        {
            "1": True,
            "1" * 11: True,
            "1" * 12: False,
            " 1": False,
            "1\n": False,
            "": False,
        },
    ),
    "decimal amounts": (
        numbers.decimal_amount,
        {" -12.5 ": -12.5, "007": 7.0}
        | dict.fromkeys(["1,250", "1e3", "5.", "+5", "7\n", "NaN", ""]),
    ),
    "formatted amounts": (
        numbers.formatted_amount,
        {
            "$1,234": 1234.0,
            "-1,234.50": 123450.0,
            "12 USD": None,
            "-": None,
            None: None,
        },
    ),
    "signed amounts": (
        lambda text: numbers.formatted_amount(text, signed=True),
        {"$-1,234.50": -1234.5, "1-2": None},
    ),
    "supply": (
        numbers.supply_days,
        {" 28.9 ": 28, "030": 30, "0": 0}
        | dict.fromkeys(["1000", "-30", "３０", "30\n", "3O", ""]),
    ),
    "year first": (dates.year_first, {"Q3 2017": "2017 Q3"}),
    "quarter first": (dates.quarter_first, {"2017 Q3": "Q3 2017"}),
    "next quarter": (
        lambda label: dates.quarter_label_from_number(dates.quarter_number(label) + 1),
        {"1999 Q4": "2000 Q1", "2017 Q1": "2017 Q2"},
    ),
    "first of month": (
        lambda day: dates.month_start(dates.month_number(day.cast("date"))).cast(
            "string"
        ),
        {"1900-01-31": "1900-01-01", "2099-12-31": "2099-12-01"},
    ),
    "finite": (
        lambda text: numbers.finite(text.cast("double")),
        {"-1.5": -1.5, "NaN": None, "Infinity": None, "-Infinity": None},
    ),
    "line tags": (
        lambda line: regimens.therapy_line_label(line.cast("int")),
        {"1": "1L", "2": "2L+", "9": "2L+", None: None},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_column_function_returns_expected_values(spark, case):
    function, expected = CASES[case]
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(df.select("text", function(F.col("text"))).collect()) == expected


def test_regimen_ignores_case_nulls_duplicates_and_order(spark):
    df = make_df(
        spark, "a string, b string, c string, d string", [("Zed", None, "É-x", "ZED")]
    )
    regimen_col = regimens.format_regimen(regimens.product_set("a", "b", "c", "d"))
    assert values(df.select(regimen_col)) == [("zed-é-x",)]
