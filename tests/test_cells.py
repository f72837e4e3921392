"""Tests for parsing manually entered cell values. The malformed values are synthetic."""

import sys
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfloom.functions import cells
from shelfloom.functions.arithmetic import safe_divide_money, safe_divide
from shelfloom.functions.bands import BASKET_BANDS, ORDER_VALUE_BANDS, Bands
from shelfloom.functions.dates import hours_between, is_weekend, sale_phase, season
from shelfloom.functions.display import TEN_THOUSAND, in_units, format_percent


def evaluate(spark, function, values):
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return dict(df.select("value", function("value")).collect())


def test_text_is_trimmed_but_otherwise_unchanged(spark):
    expected = {
        "a": "a",
        " a b\t": "a b",
        "\xa0甲省\x85": "甲省",
        "é": "é",
        "K1号": "K1号",
        "\x1fa\x00": "\x1fa\x00",
        "𠮷 ": "𠮷",
        " \r\n": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, cells.text, expected) == expected


def test_trimmed_characters_match_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = {
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    }
    assert set(cells.WHITE_SPACE) == spaces
    templates = ("{}x", "x{}", "{}省", "省{}")
    values = {
        template.format(chr(code)) for code in range(0x3010) for template in templates
    }
    expected = {value: value.strip(cells.WHITE_SPACE) for value in values}
    assert evaluate(spark, cells.text, values) == expected


def test_number_parsing_strips_currency_symbols_and_separators(spark):
    expected = {
        "12元": 12,
        "¥1,200.50": Decimal("1200.5"),
        " - 3 ": -3,
        "+0.1": Decimal("0.1"),
    }
    expected["999999999999.99"] = Decimal("999999999999.99")
    assert evaluate(spark, cells.number, expected) == expected


def test_excess_precision_rounds_to_odd_at_six_decimals(spark):
    rounded = {
        "0.0000001": "0.000001",
        "-0.00000000009": "-0.000001",
        "¥50.0000001": "50.000001",
        "49.9999999": "49.999999",
        "999999999999.9999999": "999999999999.999999",
        "1.2345689": "1.234569",
        "1.2345679": "1.234567",
        "2.50000000": "2.5",
        "1,000.000002": "1000.000002",
    }
    expected = {text: Decimal(value) for text, value in rounded.items()}
    assert evaluate(spark, cells.number, expected) == expected


def test_unparseable_numbers_default_to_zero(spark):
    values = [
        None,
        "",
        "30箱",
        "1e3",
        "1.",
        ".5",
        "1.2.3",
        "１２",
        "￥5",
        "NaN",
        "1234567890123",
    ]
    assert set(evaluate(spark, cells.number, values).values()) == {0}


def test_parse_integer_truncates_toward_zero(spark):
    expected = {
        "2.9999999": 2,
        "-2.9": -2,
        "-0.5": 0,
        "1,200.0": 1200,
        "+7": 7,
        "3箱": 0,
    }
    assert evaluate(spark, cells.parse_integer, expected) == expected


TIMESTAMP_CASES = {
    "2025-03-07": datetime(2025, 3, 7),
    " 2025/3-7 9:05 ": datetime(2025, 3, 7, 9, 5),
    "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    "1900-1-1": datetime(1900, 1, 1),
    "9999-12-31": datetime(9999, 12, 31),
    **dict.fromkeys(
        ["2025-02-29", "2025-13-01", "1899-12-31", "2025-03", "2025.03.07", None]
    ),
    **dict.fromkeys(
        ["2025-03-07 24:00", "2025-03-07 9:5", "2025-03-07T09:05", "2025-03-07 9"]
    ),
}


def test_only_valid_timestamps_are_parsed(spark):
    assert (
        evaluate(spark, cells.parse_timestamp_ntz, TIMESTAMP_CASES) == TIMESTAMP_CASES
    )
    expected_dates = {value: ts and ts.date() for value, ts in TIMESTAMP_CASES.items()}
    assert evaluate(spark, cells.day, TIMESTAMP_CASES) == expected_dates


def test_band_boundaries_respect_inclusive_side(spark):
    values = [-1.0, 50.0, 50.01, 1000.0, 1000.01, None]
    for bands, indices in (
        (ORDER_VALUE_BANDS, [0, 0, 1, 4, 5]),
        (BASKET_BANDS, [0, 1, 1, 4, 4]),
    ):
        assert evaluate(spark, bands.index, values) == dict(
            zip(values, [*indices, None])
        )


def test_bands_require_one_label_per_band():
    with pytest.raises(ValueError, match="one label more"):
        Bands((1, 2), ("low", "high"))


def test_calendar_attributes(spark):
    days = [date(2025, 11, day) for day in (9, 10, 11, 12, 14, 15)]
    phases = ["日常", "预热期", "爆发期", "返场期", "返场期", "日常"]
    assert evaluate(spark, sale_phase, days) == dict(zip(days, phases))
    assert evaluate(spark, is_weekend, days) == dict(zip(days, [1, 0, 0, 0, 0, 1]))
    month_starts = [date(2025, month, 1) for month in range(1, 13)]
    assert evaluate(spark, season, month_starts) == dict(
        zip(month_starts, "冬冬春春春夏夏夏秋秋秋冬")
    )


def test_hours_between_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    times_across_dst = [
        cells.parse_timestamp_ntz(F.lit(f"2025-03-30 {time}"))
        for time in ("1:00", "4:30")
    ]
    assert session.range(1).select(hours_between(*times_across_dst)).first()[0] == 3.5


def test_safe_division_is_exact_and_handles_zero_divisor(spark):
    tenth = F.lit(Decimal("0.1"))
    three_tenths = F.lit(Decimal("0.3"))
    quotients = (
        safe_divide_money(tenth, three_tenths),
        safe_divide(tenth, "id"),
        safe_divide(tenth, "id", default=7),
    )
    assert tuple(spark.range(1).select(*quotients).first()) == (1 / 3, None, 7)


def test_display_values_round_half_to_even(spark):
    in_ten_thousands = {1250: 0.12, 3750: 0.38}
    assert (
        evaluate(spark, lambda col: in_units(col, TEN_THOUSAND), [1250, 3750])
        == in_ten_thousands
    )
    percentages = {0.7: "70%", 0.125: "12%", None: None}
    assert evaluate(spark, format_percent, percentages) == percentages
