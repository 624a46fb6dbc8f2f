"""Tests for column expressions against hand-computed expected values."""

import math
from datetime import date, datetime
from fractions import Fraction
from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F

from fleetgauge.functions import categories, numbers, periods, text
from tests.support.tables import evaluate, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")

MAY = date(2024, 5, 1)
DECEMBER = date(2024, 12, 1)


def assert_cases(spark, function, cases: dict, data_type: str = "string") -> None:
    assert (
        dict(zip(cases, evaluate(spark, function, list(cases), data_type), strict=True))
        == cases
    )


def test_period_parsing_rejects_malformed_month_codes(spark):
    malformed = [
        "2024M5",
        "2024M13",
        "2024M00",
        "2024m05",
        " 2024M05",
        "2024M05 ",
        "2024M05\n",
    ]
    malformed += [
        "+202M05",
        " 202M05",
        "1e10M05",
        "２０２４M05",
        "12024M05",
        "2024M05,M06",
        "",
        None,
    ]
    valid = {"2024M05": MAY, "0999M12": date(999, 12, 1)}
    assert_cases(spark, periods.parse_period, valid | dict.fromkeys(malformed))
    validity_cases = dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    assert_cases(spark, periods.is_period_code, validity_cases)


def test_format_period_pads_with_zeros(spark):
    cases = {date(2024, 5, 31): "2024M05", date(999, 1, 1): "0999M01", None: None}
    assert_cases(spark, periods.format_period, cases, "date")


def test_decimal_year(spark):
    assert_cases(
        spark,
        periods.decimal_year,
        {MAY: 2024.333, DECEMBER: 2024.917, None: None},
        "date",
    )


def test_extract_date_range_from_filename(spark):
    cases = {
        "x, 01.05.2024 - 31-05.2024 (2).xlsx": [MAY, date(2024, 5, 31)],
        "x 31-02-2024 - 01-12-2024": [None, DECEMBER],
        "x 01-05-2024": [MAY, None],
        "1-5-2024 01-01-0000": [None, None],
    }
    assert_cases(
        spark, lambda filename: F.array(*periods.extract_date_range(filename)), cases
    )


def test_extract_month_from_text(spark):
    cases = {
        "Data 02 2024.xlsx": date(2024, 2, 29),
        "13 2024 01 2024": None,
        "Data.xlsx": None,
    }
    assert_cases(spark, periods.extract_month_end, cases)
    cases = {
        "for maj 2024, juni 2025": MAY,
        "Maj 2024": None,
        "maj  2024": None,
        None: None,
    }
    assert_cases(spark, periods.extract_named_month, cases)
    assert_cases(
        spark,
        periods.parse_month_name,
        {"jan": 1, "okt": 10, "Okt": None, "aar_til_dato": None},
    )


def test_parse_quarter_headers(spark):
    cases = {"3. kvartal 2024": date(2024, 7, 1)}
    cases |= dict.fromkeys(["5. kvartal 2024", "3. kvartal 2024\n"])
    assert_cases(spark, periods.parse_quarter, cases)


def test_parse_excel_serial_dates(spark):
    cases = {"45413": datetime(2024, 5, 1), "45413.7500001": datetime(2024, 5, 1, 18)}
    assert_cases(
        spark,
        periods.parse_serial_time,
        cases | dict.fromkeys(["maj", "0", "9" * 30, None]),
    )


def test_quarter_is_complete_on_last_day(spark):
    is_q3_complete = partial(periods.quarter_is_complete, F.lit(date(2024, 7, 1)))
    assert_cases(
        spark,
        is_q3_complete,
        {date(2024, 9, 30): True, date(2024, 9, 29): False},
        "date",
    )


def test_in_recent_years(spark):
    cases = {2019: False, 2020: True, 2025: True, 2026: False}
    assert_cases(
        spark, lambda year: periods.in_recent_years(year, F.lit(2025), 6), cases, "int"
    )


@pytest.mark.parametrize(
    ("label", "may", "december"),
    [
        (periods.month_label, "maj 2024", "december 2024"),
        (periods.month_abbreviation, "maj", "dec"),
        (periods.quarter_label, "2. kvt 2024", "4. kvt 2024"),
        (
            partial(periods.quarter_label, year_first=True),
            "2024 (2. Kvt)",
            "2024 (4. Kvt)",
        ),
        (periods.snapshot_label, "maj 2024", "2024"),
        (partial(periods.snapshot_label, opening=True), "maj 2024", "2025"),
        (partial(periods.snapshot_label, year_first=True), "2024 (maj)", "2024"),
    ],
)
def test_period_labels(spark, label, may, december):
    assert_cases(spark, label, {MAY: may, DECEMBER: december, None: None}, "date")


def test_mark_ytd_adds_asterisk_only_to_incomplete_year(spark):
    cases = {MAY: "2024*", DECEMBER: "2024", date(2025, 1, 1): "2024"}
    assert_cases(
        spark, partial(periods.mark_ytd, F.lit(date(2024, 1, 1))), cases, "date"
    )


def test_parse_counts(spark):
    invalid_cases = dict.fromkeys(
        ["", "1.0", "-1", "+1", "1234567890", "\t1", "1\n", "٣", None]
    )
    assert_cases(
        spark,
        numbers.parse_count,
        {" 007 ": 7, "999999999": 999_999_999} | invalid_cases,
    )
    assert_cases(spark, numbers.count_or_zero, {"5": 5, "n/a": 0, None: 0})


def test_parse_and_format_decimals(spark):
    invalid_cases = dict.fromkeys(["1.", ".5", "1,5", "1e3", "NaN", "1d"])
    assert_cases(spark, numbers.parse_decimal, {"71.50": 71.5} | invalid_cases)
    cases = {"23.400": 23400.0, "1.000.000,5": 1000000.5, "2,": None, "1,2,3": None}
    assert_cases(spark, numbers.parse_local_number, cases)
    cases = {1234567.891: "1.234.567,89", -0.5: "-0,50", None: None}
    assert_cases(spark, partial(numbers.format_local_number, digits=2), cases, "double")


def test_is_finite(spark):
    values = [0.0, math.inf, -math.inf, math.nan, None]
    assert evaluate(spark, numbers.is_finite, values, "double") == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_decimal_ties_round_to_even(spark):
    assert_cases(
        spark,
        partial(numbers.round_even, digits=1),
        {73.45: 73.4, 71.55: 71.6},
        "double",
    )
    assert_cases(spark, numbers.round_even, {2.5: 2.0, 3.5: 4.0}, "double")


@pytest.mark.parametrize("digits", [1, 2])
def test_percent_rounding_matches_exact_fractions(spark, digits):
    pairs = [
        *product(range(-40, 41), [-16, 3, 7, 16, 80, 2000, 20000]),
        (10**11 + 1, 16 * 10**11),
    ]
    df = make_df(spark, "part bigint, whole bigint", pairs)
    actual = [
        share
        for (share,) in df.select(numbers.percent("part", "whole", digits)).collect()
    ]
    expected = [
        float(round(Fraction(100 * part, whole), digits)) for part, whole in pairs
    ]
    assert list(map(repr, actual)) == list(map(repr, expected))


def test_percent_returns_null_for_zero_divisor(spark):
    assert_cases(
        spark,
        partial(numbers.percent, F.lit(0)),
        {0: None, None: None, 4: 0.0},
        "bigint",
    )


def test_unit_scales_and_labels(spark):
    assert_cases(
        spark,
        numbers.scale_unit,
        {999.9: 1, 1000.0: 1000, 3e9: 1000000, -5e6: 1},
        "double",
    )
    assert_cases(
        spark, numbers.unit_label, {1: None, 1000: "tus.", 1000000: "mio."}, "int"
    )


def test_change_direction_and_spell_number(spark):
    assert_cases(
        spark, numbers.change_direction, {0: "steget", -1: "faldet", None: None}, "int"
    )
    assert_cases(
        spark, numbers.spell_number, {0: "nul", 12: "tolv", 13: None, -1: None}, "int"
    )


def test_normalize_and_humanize_header_names(spark):
    cases = {
        "Nr.": "NR_",
        "Køleanlæg": "KOELEANLAEG",
        "Lad (åben), m/kran": "LAD_AABEN__M_KRAN",
    }
    assert_cases(spark, text.normalize_name, cases)
    cases = {
        "KOELEANLAEG": "Køleanlæg",
        "_LUKKET_KASSE_": "Lukket kasse",
        "AABEN": "Åben",
        "_": "",
    }
    assert_cases(spark, text.humanize_label, cases)


def test_clean_labels_and_split_fields(spark):
    assert_cases(
        spark,
        partial(text.clean_label, remove="[0-9]"),
        {" Krav 2024  ny\t": "Krav ny\t"},
    )
    assert_cases(
        spark,
        partial(text.text_part, separator="\n", place=2),
        {"a\nb\nc": "b", "a": None},
    )
    assert_cases(spark, text.split_fields, {" a \tb\r ": ["a", "b\r"], " ": []})


def test_category_mappings(spark):
    assert_cases(
        spark,
        lambda v: categories.recode(v, {"a": "x"}, "other"),
        {"a": "x", None: "other"},
    )
    cases = {"a": "x", "A": "A", None: None}
    assert_cases(spark, lambda v: categories.rename_labels(v, {"a": "x"}), cases)
    assert_cases(
        spark,
        lambda v: categories.collapse_to_other(v, ["a"], "z"),
        {"a": "a", "b": "z", None: "z"},
    )
    cases = {"El (PHEV)": "El", "PHEV, El": "PHEV", "Diesel": "Diesel"}
    assert_cases(spark, lambda v: categories.extract_or_keep(v, "PHEV|El"), cases)
    assert_cases(
        spark,
        lambda v: categories.label_to_ordinal(v, "ba"),
        {"b": 1, "a": 2, "c": None},
    )
