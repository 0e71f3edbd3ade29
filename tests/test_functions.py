from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chairside.functions import clinic, dates, numbers, text
from chairside.functions.numbers import MoneyFormat
from chairside.layouts import INT
from tests.support import create_df


@pytest.fixture
def check(spark):
    def assert_evaluates_to(expression, expected, data_type="string"):
        input_df = create_df(
            spark, f"value {data_type}", [(value,) for value in expected]
        )
        assert dict(input_df.select("value", expression).collect()) == expected

    return assert_evaluates_to


def test_patient_key_pads_without_truncating_or_trimming(check):
    check(
        clinic.patient_key("value"),
        {"7": "00007", "123456": "123456", " 7": "000 7", " ": None, None: None},
    )
    check(clinic.patient_key("value"), {0: "00000", 12345678901: "12345678901"}, "long")


def test_parse_patient_number_requires_matching_padded_key(check):
    expected = {
        "7": 7,
        "00007": 7,
        "00000": 0,
        "000-2": -2,
        "000007": None,
        " 7": None,
        "+7": None,
        "": None,
    }
    check(clinic.parse_patient_number("value"), expected)


def test_only_spaces_count_as_blank(check):
    check(
        text.blank_to_null("value"),
        {"": None, "  ": None, "\t": "\t", "\N{NBSP}": "\N{NBSP}", " a ": " a "},
    )


def test_staff_key_strips_titles_and_preserves_accents(check):
    expected = {
        "Dra. Ana Uno": "ana uno",
        " DR. ÍÑIGO Dos ": "íñigo dos",
        "Dra.Ana": "dra.ana",
        None: None,
    }
    check(clinic.staff_key("value"), expected)


def test_extract_treatment_name_returns_second_field(check):
    expected = {
        "001 - A": "A",
        "001 -  A  - B": "A",
        "A": "",
        "": "",
        "1 - ": "",
        "1 - - x": "- x",
        None: None,
    }
    check(clinic.extract_treatment_name("value"), expected)


def test_outcome_supports_custom_status_mapping(check):
    spanish_statuses = clinic.AppointmentStatuses(
        attended=("realizada", "atendida"), cancelled=("anulada",)
    )
    check(
        clinic.outcome("value", spanish_statuses),
        {" Atendida": "attended", "ANULADA": "cancelled", "attended": None},
    )


def test_age_band_lower_bound_is_inclusive(check):
    expected = {
        17: "under_18",
        18: "18_to_64",
        64: "18_to_64",
        65: "65_plus",
        None: "unknown",
    }
    check(clinic.age_band("value", (65, 18)), expected, "int")


def test_parse_day_requires_valid_date_with_four_digit_year(check):
    valid_cases = {
        "01/02/2026": date(2026, 2, 1),
        " 1/2/2026 ": date(2026, 2, 1),
        "29/2/2028": date(2028, 2, 29),
    }
    invalid_inputs = [
        "31/02/2026",
        "07/05/26",
        "46120",
        "",
        "1/1/0000",
        "1/2/2026\n",
        "1/2/20260",
        "2026-02-01",
    ]
    check(dates.parse_day("value"), valid_cases | dict.fromkeys(invalid_inputs))
    check(
        dates.parse_day("value", day_first=False),
        {"01/09/2026": date(2026, 1, 9), "13/1/2026": None},
    )


def test_parse_agenda_day_also_accepts_iso_dates(check):
    valid_cases = dict.fromkeys([" 2026-02-01 ", "1/2/2026"], date(2026, 2, 1))
    check(
        dates.parse_agenda_day("value"),
        valid_cases | dict.fromkeys(["2026-2-1", "2026", "2026-02-01T10"]),
    )


def test_times_are_parsed_as_minutes_since_midnight(check):
    check(
        dates.parse_minute_of_day("value"),
        {"0:00": 0, " 09:05 ": 545, "23:59": 1439, "24:00": None, "9:5": None},
    )


def test_calendar_names_are_spanish(check):
    names = F.concat_ws(" ", dates.weekday_name("value"), dates.month_name("value"))
    check(
        names,
        {date(2026, 1, 4): "Domingo Enero", date(2026, 9, 2): "Miércoles Septiembre"},
        "date",
    )
    check(
        dates.four_month_period("value"),
        {date(2026, 4, 30): 1, date(2026, 5, 1): 2, None: None},
        "date",
    )


def test_integer_parsing_returns_null_for_non_digits_and_overflow(check):
    invalid_inputs = ["3.0", "1e2", "\t3", "34 años", "2147483648", "٣"]
    check(
        numbers.parse_whole("value", INT),
        {" +007 ": 7, "-3": -3} | dict.fromkeys(invalid_inputs),
    )


def test_parse_money_respects_format(check):
    plain_cases = {
        "247.0": Decimal("247.00"),
        "-2.345": Decimal("-2.35"),
        "80,5": None,
        "9" * 17: None,
        "": None,
    }
    european_cases = {
        "247.0": Decimal("2470.00"),
        "1.234,56": Decimal("1234.56"),
        "1,2,3": None,
        "-": None,
    }
    check(numbers.parse_money("value", MoneyFormat.PLAIN), plain_cases)
    check(numbers.parse_money("value", MoneyFormat.EUROPEAN), european_cases)


@pytest.mark.parametrize(
    ("numerator", "denominator", "expected"),
    [
        ("4.69", 2, Decimal("2.35")),
        ("-4.69", 2, Decimal("-2.35")),
        ("4.69", -2, Decimal("-2.35")),
        ("50.00", 10_001, Decimal("0.00")),
        ("19999999999999999.98", 2, Decimal("9999999999999999.99")),
        ("1.00", 0, None),
    ],
)
def test_rounded_ratio_rounds_half_up_without_double_rounding(
    check, numerator, denominator, expected
):
    check(
        numbers.rounded_ratio("value", F.lit(denominator)),
        {Decimal(numerator): expected},
        "decimal(28,2)",
    )
