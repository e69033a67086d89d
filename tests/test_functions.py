"""Tests for the text, date and business-rule column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rollbook.defaults import AS_OF
from rollbook.functions import dates, learners, logic, text

SPECIAL_CHAR_COLUMN = "Years in U.S. `Schools`"


@pytest.fixture
def check(spark):
    """Return a helper asserting that a single-column expression maps each key of `expected` to its value."""

    def assert_expression(
        expression, expected: dict, data_type: str = "string"
    ) -> None:
        df = spark.createDataFrame(
            [(value,) for value in expected],
            f"{text.quote_identifier(SPECIAL_CHAR_COLUMN)} {data_type}",
        )
        actual = [
            row[0]
            for row in df.select(expression(text.column(SPECIAL_CHAR_COLUMN))).collect()
        ]
        assert dict(zip(expected, actual, strict=True)) == expected

    return assert_expression


def test_null_tokens_require_exact_match(check):
    tokens = ["", "N/A", "it's", "a\\b", "é"]
    check(
        lambda _: text.nullify_tokens(SPECIAL_CHAR_COLUMN, tokens),
        {
            **dict.fromkeys(tokens),
            "N/A ": "N/A ",
            " ": " ",
            "n/a": "n/a",
            "007": "007",
            None: None,
        },
    )


def test_strips_leading_zeros(check):
    check(
        text.strip_leading_zeros,
        {"09": "9", "10": "10", "00": "", "0PK": "PK", "09,10": "9,10", None: None},
    )
    check(
        text.bare_id,
        {" 0070 ": "70", "0 1": " 1", "000": None, " ": None, "\t1": "\t1"},
    )


def test_unmapped_values_pass_through_recode_but_get_null_label(check):
    check(
        lambda value: text.recode(value, {"Advanced": "5"}),
        {"Advanced": "5", "advanced": "advanced", None: None},
    )
    check(
        lambda value: text.map_code_to_label(value, {"1": "EB"}),
        {"1": "EB", "2": None, None: None},
    )


def test_parses_only_valid_integer_scores(check):
    invalid_scores = ["412.0", "<1", "-5", "+5", " 5", "12\n", "10000", "４１２", ""]
    check(text.whole_score, {"007": 7, "9999": 9999, **dict.fromkeys(invalid_scores)})


def test_glob_supports_only_star_and_question_mark_wildcards(check):
    check(
        lambda name: text.matches_glob(name, "SKR*.csv"),
        {
            "SKR.csv": True,
            "SKR a\nb.csv": True,
            "skr1.csv": False,
            "SKR1.csv.bak": False,
            "SKR1xcsv": False,
        },
    )
    check(
        lambda name: text.matches_glob(name, "5%_?"),
        {"5%_a": True, "5x_a": False, "5%xa": False, "5%_": False},
    )


def test_predicates_are_null_safe(check):
    check(
        lambda value: logic.is_null_or_not_in(value, ["English"]),
        {"English": False, "english": True, None: True},
    )
    check(
        lambda value: logic.is_distinct_from(value, "C"),
        {"C": False, "": True, None: True},
    )
    check(
        lambda value: text.contains_pattern(value, "Monitored|Exited"),
        {"Fully_Exited": True, "ELL": False, None: False},
    )


def test_rules_are_matched_in_order(check):
    def build_rules(value):
        return [(value > 5, "large"), (value > 0, "positive")]

    check(
        lambda value: logic.first_match(build_rules(value), "other"),
        {9: "large", 1: "positive", 0: "other", None: "other"},
        "int",
    )
    check(
        lambda value: logic.all_matches(build_rules(value)),
        {9: ["large", "positive"], 1: ["positive"], None: []},
        "int",
    )


def test_parses_supported_date_formats(check):
    check(
        dates.parse_timestamp,
        {
            "2021-05-01": datetime(2021, 5, 1),
            "5/1/2021": datetime(2021, 5, 1),
            "05/01/2021 23:59:59": datetime(2021, 5, 1, 23, 59, 59),
            "2020-02-29": datetime(2020, 2, 29),
            "1/1/1900": datetime(1900, 1, 1),
            "2099-12-31": datetime(2099, 12, 31),
            # This time falls in the daylight saving gap of the session time zone.
            "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        },
    )


def test_invalid_or_unsupported_dates_parse_to_null(check):
    invalid_dates = [
        "TBD",
        "2/30/2021",
        "8/20/19",
        "12/31/9999",
        "1899-12-31",
        " 2021-05-01",
        "2021-5-1",
        "20210501",
    ]
    invalid_dates += [
        "2021-05-01\n",
        "2021-05-01T00:00:00",
        "2021-05-01 24:00:00",
        "2021-05-01 10:00",
        "13/1/2021",
        "",
        None,
    ]
    check(dates.parse_timestamp, dict.fromkeys(invalid_dates))


def test_elapsed_days_rounds_down_to_whole_days(check):
    check(
        lambda since: dates.elapsed_days(since, AS_OF),
        {
            datetime(2022, 2, 21, 12): 8,
            datetime(2022, 2, 21, 12, 0, 0, 1): 7,
            datetime(2022, 3, 1, 12): 0,
            datetime(2022, 3, 1, 12, 0, 1): -1,
            datetime(2021, 3, 1, 12): 365,
            None: None,
        },
        "timestamp_ntz",
    )


def test_is_on_date_uses_half_open_interval(check):
    check(
        lambda timestamp: dates.is_on_date(timestamp, date(2022, 2, 15)),
        {
            datetime(2022, 2, 15): True,
            datetime(2022, 2, 15, 23, 59, 59, 999999): True,
            datetime(2022, 2, 16): False,
        },
        "timestamp_ntz",
    )


def test_calendar_conversions(check):
    check(dates.school_year, {date(2021, 7, 31): 2020, date(2021, 8, 1): 2021}, "date")
    check(
        lambda day: dates.month_index_to_date(dates.to_month_index(day) + 1),
        {date(2021, 12, 31): date(2022, 1, 1)},
        "date",
    )
    check(
        lambda day: dates.format_date(day, ""),
        {date(2021, 5, 1): "20210501", None: None},
        "date",
    )
    interval_starts = {datetime(2021, 3, 14, 2, 59, 59): datetime(2021, 3, 14, 2, 30)}
    check(
        lambda timestamp: dates.floor_to_interval(timestamp, 30),
        interval_starts,
        "timestamp_ntz",
    )
    assert dates.school_year_start(AS_OF) == date(2021, 8, 1)


def test_monitoring_year_advances_on_exit_anniversary(check):
    check(
        lambda exited_at: learners.monitoring_status(exited_at, AS_OF),
        {
            datetime(2023, 1, 1): "Monitored_Year_1",
            datetime(2021, 3, 1, 12, 0, 1): "Monitored_Year_1",
            datetime(2021, 3, 1, 12): "Monitored_Year_2",
            datetime(2020, 2, 29): "Monitored_Year_3",
            datetime(2018, 3, 2): "Monitored_Year_4",
            datetime(2018, 3, 1): "Fully_Exited",
            None: None,
        },
        "timestamp_ntz",
    )


def test_is_within_years_handles_leap_days(check):
    expected_on_leap_day = {
        datetime(2023, 2, 28, 23): False,
        datetime(2023, 3, 1): True,
    }
    check(
        lambda since: dates.is_within_years(since, datetime(2024, 2, 29), 1),
        expected_on_leap_day,
        "timestamp_ntz",
    )
    check(
        lambda since: dates.is_within_years(since, datetime(2021, 2, 28), 1),
        {datetime(2020, 2, 29): True},
        "timestamp_ntz",
    )


def test_roster_status_codes(check):
    status_by_code = {
        "1": "EB",
        "0": "Did Not Qualify",
        "S": "Monitored_Year_2",
        "5": "Exited_Monitored_Complete",
    }
    check(
        lambda code: learners.derive_roster_status(code, F.lit(None)),
        {**status_by_code, None: "Never Identified", "2": None},
    )
    check(
        lambda code: learners.derive_roster_status(code, F.lit("C")),
        dict.fromkeys(["1", "2", None], "Parent Denial"),
    )


def test_non_null_dismissal_date_clears_dyslexia_status(check):
    common_cases = {"No": "Not Dyslexic", "Pending": "Pending", None: None}
    check(
        lambda flag: learners.derive_dyslexia_status(flag, F.lit(None)),
        {"Yes": "Dyslexic", **common_cases},
    )
    check(
        lambda flag: learners.derive_dyslexia_status(flag, F.lit("TBD")),
        {"Yes": "Not Dyslexic", **common_cases},
    )


def test_years_are_reported_only_for_students_in_program(check):
    years_by_status = {
        "ELL": "3",
        "Parent Denial": "3",
        "Action Required": "3",
        "Monitored_Year_1": "",
        "TDNQ": "",
    }
    check(
        lambda status: learners.reported_years(status, F.lit("5"), F.lit("3")),
        years_by_status,
    )
    check(
        lambda grade: learners.reported_years(F.lit("ELL"), grade, F.lit("3")),
        {"K": "N/A", "PK": "N/A", None: "3"},
    )


def test_receiving_services_depends_on_permission_code(check):
    common_cases = {"E": "Yes", "3": "Yes", "G": "No", None: "No"}
    check(
        lambda code: learners.receiving_services(F.lit("ELL"), code),
        {**common_cases, "A": "Yes"},
    )
    check(
        lambda code: learners.receiving_services(F.lit("TDNQ"), code),
        {**common_cases, "A": "No"},
    )
