from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest

from ordermill.functions.dates import business_days_between, is_month_only, parse_date
from ordermill.functions.free_form_dates import parse_free_form_date
from tests.support import evaluate_column_function, make_df, settings, collect_tuples

STANDARD_DATES = {
    "2021-06-08": datetime(2021, 6, 8),
    " 2021-06 ": datetime(2021, 6, 1),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    "3/4/2024": datetime(2024, 3, 4),
    " 12/31/1500": datetime(1500, 12, 31),
}
# Synthetic malformed values and out-of-range dates.
INVALID_DATES = [
    None,
    "",
    "pending",
    "--",
    "see note",
    "2023-02-30",
    "2023-13",
    "2/29/2023",
    "0000-01-01",
    "2023-03-01 24:00:00",
    "2023-03-01 10:61:00",
    "31 April 2024",
    "13/13/2024",
    "5 Marsh 2024",
    "March",
    "12",
    "today",
    "20241345",
    "12:30",
    "5 March 2024 late",
    "@",
    "2024-03-05 14:00 pm",
]


@pytest.fixture(params=["UTC", "America/Los_Angeles"], autouse=True)
def any_time_zone(spark, request):
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_parse_date_accepts_only_standard_formats(spark):
    nonstandard_dates = [
        "2023",
        "2023-3-1",
        "2023-03-01 10:00",
        "2023-03-01T10:00:00Z",
        "3/4/24",
        "5 March 2024",
    ]
    expected = STANDARD_DATES | dict.fromkeys(INVALID_DATES + nonstandard_dates)
    assert evaluate_column_function(spark, parse_date, expected) == expected


def test_is_month_only(spark):
    expected = {"2021-06": True, " 2021-06 ": True, "2021-06-01": False, None: False}
    assert evaluate_column_function(spark, is_month_only, expected) == expected


def test_parse_free_form_date(spark):
    date_strings = [
        "5 March 2024",
        "05-MAR-2024",
        "5-Mar-24",
        "Mar 5, 2024",
        "March 5th, 2024",
        "5th of March 2024",
        "Tuesday, 5 March 2024",
        "Tue Mar. 5 2024",
        "05mar2024",
        "20240305",
        "2024/03/05",
        "2024.3.5",
        "2024-Mar-05",
        "3-5-2024",
        "3/5/24",
        "  5\u00a0march  2024 ",
    ]
    timestamp_strings = [
        "5 March 2024 14:30",
        "3/5/2024 2:30 PM",
        "March 5, 2024 at 02:30:00pm",
        "20240305T143000Z",
        "20240305143000",
        "2024-03-05T14:30:00+02:00",
        "Tue, 05 Mar 2024 14:30:00 GMT",
    ]
    expected = {
        **STANDARD_DATES,
        **dict.fromkeys(INVALID_DATES),
        **dict.fromkeys(date_strings, datetime(2024, 3, 5)),
        **dict.fromkeys(timestamp_strings, datetime(2024, 3, 5, 14, 30)),
        **dict.fromkeys(
            ["March 2024", "Mar-2024", "2024/03", "3/2024", "2024 March"],
            datetime(2024, 3, 1),
        ),
        "2024": datetime(2024, 1, 1),
        "25.12.2024": datetime(2024, 12, 25),
        "1 Sept 99": datetime(1999, 9, 1),
        "1st August 2024": datetime(2024, 8, 1),
        "5 May 2024 12:05 AM": datetime(2024, 5, 5, 0, 5),
        "5 May 2024 12 pm": datetime(2024, 5, 5, 12),
        "5 May 2024 11:05 pm": datetime(2024, 5, 5, 23, 5),
        "2024-03-05 01:02:03.25": datetime(2024, 3, 5, 1, 2, 3, 250000),
    }
    assert evaluate_column_function(spark, parse_free_form_date, expected) == expected


def test_all_leap_year_dates_round_trip_in_each_format(spark):
    formats = [
        "%d %B %Y",
        "%b %d, %Y",
        "%d-%b-%y",
        "%Y%m%d",
        "%Y/%m/%d",
        "%A, %B %d %Y",
        "%m-%d-%Y",
    ]
    days = [datetime(2024, 1, 1) + timedelta(days=offset) for offset in range(366)]
    expected = {day.strftime(fmt): day for day, fmt in product(days, formats)}
    assert evaluate_column_function(spark, parse_free_form_date, expected) == expected


def test_business_days_match_numpy_in_both_directions(spark):
    start_dates = [date(1969, 12, 24), date(2023, 12, 22), date(2024, 2, 24)]
    days = [
        start + timedelta(days=offset) for start in start_dates for offset in range(12)
    ]
    pairs = make_df(spark, "start date, end date", product(days, days))
    for start, end, count in collect_tuples(
        pairs.select("*", business_days_between(pairs.start, pairs.end))
    ):
        assert count == np.busday_count(start, end), (start, end)


def test_business_days_ignore_time_of_day_and_propagate_nulls(spark):
    monday = datetime(2023, 3, 6, 23)
    saturday = datetime(2023, 3, 11, 1)
    cases = [
        (monday, monday + timedelta(hours=2), 1),
        (monday, monday - timedelta(hours=2), 0),
        (monday, monday - timedelta(days=1), -1),
        (saturday, saturday - timedelta(days=1), 0),
        (None, monday, None),
        (monday, None, None),
    ]
    pairs = make_df(
        spark, "start timestamp_ntz, end timestamp_ntz", [case[:2] for case in cases]
    )
    assert (
        collect_tuples(pairs.select("*", business_days_between(pairs.start, pairs.end)))
        == cases
    )
