"""Tests for Easter dates, holidays and working-day arithmetic."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest
from dateutil.easter import easter

from orderloom import DEFAULT_RULES
from orderloom.functions.calendar import easter_sunday, register_calendar_functions
from orderloom.operators.dimensions import dim_working_days, explode_holidays
from orderloom.queries.specifications import render_specification
from tests.builders import day, collect_sorted_rows
from tests.comparison import assert_matches_sql

CALENDAR = DEFAULT_RULES.calendar


def test_easter_sunday_matches_dateutil_for_all_gregorian_years(spark):
    years_df = spark.range(1500, 10_002).selectExpr("int(id) AS jahr")
    actual = dict(years_df.select("jahr", easter_sunday("jahr")).collect())
    assert actual == {
        year: easter(year) if 1583 <= year <= 9999 else None for year in actual
    }
    assert [str(actual[year]) for year in (2024, 2025)] == ["2024-03-31", "2025-04-20"]


def test_holidays_on_same_date_produce_separate_rows(spark):
    holidays_2008 = collect_sorted_rows(
        explode_holidays(spark.sql("SELECT 2008 AS jahr")), "holiday", "datum"
    )
    assert len(holidays_2008) == 10
    may_day_holidays = [
        name
        for name, holiday_date in holidays_2008
        if holiday_date == day("2008-05-01")
    ]
    assert may_day_holidays == ["Christi Himmelfahrt", "Tag der Arbeit"]


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ("2025-01-06", "2025-01-10", 4),
        ("2025-01-10", "2025-01-13", 1),
        ("2024-12-31", "2025-01-02", 1),
        ("2025-04-17", "2025-04-21", 0),
        ("2023-12-31", "2024-12-31", 252),
        ("2024-12-31", "2025-12-31", 251),
        ("2025-01-13", "2025-01-06", 0),
    ],
)
def test_known_working_day_counts(start, end, expected):
    assert CALENDAR.count_between(day(start), day(end)) == expected


def test_spark_working_day_count_matches_python_reference(spark):
    rng = Random(1)
    dates = [day("2019-06-01") + timedelta(rng.randrange(4200)) for _ in range(600)]
    dates += [
        None,
        CALENDAR.first_day,
        CALENDAR.last_day,
        day("1900-01-01"),
        day("2205-01-01"),
    ]
    date_ranges_df = spark.createDataFrame(
        list(zip(dates, dates[1:])), "since date, through date"
    )
    for start, end, count in date_ranges_df.select(
        "*", CALENDAR.between("since", "through")
    ).collect():
        working_days = CALENDAR.working_days if start and end else ()
        assert count == sum(start < working_day <= end for working_day in working_days)


def test_working_day_dimension(spark, empty):
    dimension_df = dim_working_days(spark, DEFAULT_RULES)
    assert_matches_sql(dimension_df, render_specification("dim_working_days"), empty)


def test_calendar_functions_in_sql(spark):
    register_calendar_functions(spark, CALENDAR)
    result_df = spark.sql(
        "SELECT fn_easter_sunday(jahr) AS easter, "
        "fn_working_days_between(make_date(jahr, 1, 1), make_date(jahr, 1, 31)) AS january "
        "FROM VALUES (2025), (NULL) AS years(jahr)"
    )
    assert collect_sorted_rows(result_df) == [(None, 0), (day("2025-04-20"), 22)]
