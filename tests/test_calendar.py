import calendar
from datetime import date, timedelta

from tests.tables import day
from trowel.functions import calendar as sql
from trowel.functions.expressions import aliased_columns
from trowel.periods import Week, month_start, reporting_periods

DAYS = [date(2023, 12, 1) + timedelta(offset) for offset in range(1200)]


def reference_week_days(input_date: date) -> list[date]:
    """Return the dates in the reporting week containing ``input_date``, computed independently of trowel."""
    last_day = calendar.monthrange(input_date.year, input_date.month)[1]
    week_ranges = (range(1, 8), range(8, 15), range(15, 22), range(22, last_day + 1))
    return [
        input_date.replace(day=day_num)
        for week_range in week_ranges
        if input_date.day in week_range
        for day_num in week_range
    ]


def test_weeks_match_reference_calendar_for_all_dates():
    for input_date in DAYS:
        week, expected_dates = Week.of(input_date), reference_week_days(input_date)
        assert (week.start, week.end) == (expected_dates[0], expected_dates[-1])
        assert week.wednesdays == sum(
            d.weekday() == calendar.WEDNESDAY for d in expected_dates
        )


def test_sql_expressions_match_week_objects(spark):
    weeks_df = spark.sql(f"SELECT {sql.explode_dates(DAYS)} AS day").select(
        "day",
        *aliased_columns(
            index=sql.week_index("day"),
            first=sql.week_start("day"),
            last=sql.week_end("first"),
            pay_days=sql.wednesdays("first", "last"),
            from_index=sql.start_of_indexed_week("index"),
        ),
    )
    for input_date, *actual in weeks_df.collect():
        week = Week.of(input_date)
        assert actual == [week.index, week.start, week.end, week.wednesdays, week.start]


def test_four_months_of_2026_have_two_pay_days_in_their_last_week():
    assert [
        month
        for month in range(1, 13)
        if Week.of(date(2026, month, 22)).wednesdays == 2
    ] == [4, 7, 9, 12]


def test_week_combinations_include_only_started_weeks():
    periods = reporting_periods(
        day("2026-09-01"), day("2026-09-01"), today=day("2026-09-15")
    )
    labels = {period.week_key: period.label for period in periods}
    assert sorted(labels) == ["1", "12", "123", "13", "2", "23", "3"]
    assert (labels["13"], labels["123"]) == (
        "W1+W3 of September 2026",
        "September 2026",
    )


def test_quarter_requires_first_month_and_is_truncated_at_window_end():
    periods = reporting_periods(
        day("2026-02-01"), day("2026-08-01"), today=day("2026-09-17")
    )
    assert {
        period.label: len(period.weeks) for period in periods if period.is_quarter
    } == {"Q2 2026": 12, "Q3 2026": 8}


def test_each_month_has_one_whole_month_period_for_any_as_of_date():
    for today in DAYS[::11]:
        periods = reporting_periods(month_start(today, -3), today, today)
        whole_months = [period.month for period in periods if period.is_whole_month]
        assert whole_months == [month_start(today, offset) for offset in range(-3, 1)]
        assert all(period.weeks[-1].start <= today for period in periods)
