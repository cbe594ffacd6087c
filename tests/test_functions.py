"""Edge-case tests for date and order status column expressions."""

from datetime import date, datetime

from stallbook.functions.dates import age_in_years, timestamp_literal, report_period
from stallbook.functions.status import progress


def evaluate(spark, expression, schema, *rows):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_report_period_year_is_unsigned_and_padded_to_four_digits(spark):
    days = [("0001-01-01",), ("2024-12-31",), ("10000-01-01",), (None,)]
    days_df = spark.createDataFrame(days, "day string").selectExpr("CAST(day AS date)")
    periods = [period for (period,) in days_df.select(report_period("day")).collect()]
    assert periods == ["0001-01", "2024-12", "10000-01", None]


def test_leap_day_birthday_increments_age_on_march_first_in_non_leap_years(spark):
    days = (date(2000, 2, 28), date(2024, 2, 29), date(2025, 2, 28), date(2025, 3, 1))
    rows = [(date(2000, 2, 29), day) for day in days]
    ages = evaluate(spark, age_in_years("born", "day"), "born date, day date", *rows)
    assert ages == [-1, 24, 24, 25]


def test_timestamp_literal_preserves_time_in_session_dst_gap(spark):
    auckland_dst_gap_time = datetime(2024, 9, 29, 2, 30)
    assert (
        spark.range(1).select(timestamp_literal(auckland_dst_gap_time)).first()[0]
        == auckland_dst_gap_time
    )


def test_unknown_statuses_rank_after_null_and_before_created(spark):
    statuses = [
        (None,),
        ("Done",),
        ("created",),
        ("in progress",),
        ("delivery",),
        ("done",),
    ]
    assert evaluate(spark, progress(), "order_status string", *statuses) == [
        -1,
        0,
        1,
        2,
        3,
        4,
    ]
