"""Date helpers for reporting periods, lead times and load timestamps."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_FORMAT = "yyyy-MM"


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert to naive UTC, the format of stored load times. Naive input is assumed to be UTC."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return to_naive_utc(datetime.now(UTC))


def timestamp_literal(value: date | datetime) -> Column:
    """Return a timestamp literal independent of the session time zone. Dates map to midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def order_month() -> Column:
    """Truncate the order date to its month. Cheaper to group by than the formatted period."""
    return F.trunc("order_created_date", "month").alias("month")


def report_period(date_col: Column | str = "month") -> Column:
    """Format ``date_col`` as a year-month string, such as '2024-12'."""
    # Spark prefixes years above 9999 with "+"; these can come from mistyped or placeholder dates.
    return F.ltrim(F.date_format(date_col, PERIOD_FORMAT), F.lit("+")).alias(
        "report_period"
    )


def month_number(date_col: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def lead_days() -> Column:
    """Return the days from order creation to completion, or null for open orders."""
    return F.datediff("order_completion_date", "order_created_date")


def age_in_years(birthday_col: str, as_of_col: str) -> Column:
    """Return the age in whole years as of ``as_of_col``; negative before birth.

    In non-leap years, a 29 February birthday is treated as 1 March.
    """

    def to_yyyymmdd(column: str) -> Column:
        return (
            F.year(column).cast("long") * 10_000
            + F.month(column) * 100
            + F.dayofmonth(column)
        )

    return F.floor((to_yyyymmdd(as_of_col) - to_yyyymmdd(birthday_col)) / 10_000)
