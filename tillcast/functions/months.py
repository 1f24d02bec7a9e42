"""Calendar arithmetic on months. Nothing here depends on the session time zone."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    dayofmonth,
    month,
    quarter,
    trunc,
    year,
)

# The calendar fields that models use as numeric regressors, in coefficient order.
CALENDAR_REGRESSORS = ("year", "month", "quarter")


def month_start(time: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(time, "month")


def month_number(day: Column | str) -> Column:
    """Return the number of months since January 1970."""
    return year(day) * 12 + month(day) - (1970 * 12 + 1)


def months_from(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def month_name(day: Column | str) -> Column:
    """Return the full English name of the month."""
    return date_format(day, "MMMM")


def iso_date(day: Column) -> Column:
    """Format a date as a ``yyyy-MM-dd`` string."""
    return day.cast("string")


def calendar_regressors(day: Column | str) -> dict[str, Column]:
    """Return the year, month and quarter columns, keyed by name."""
    return dict(zip(CALENDAR_REGRESSORS, (year(day), month(day), quarter(day))))


def calendar_fields(day: Column | str) -> dict[str, Column]:
    """Return the calendar regressors plus the feature table's two descriptive columns."""
    return calendar_regressors(day) | {
        "month_name": month_name(day),
        "day_of_month": dayofmonth(day),
    }


class TimeStep(NamedTuple):
    """A time series frequency: its SQL date-add function, difference function and NumPy unit."""

    advance: str
    between: Callable[[Column | str, Column | str], Column]
    unit: str


TIME_STEPS = {
    "month": TimeStep("add_months", months_from, "M"),
    "day": TimeStep("date_add", lambda start, end: datediff(end, start), "D"),
}
