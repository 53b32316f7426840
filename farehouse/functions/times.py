"""Date and time arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_TYPE = "decimal(20,6)"
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def start_of_day(day: Column) -> Column:
    """Return midnight on the day of a date or timestamp."""
    return day.cast("date").cast("timestamp_ntz")


def hours_interval(num_hours: Column) -> Column:
    """Return an interval of `num_hours` hours."""
    return F.make_dt_interval(hours=num_hours)


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(moment) + hours_interval(F.hour(moment))


def minutes_between(start: Column, end: Column) -> Column:
    """Return minutes from `start` to `end`, rounded half away from zero to six decimal places."""
    # Interval division rounds to microseconds and the cast yields seconds, so dividing by 60 first
    # gives minutes.
    return ((end - start) / 60).cast(MINUTES_TYPE)


def iso_weekday(moment: Column) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(moment) + 1


def weekday_name_sql(weekday: str) -> str:
    """Build SQL that maps an ISO weekday number to its English name."""
    return f"get(array{WEEKDAY_NAMES}, {weekday} - 1)"


def whole_years_sql(start: str, end: str) -> str:
    """Build SQL for the number of completed calendar years, negative if `end` precedes `start`.

    A year that began on 29 February is not complete on 28 February.
    """

    def month_day_time_sql(moment: str) -> str:
        time_of_day = f"{moment} - CAST(date({moment}) AS timestamp_ntz)"
        return f"struct(month({moment}), day({moment}), {time_of_day})"

    def year_diff_sql(earlier: str, later: str) -> str:
        before_anniversary = (
            f"int({month_day_time_sql(later)} < {month_day_time_sql(earlier)})"
        )
        return f"(year({later}) - year({earlier}) - {before_anniversary})"

    return f"if({start} <= {end}, {year_diff_sql(start, end)}, -{year_diff_sql(end, start)})"
