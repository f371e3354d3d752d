"""Date and timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    substring,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

KOREA_UTC_OFFSET_HOURS = 9
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def periods_since_epoch(
    instant: Column | str, period_seconds: int, utc_offset_hours: int = 0
) -> Column:
    """Count the whole periods between the Unix epoch and the timestamp, using exact integer arithmetic."""
    micros = (
        unix_micros(instant) + utc_offset_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    )
    period_micros = lit(period_seconds * MICROS_PER_SECOND).cast("long")
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def floor_to(instant: Column | str, period_seconds: int) -> Column:
    """Round the timestamp down to a multiple of `period_seconds`."""
    return timestamp_seconds(
        periods_since_epoch(instant, period_seconds) * period_seconds
    )


def day_of(instant: Column | str, utc_offset_hours: int = 0) -> Column:
    return date_from_unix_date(
        periods_since_epoch(instant, SECONDS_PER_DAY, utc_offset_hours).cast("int")
    )


def hour_of(instant: Column | str, utc_offset_hours: int = 0) -> Column:
    return pmod(
        periods_since_epoch(instant, SECONDS_PER_HOUR, utc_offset_hours), lit(24)
    ).cast("int")


def week_of(instant: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return trunc(day_of(instant), "week")


def within_days(instant: str, start_date: date | None, end_date: date | None) -> Column:
    """Build a predicate for an inclusive UTC date range that can be pushed down to the file scan."""
    in_range = lit(True)
    if start_date is not None:
        in_range &= col(instant) >= datetime.combine(start_date, time(), UTC)
    if end_date is not None:
        in_range &= col(instant) < datetime.combine(
            end_date + timedelta(days=1), time(), UTC
        )
    return in_range


def parse_instant(text_col: str, separator: str = " ", suffix: str = "") -> Column:
    """Parse `yyyy-MM-dd<separator>HH:mm:ss<suffix>` as UTC; null for other formats and invalid timestamps."""
    pattern = rf"\A(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d{suffix}\z"
    return when(
        col(text_col).rlike(pattern),
        concat(substring(text_col, 1, 19), lit("Z")).try_cast("timestamp"),
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def is_within_delay(
    start: Column | str, end: Column | str, max_delay: timedelta
) -> Column:
    """Check whether `end` is at most `max_delay` after `start`."""
    return micros_between(start, end) <= max_delay // timedelta(microseconds=1)
