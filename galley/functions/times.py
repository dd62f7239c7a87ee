"""Column expressions for timestamps and UTC dates. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    get,
    lit,
    month,
    nullif,
    pmod,
    regexp_extract,
    sequence,
    timestamp_micros,
    trunc,
    unix_micros,
    weekday,
    when,
    year,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# ISO 8601 with microseconds, as a Spark datetime pattern.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_COMPLETE_ISO = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)$"
# Capture groups: date, hour and minute, seconds, UTC offset. Only the date is required.
_PARTIAL_ISO = r"^\s*(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\s*$"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Malformed or out-of-range values yield null."""

    def extract_group(group: int, default: str | None) -> Column:
        return coalesce(
            nullif(regexp_extract(text, _PARTIAL_ISO, group), lit("")), lit(default)
        )

    normalized = concat(
        extract_group(1, None),
        lit("T"),
        extract_group(2, "00:00"),
        extract_group(3, ":00"),
        extract_group(4, "Z"),
    )
    return (
        when(text.rlike(_COMPLETE_ISO), text)
        .otherwise(normalized)
        .try_cast("timestamp")
    )


def parse_date(text: Column) -> Column:
    """Parse the date part of an ISO 8601 string, ignoring any offset. Malformed input or an invalid date yields null."""
    return regexp_extract(text, _PARTIAL_ISO, 1).try_cast("date")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, for comparison with multiples of SECOND, MINUTE, HOUR and DAY."""
    return unix_micros(end) - unix_micros(start)


def floor_periods(micros: Column, period: int) -> Column:
    """Floor-divide `micros` by `period` using integer arithmetic."""
    return call_function("div", micros - pmod(micros, lit(period)), lit(period))


def period_index(time: Column | str, period: int) -> Column:
    """Return the index of the time bucket containing `time`, with buckets of `period` microseconds from the epoch."""
    return floor_periods(unix_micros(time), period)


def period_start(time: Column | str, period: int) -> Column:
    return timestamp_micros(period_index(time, period) * period)


def day_index_range(
    start: Column | str, end: Column | str, before: int = 0, after: int = 0
) -> Column:
    """Return the UTC day indices from `start - before` through `end + after`, with both offsets in microseconds."""
    start_micros = unix_micros(start) - before
    end_micros = unix_micros(end) + after
    return sequence(floor_periods(start_micros, DAY), floor_periods(end_micros, DAY))


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(period_index(time, DAY))


def utc_hour(time: Column | str) -> Column:
    return pmod(period_index(time, HOUR), lit(24)).cast("int")


def day_name(date: Column | str) -> Column:
    """Return the English weekday name, Monday to Sunday."""
    names = expr(
        "array('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')"
    )
    return get(names, weekday(date))


def is_weekend(date: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday, or false if it is null."""
    return coalesce(weekday(date) >= 5, lit(False))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    return trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential calendar month index, for computing differences in months."""
    return year(date) * 12 + month(date)
