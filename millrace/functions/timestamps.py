"""Date and timestamp functions. All use ``timestamp_ntz``, so results are independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    concat_ws,
    get,
    hour,
    lit,
    nullifzero,
    split,
    substring,
    substring_index,
    timestamp_add,
    to_date,
    translate,
    trunc,
    weekday,
    when,
)

from millrace.functions import ColumnOrName, column

MICROSECOND = timedelta(microseconds=1)
MONTH_NAMES = "January February March April May June July August September October November December".split()
WEEKDAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

_YEAR = r"(?!0000)\d{4}"
_DAY = rf"{_YEAR}-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d"

# Timestamp regexes: the first matches yyyy-MM-dd HH:mm:ss, and the second also accepts yyyy-MM-ddTHH:mm:ssZ.
PLAIN_TIME = rf"{_DAY} {_CLOCK}"
PLAIN_OR_ISO_TIME = rf"{_DAY}(?: {_CLOCK}|T{_CLOCK}Z)"
# Date formats that are always accepted, and the regex that matches them.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-ddTHH:mm:ss", "yyyy/MM/dd")
ANY_DATE = rf"{_DAY}(?:T{_CLOCK})?|{_YEAR}/\d\d/\d\d"


def time_literal(value: datetime | date | str | None) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret a ``datetime`` in the system time zone."""
    return lit(None if value is None else str(value)).cast("timestamp_ntz")


def parse_time(text: ColumnOrName, pattern: str = PLAIN_TIME) -> Column:
    """Parse a timestamp, returning null if it is invalid or doesn't fully match the regex ``pattern``."""
    text = column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast("timestamp_ntz"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in any of the ``DATE_FORMATS``, returning null for invalid input."""
    text = column(text)
    timestamp = translate(text, "/", "-").try_cast("timestamp_ntz")
    return when(text.rlike(rf"\A(?:{ANY_DATE})\z"), timestamp.cast("date"))


def parse_date_as(text: ColumnOrName, fmt: str) -> Column:
    """Parse a date, returning null if it is invalid or doesn't exactly match ``fmt`` (e.g. ``dd.MM.yyyy``)."""
    parts = ("yyyy", "MM", "dd")
    if sorted(re.findall(r"y+|M+|d+|[Hms]", fmt)) != sorted(parts):
        raise ValueError(
            f"A date form has yyyy, MM and dd once each, and no time of day; {fmt!r} doesn't."
        )
    text, pattern = column(text), re.sub("[yMd]", r"\\d", re.escape(fmt))
    iso_date = concat_ws(
        "-", *(substring(text, fmt.index(part) + 1, len(part)) for part in parts)
    )
    return when(text.rlike(rf"\A{pattern}\z"), parse_date(iso_date))


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(column(timestamp).cast("string"), ".", 1)


def shift_time(timestamp: ColumnOrName, amount: Column | int, unit: str) -> Column:
    """Add ``amount`` seconds, minutes, hours, days, weeks, months, quarters or years to a timestamp."""
    return timestamp_add(unit, lit(amount), column(timestamp).cast("timestamp_ntz"))


def moved(timestamp: datetime, delta: timedelta) -> datetime:
    """Return ``timestamp + delta``, clamped between ``datetime.min`` and ``datetime.max``."""
    return timestamp + max(
        datetime.min - timestamp, min(delta, datetime.max - timestamp)
    )


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch, interpreting the ``timestamp_ntz`` value as UTC."""
    elapsed = column(timestamp).cast("timestamp_ntz") - time_literal("1970-01-01")
    return call_function("div", elapsed, lit(MICROSECOND))


def in_period(timestamp: ColumnOrName, year: int, month: int | None = None) -> Column:
    """Return whether the timestamp is in the given year or month. Uses a range filter to allow predicate pushdown."""
    start = date(year, month or 1, 1)
    end = date(year + 1, 1, 1) if month in (None, 12) else date(year, month + 1, 1)
    return (column(timestamp) >= time_literal(start)) & (
        column(timestamp) < time_literal(end)
    )


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(to_date(timestamp), "month")


def hour_start(timestamp: ColumnOrName) -> Column:
    return shift_time(to_date(timestamp), hour(timestamp), "hour")


def weekday_number(timestamp: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp) + 1


def month_name(number: ColumnOrName) -> Column:
    return get(_string_array(MONTH_NAMES), column(number) - 1)


def weekday_name(number: ColumnOrName) -> Column:
    return get(_string_array(WEEKDAY_NAMES), column(number) - 1)


def calendar_position(name: ColumnOrName, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Return a 1-based sort key that puts month or weekday names in calendar order, or null for unknown names."""
    return nullifzero(array_position(_string_array(names), column(name))).cast("int")


def calendar_fields(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the year, month, and full English month and weekday names. All are null for a null timestamp."""
    return {
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "month_name": month_name(F.month(timestamp)),
        "dow": weekday_name(weekday_number(timestamp)),
    }


def _string_array(names: Sequence[str]) -> Column:
    return split(lit(",".join(names)), ",")
