"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight saving gap. These functions avoid that by using only casts and intervals.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    make_dt_interval,
    regexp_substr,
    substring_index,
    trunc,
)

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def timestamp_ntz_literal(value: datetime | date | str) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def minute_interval(minutes: Column | int) -> Column:
    return make_dt_interval(mins=lit(minutes).cast("int"))


def format_timestamp(column: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(col(column).cast("string"), ".", 1)


def parse_time(text: Column | str) -> Column:
    """Parse a timestamp in exactly the format of :func:`format_timestamp`, returning null for invalid input."""
    return regexp_substr(text, lit(_TIMESTAMP_PATTERN)).try_cast("timestamp_ntz")


def day_of(column: str) -> Column:
    return col(column).cast("date")


def week_start_of(column: str) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(day_of(column), "week")


def time_slot_index(column: str, width_minutes: int) -> Column:
    """Return the index of the clock-aligned time slot containing the timestamp."""
    seconds = (col(column) - timestamp_ntz_literal(date.min)).cast("bigint")
    return call_function("div", seconds, lit(60 * width_minutes))


def time_slot_start(slot_index: Column, width_minutes: int) -> Column:
    """Return the start timestamp for a slot index from :func:`time_slot_index`."""
    return timestamp_ntz_literal(date.min) + minute_interval(width_minutes) * slot_index
