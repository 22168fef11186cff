"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_date,
    unix_micros,
    when,
)

from quotelake.functions.columns import ColumnOrName, column, floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
SLOT = 15 * MINUTE  # Polling interval
HOUR = 60 * MINUTE
DAY = 24 * HOUR
SLOTS_PER_HOUR = HOUR // SLOT
SLOTS_PER_DAY = DAY // SLOT

_ISO_LOCAL = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d++)?"
_ISO_ZONE = r"(Z|[+-]\d\d:\d\d)"


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def period_index(instant: ColumnOrName, period_micros: int) -> Column:
    """Return the number of whole periods of ``period_micros`` microseconds since the Unix epoch."""
    return floor_div(unix_micros(instant), period_micros)


def period_start(period: ColumnOrName, period_micros: int) -> Column:
    return timestamp_micros(column(period).cast("bigint") * period_micros)


def hour_start(instant: ColumnOrName) -> Column:
    return period_start(period_index(instant, HOUR), HOUR)


def epoch_day_to_date(day: ColumnOrName) -> Column:
    return date_from_unix_date(column(day).cast("int"))


def slot_to_date(slot: ColumnOrName) -> Column:
    return epoch_day_to_date(floor_div(slot, SLOTS_PER_DAY))


def utc_date(instant: ColumnOrName) -> Column:
    return epoch_day_to_date(period_index(instant, DAY))


def start_of_day(date: ColumnOrName) -> Column:
    return period_start(unix_date(date), DAY)


def format_utc_timestamp(instant: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = timestamp_add("SECOND", period_index(instant, SECOND), epoch)
    return translate(utc_timestamp.cast("string"), " ", "T")


def format_iso(instant: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``, omitting fractional seconds if zero."""
    micros = pmod(unix_micros(instant), lit(SECOND))
    fraction = when(
        micros != 0, concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    ).otherwise("")
    return concat(format_utc_timestamp(instant), fraction, lit("+00:00"))


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 date and time into a timestamp, returning null for any other input.

    The offset defaults to UTC, and precision is truncated to microseconds. The format is validated
    first because Spark's cast also accepts date-only strings, time zone names and padded text.
    """
    text = column(text)
    with_offset = when(text.rlike(_ISO_LOCAL + _ISO_ZONE + r"\z"), text).when(
        text.rlike(_ISO_LOCAL + r"\z"), concat(text, lit("Z"))
    )
    return with_offset.try_cast("timestamp")
