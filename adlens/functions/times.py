"""Time parsing and formatting that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A request time is valid only in exactly this shape, and only if it is a real calendar time.
REQUEST_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

_EPOCH_MILLIS_PATTERN = r"^[+-]?[0-9]+\z"
_MILLIS_PER_DAY = 86_400_000
_DAYS_PER_CYCLE = 146_097  # the calendar repeats every 400 years


def request_time(c: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into a timestamp without time zone.

    Anything else (slashes, empty text, impossible dates) gives NULL.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    return F.when(
        c.rlike(REQUEST_TIME_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                 part(18, 2)),
    )


def _padded(number: Column, width: int) -> Column:
    """A number as text with zeros in front; longer ones stay whole."""
    return F.format_string(f"%0{width}d", number)


def format_epoch_millis(c: Column) -> Column:
    """Epoch-millisecond text as ``yyyy-MM-dd HH:mm:ss`` in UTC, milliseconds dropped.

    ``''`` stays ``''``; NULL or text that is not an optional sign and digits gives NULL, as do numbers
    beyond 64 bits. Years after 9999 have more digits; the year before 1 is 0000, then -001. Dates are
    worked out within one 400-year cycle of the calendar, so every year can be written and the session
    time zone never applies.
    """
    ms = F.when(c.rlike(_EPOCH_MILLIS_PATTERN), c.try_cast("bigint"))
    in_day = F.pmod(ms, F.lit(_MILLIS_PER_DAY))
    days = F.call_function("div", ms, F.lit(_MILLIS_PER_DAY)) - F.when(ms % _MILLIS_PER_DAY < 0, 1).otherwise(0)
    in_cycle = F.pmod(days, F.lit(_DAYS_PER_CYCLE)).cast("int")
    date = F.date_add(F.lit("1970-01-01").cast("date"), in_cycle)
    year = F.year(date) + F.call_function("div", days - in_cycle, F.lit(_DAYS_PER_CYCLE)) * 400
    day = F.concat_ws("-", _padded(year, 4), _padded(F.month(date), 2), _padded(F.dayofmonth(date), 2))
    seconds = F.call_function("div", in_day, F.lit(1000))
    clock = F.concat_ws(":", *[_padded(F.call_function("div", seconds, F.lit(unit)) % 60, 2) for unit in (60, 1)])
    hour = _padded(F.call_function("div", seconds, F.lit(3600)), 2)
    return F.when(c == F.lit(""), F.lit("")).when(ms.isNotNull(), F.concat(day, F.lit(" "), hour, F.lit(":"), clock))


def request_hour(c: Column) -> Column:
    """The request time truncated to its hour, as a timestamp without time zone (or NULL)."""
    return F.when(request_time(c).isNotNull(), request_time(F.concat(F.substring(c, 1, 13), F.lit(":00:00"))))
