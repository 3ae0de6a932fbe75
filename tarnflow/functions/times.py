"""Timestamp expressions that do not depend on the session time zone.

Several built-ins (``date_trunc``, ``date_format``, ``timestampdiff``) convert ``timestamp_ntz``
through the session time zone, shifting values that fall in a DST gap. These helpers avoid that.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnflow.functions.text import is_full_match

MINUTE = 60
HOUR = 60 * MINUTE

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
TIMESTAMP_PATTERN = f"{DATE_PATTERN} {TIME_PATTERN}"
DATE_OR_TIMESTAMP_PATTERN = f"{DATE_PATTERN}(?: {TIME_PATTERN})?"

_EPOCH = datetime(1970, 1, 1)


def time_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the same wall-clock time as ``value``."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_timestamp(
    text: Column, shape: str = TIMESTAMP_PATTERN, strict: bool = False
) -> Column:
    """Parse strings that fully match the ``shape`` regex and represent a valid timestamp.

    Null and empty strings return null. Invalid input returns null, or fails the job if ``strict``.
    """
    parsed = F.when(is_full_match(text, shape), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("Unparsable time text: "), text))
    return F.coalesce(parsed, F.when(text != "", parse_error))


def date_parts(time: Column, prefix: str) -> dict[str, Column]:
    """Return ``<prefix>_year``, ``<prefix>_month`` and ``<prefix>_day`` as ``bigint`` columns."""
    return {
        f"{prefix}_year": F.year(time).cast("bigint"),
        f"{prefix}_month": F.month(time).cast("bigint"),
        f"{prefix}_day": F.dayofmonth(time).cast("bigint"),
    }


def month_start(time: Column) -> Column:
    """Return the first day of the calendar month as a date."""
    return F.trunc(time.cast("date"), "month")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def periods_between(start: Column, end: Column, seconds: int = 1) -> Column:
    """Return the time from ``start`` to ``end`` in periods of ``seconds``, rounded down."""
    return F.floor((end - start).cast("decimal(18,6)") / seconds).cast("bigint")


def time_bucket(time: Column, seconds: int) -> Column:
    """Return the index of the ``seconds``-wide bucket since the epoch, non-decreasing in time."""
    return periods_between(time_literal(_EPOCH), time, seconds)


def epoch_micros(time: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return ((time - time_literal(_EPOCH)).cast("decimal(18,6)") * 10**6).cast("bigint")


def iso_millis(time: Column) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS.mmmZ``, truncated to milliseconds with no time zone shift."""
    text = time.cast("string")
    millis = F.rpad(F.substring(text, 21, 3), 3, "0")
    date_part = F.substring(text, 1, 10)
    time_part = F.substring(text, 12, 8)
    return F.concat(date_part, F.lit("T"), time_part, F.lit("."), millis, F.lit("Z"))
