"""Timestamp arithmetic on ``TIMESTAMP_NTZ`` values in UTC.

These functions are independent of the session time zone and locale. They avoid ``timestampdiff``,
``date_trunc`` and ``date_format``, which convert through the session time zone and shift any
timestamp that falls in its daylight-saving gap.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# UTC offset for Colombia, which does not observe daylight saving time.
LOCAL_OFFSET_HOURS = -5

# Weekday names, Monday first.
WEEKDAYS = {
    "es": ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"),
    "en": (
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ),
}

_EPOCH = datetime(1970, 1, 1)
# Epoch seconds at the start of year 1 and at the end of year 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)
_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)"
    r"(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?\z"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def utc_literal(dt: datetime | None = None) -> Column:
    """Return ``dt`` (default: now) as a UTC literal. Naive datetimes are treated as UTC."""
    dt = dt or utc_now()
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def epoch_to_utc(seconds: Column) -> Column:
    """Convert integer epoch seconds to a UTC timestamp, or null outside the years 1 to 9999."""
    timestamp = F.timestamp_add("second", seconds, utc_literal(_EPOCH))
    return F.when(seconds.between(*_EPOCH_SECONDS_RANGE), timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_seconds(time: Column) -> Column:
    """Convert a UTC timestamp to fractional epoch seconds."""
    return seconds_between(utc_literal(_EPOCH), time)


def try_parse_timestamp(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM:SS`` string as a UTC timestamp, or null if it is invalid.

    Also accepts a ``T`` separator, up to six fractional digits, and a trailing ``Z`` or an offset
    such as ``-05:00``. The offset is applied explicitly because Spark's cast silently drops it.
    """
    wall_clock = F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    offset = F.nullif(F.regexp_extract(text, _TIMESTAMP_PATTERN, 2), F.lit(""))
    signed_hhmm = F.coalesce(F.replace(offset, F.lit(":")).cast("int"), F.lit(0))
    offset_minutes = (signed_hhmm / 100).cast("int") * 60 + signed_hhmm % 100
    return wall_clock - F.expr("INTERVAL 1 MINUTE") * offset_minutes


def parse_timestamp(text: Column) -> Column:
    """Parse like :func:`try_parse_timestamp`, but fail the job on invalid non-null input."""
    parse_error = F.raise_error(F.concat(F.lit("Not a valid time: "), text))
    return F.when(text.isNotNull(), F.coalesce(try_parse_timestamp(text), parse_error))


def format_timestamp(time: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, with six-digit microseconds if nonzero."""
    text = time.cast("string")
    full_width = len("YYYY-MM-DD HH:MM:SS.ffffff")
    return F.when(text.contains("."), F.rpad(text, full_width, "0")).otherwise(text)


def local_time(time: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Convert a UTC timestamp to local time using a fixed UTC offset."""
    return time + F.make_dt_interval(hours=F.lit(offset_hours))


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def weekday_name(time: Column, lang: str = "es") -> Column:
    """Return a timestamp's weekday name in Spanish (``es``) or English (``en``)."""
    return F.get(F.lit(list(WEEKDAYS[lang])), F.weekday(time.cast("date")))
