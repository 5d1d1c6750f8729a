"""Date and timestamp expressions.

Every timestamp in the library is a ``timestamp_ntz`` in UTC. Spark's ``date_format``,
``date_trunc`` and ``timestampdiff`` convert such values through the session time zone, so they are
avoided to keep results independent of that setting.
"""

from datetime import datetime, timedelta, timezone
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)
_MIN_EPOCH_SECONDS = (datetime.min - EPOCH) // SECOND
_MAX_EPOCH_SECONDS = (datetime.max - EPOCH) // SECOND

# A full ISO 8601 date, with optional time, fractional seconds and UTC offset.
_ISO_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)"
_ISO_TIME_PATTERN = r"[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A(\d{{4}}-\d\d-\d\d(?:{_ISO_TIME_PATTERN}|\z)){_ISO_OFFSET_PATTERN}?\z"
)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@lru_cache
def utc(moment: datetime | None) -> Column:
    """Convert a datetime to a UTC timestamp literal. Naive datetimes are assumed to be UTC."""
    if moment and moment.tzinfo:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to Unix epoch seconds, rounding down."""
    return (timestamp - utc(datetime.min)).cast("bigint") + _MIN_EPOCH_SECONDS


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to Unix epoch microseconds."""
    return ((timestamp - utc(EPOCH)).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def slot_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the epoch-aligned slot of size ``width`` that contains ``timestamp``."""
    return F.floor(epoch_seconds(timestamp) / (width // SECOND))


def slot_start(slot: Column, width: timedelta) -> Column:
    """Return the start timestamp of a slot numbered by :func:`slot_index`."""
    return F.timestamp_add("SECOND", slot * (width // SECOND), utc(EPOCH))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null for 0 or outside the years 1 to 9999."""
    is_valid = (millis != 0) & millis.between(
        _MIN_EPOCH_SECONDS * 1000, _MAX_EPOCH_SECONDS * 1000
    )
    micros = F.rint(millis * 1000).cast("bigint")
    return F.when(is_valid, F.timestamp_add("MICROSECOND", micros, utc(EPOCH)))


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, returning null if it is invalid."""
    return F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp to UTC; null if invalid. A missing offset means UTC."""
    local_time = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    offset = F.translate(F.regexp_extract(text, r"[T ][^+-]*+(.*)", 1), ":", "")
    hhmm = F.when(offset == "", 0).otherwise(F.rpad(offset, 5, "0").try_cast("int"))
    offset_minutes = (hhmm / 100).cast("int") * 60 + hhmm % 100
    return F.timestamp_add("MINUTE", -offset_minutes, local_time)


def at_clock(day: Column, clock: Column) -> Column:
    """Combine a date with an ``HHMM`` string (leading zeros optional); null if it is invalid."""
    hhmm = F.when(clock.rlike(r"\A\d{0,4}\z"), F.lpad(clock, 4, "0").try_cast("int"))
    minutes = F.when(
        (hhmm < 2400) & (hhmm % 100 < 60), F.floor(hhmm / 100) * 60 + hhmm % 100
    )
    return F.timestamp_add("MINUTE", minutes, day.cast("timestamp_ntz"))


def format_compact_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss``."""
    return F.translate(F.substring_index(timestamp.cast("string"), ".", 1), "-: ", "")


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))
