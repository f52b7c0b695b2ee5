"""Column expressions for timestamps without a time zone (``TIMESTAMP_NTZ``).

Nothing here depends on the session time zone. ``date_trunc``, ``date_format`` and
``timestampdiff`` do, as they convert to a zoned timestamp first, so they are avoided.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.numbers import parse_number

MICROS_PER_SECOND = 1_000_000

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_OF_DAY = r"\d{2}:\d{2}(?::\d{2}(?:\.\d++)?)?"
_OFFSET = r"(?:Z|[+-]\d{2}:\d{2})"
_ISO_TIME = rf"^ *({_DATE}(?= *\z)|{_DATE}[ T]{_TIME_OF_DAY}){_OFFSET}? *\z"
_COMPACT_TIME = r"^ *(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})"
_USER_TIME = rf"^{_DATE}(?: \d{{2}}:\d{{2}}(?::\d{{2}})?)?\z"

# Range of epoch seconds covering the years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def _epoch() -> Column:
    return time_literal(date(1970, 1, 1))


def time_literal(value: date) -> Column:
    """Build an NTZ literal from a date or naive datetime; ``lit`` would assume the local zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def before_date(column: str, day: date) -> Column:
    """Return true if the timestamp column is before the start of ``day``."""
    return F.col(column) < time_literal(day)


def duration(text: str) -> Column:
    """Build an interval literal, such as ``duration("7 days")``."""
    return F.expr(f"INTERVAL {text}")


def parse_time(text: Column) -> Column:
    """Parse an ISO date or datetime; null if invalid. A UTC offset is dropped, not applied."""
    return F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")


def parse_news_time(text: Column) -> Column:
    """Parse like :func:`parse_time`, also accepting ``yyyyMMddTHHmmss`` and ``yyyyMMddTHHmm``."""
    text = F.regexp_replace(text, _COMPACT_TIME + r"(\d{2}) *\z", "$1-$2-$3 $4:$5:$6")
    return parse_time(F.regexp_replace(text, _COMPACT_TIME + r" *\z", "$1-$2-$3 $4:$5"))


def parse_user_time(text: Column, *, end_of_day: bool = False) -> Column:
    """Parse a user-entered time bound, accepting ``/`` for ``-`` and ``T`` for the space.

    A date without a time defaults to 00:00:00, or to 23:59:59 with ``end_of_day``.
    """
    text = F.translate(text, "/T", "- ")
    if end_of_day:
        text = F.regexp_replace(text, rf"^{_DATE}\z", "$0 23:59:59")
    return F.regexp_extract(text, _USER_TIME, 0).try_cast("timestamp_ntz")


def parse_epoch(text: Column, ticks_per_second: int | Column) -> Column:
    """Parse a Unix timestamp as UTC; null if invalid or outside the years 1 to 9999."""
    micros = F.rint(parse_number(text) * (MICROS_PER_SECOND / ticks_per_second))
    min_micros, max_micros = (second * MICROS_PER_SECOND for second in _EPOCH_RANGE)
    return F.when(
        micros.between(min_micros, max_micros),
        _epoch() + duration("1 microsecond") * micros.cast("bigint"),
    )


def seconds_between(start_ts: Column, end_ts: Column) -> Column:
    """Return the difference between two timestamps, truncated to whole seconds."""
    return (end_ts - start_ts).cast("bigint")


def whole_second(ts: Column) -> Column:
    """Truncate a timestamp to the second."""
    return ts - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), ts) % 1)


def epoch_seconds(ts: Column) -> Column:
    """Convert a timestamp, interpreted as UTC, to whole epoch seconds."""
    return seconds_between(_epoch(), whole_second(ts))


def epoch_micros(ts: Column) -> Column:
    """Convert a timestamp, interpreted as UTC, to epoch microseconds."""
    return ((ts - _epoch()).cast("decimal(20, 6)") * MICROS_PER_SECOND).cast("bigint")


def day_start(ts: Column | str) -> Column:
    """Truncate a timestamp to midnight."""
    return F.to_date(ts).cast("timestamp_ntz")


def week_start(ts: Column | str) -> Column:
    """Truncate a timestamp to Monday 00:00 of its week."""
    return F.trunc(F.to_date(ts), "week").cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(ts) + F.make_dt_interval(hours=F.hour(ts))


def format_date(ts: Column) -> Column:
    """Format as ``yyyy-MM-dd``."""
    return F.to_date(ts).cast("string")


def second_text(ts: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(ts.cast("string"), ".", 1)


def format_timestamp(ts: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, with six decimals if there are fractional seconds."""
    text = ts.cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def utc_iso_text(ts: Column) -> Column:
    """Format like :func:`format_timestamp`, with a ``T`` separator and the offset ``+00:00``."""
    return F.concat(F.translate(format_timestamp(ts), " ", "T"), F.lit("+00:00"))


def compact_minute_text(ts: Column) -> Column:
    """Format as ``yyyyMMddTHHmm``."""
    return F.translate(F.substring(ts.cast("string"), 1, 16), " -:", "T")
