"""Time arithmetic on zone-less timestamps.

All times are ``timestamp_ntz``. Arithmetic goes through integer microseconds since
1970-01-01 00:00:00. The conversion subtracts the epoch (a zone-less interval) and reads the
interval as seconds; ``timestampdiff`` and casts to zoned timestamps are avoided because they
pass through the session time zone and shift wall-clock times inside daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE
US_PER_DAY = 24 * US_PER_HOUR


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp."""
    seconds = (_col(ts) - _epoch()).cast("interval second").cast("decimal(24,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def from_micros(us: Column | str) -> Column:
    """Zone-less timestamp from microseconds since the epoch."""
    return F.timestamp_add("MICROSECOND", _col(us), _epoch())


def floor_micros(us: Column | str, width_us: int) -> Column:
    """Round microseconds down to a multiple of ``width_us``."""
    return F.floor(_col(us) / F.lit(width_us)).cast("long") * F.lit(width_us)


def floor_time(ts: Column | str, width_us: int) -> Column:
    """Zone-less timestamp rounded down to a multiple of ``width_us`` (minute, hour, day)."""
    return from_micros(floor_micros(to_micros(ts), width_us))


def minute_start(ts: Column | str) -> Column:
    """Microseconds since the epoch of the minute that holds a zone-less timestamp.

    Reads the interval as whole minutes, several times faster than :func:`to_micros`. That drops
    the part of a minute, which rounds times before 1970 up; these go one minute back.
    """
    minutes = (_col(ts) - _epoch()).cast("interval minute").cast("long")
    start = minutes * F.lit(US_PER_MINUTE)
    return F.when(from_micros(start) > _col(ts), start - F.lit(US_PER_MINUTE)).otherwise(start)


def bucket_of(us: Column | str, width_us: int) -> Column:
    """Index of the ``width_us`` bucket that holds a microsecond time."""
    return F.floor(_col(us) / F.lit(width_us)).cast("long")


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, rounded down."""
    diff = to_micros(end) - to_micros(start)
    return F.floor(diff / F.lit(US_PER_SECOND)).cast("long")


def parse_iso_seconds(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` text strictly; anything else becomes null."""
    t = _col(text)
    ok = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]\z")

    def part(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).cast("int")

    parsed = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                      part(12, 2), part(15, 2), part(18, 2))
    return F.when(ok, parsed)
