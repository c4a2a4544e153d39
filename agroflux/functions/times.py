"""Time handling: payload times, UTC dates and hour windows.

Every result here is independent of the session time zone: payload times are
read as UTC wall time, and dates and texts are taken in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-[m]m-[d]d [h]h:[m]m:[s]s with an optional 1 to 9 digit fraction, the
# text java.sql.Timestamp.valueOf reads.
PAYLOAD_TIME_PATTERN = (
    r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.([0-9]{1,9}))?\z"
)
_MICROS_PER_DAY = 86_400_000_000


def parse_payload_time(text: Column) -> Column:
    """Parse a payload time as UTC, or null when malformed or impossible.

    Dates and times must exist (no 31 June, no hour 25, no second 60).
    Fraction digits past the sixth are truncated to microseconds.
    """
    # The shape is checked once; the parts then come from one split.
    parts = F.split(text, r"[-: .]", -1)

    def part(i: int) -> Column:
        return F.get(parts, i)

    hour, minute, second = part(3).cast("int"), part(4).cast("int"), part(5).cast("int")
    micros = F.rpad(F.substring(F.coalesce(part(6), F.lit("")), 1, 6), 6, "0")
    seconds = F.concat(part(5), F.lit("."), micros).cast("decimal(16,6)")
    stamp = F.try_make_timestamp(
        part(0).cast("int"),
        part(1).cast("int"),
        part(2).cast("int"),
        hour,
        minute,
        seconds,
        F.lit("UTC"),
    )
    return F.when(text.rlike(PAYLOAD_TIME_PATTERN) & (hour <= 23) & (minute <= 59) & (second <= 59), stamp)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_wall_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` in UTC, fraction trailing zeros dropped, one digit kept."""
    micros = F.unix_micros(ts)
    day_micros = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    date_text = F.date_format(utc_date(ts), "yyyy-MM-dd")

    def two(n: Column) -> Column:
        return F.lpad(n.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":",
        two(F.floor(day_micros / 3_600_000_000)),
        two(F.floor(F.pmod(day_micros, F.lit(3_600_000_000)) / 60_000_000)),
        two(F.floor(F.pmod(day_micros, F.lit(60_000_000)) / 1_000_000)),
    )
    fraction = F.regexp_replace(F.lpad(F.pmod(day_micros, F.lit(1_000_000)).cast("string"), 6, "0"), r"(?<=.)0+\z", "")
    return F.when(ts.isNotNull(), F.concat(date_text, F.lit(" "), clock, F.lit("."), fraction))


def hour_window(ts: Column, length: str = "1 hour") -> Column:
    """Tumbling, epoch-aligned, half-open event-time window (a struct of start and end)."""
    return F.window(ts, length)
