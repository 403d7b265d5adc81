"""Tap time parsing and time-of-day expressions.

Tap times are wall-clock readings of the gate.  A trailing ``Z`` in the feed
names no zone, so no expression here converts between zones: the text is cut
into its calendar fields and rebuilt as a ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The accepted layouts of a tap time: yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss[.f]Z, yyyyMMddHHmmss.
TAP_TIME_FORMS = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"|[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z"
    r"|[0-9]{14})\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_tap_time(text: Column | str) -> Column:
    """Parse tap time text into a ``TIMESTAMP_NTZ``; null unless it is a real calendar time.

    Accepts ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss[.fff]Z`` and
    ``yyyyMMddHHmmss``.  Fractions of a second are dropped, nothing is trimmed,
    and impossible fields (April 31, hour 25, second 60) give null.

    One regular expression checks the layout.  The first nineteen characters of
    the layouts with separators are then a timestamp as Spark casts it.
    """
    s = _col(text)
    apart = F.concat_ws(":", F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.concat_ws(" ", F.substring(s, 7, 2), F.substring(s, 9, 2))),
                        F.substring(s, 11, 2), F.substring(s, 13, 2))
    return F.when(s.rlike(TAP_TIME_FORMS), F.when(F.char_length(s) == 14, apart).otherwise(F.substring(s, 1, 19)).try_cast("timestamp_ntz"))


def parse_time(text: Column | str, fmt: str | None = None) -> Column:
    """Parse time text into a ``TIMESTAMP_NTZ``, null when it does not parse.

    Without ``fmt`` the three tap-time layouts are accepted (see
    :func:`parse_tap_time`).  With a datetime pattern such as
    ``yyyy/MM/dd HH:mm`` the text is parsed by Spark's pattern parser; that path
    resolves the reading in the session time zone before dropping the zone, so
    run it with ``spark.sql.session.timeZone`` set to UTC (as
    :func:`flowrank.session.build_session` does) to keep every wall-clock
    reading unchanged.
    """
    if fmt is None:
        return parse_tap_time(text)
    return F.try_to_timestamp(_col(text), F.lit(fmt)).cast("timestamp_ntz")


def with_tap_time(df: DataFrame, text_col: str = "deal_time", out_col: str = "tap_time") -> DataFrame:
    """Add the parsed tap time.

    The time comes out of a generator of one row, so a later filter on it reads the
    value instead of parsing the text again.
    """
    return df.drop(out_col).select("*", F.explode(F.array(parse_tap_time(text_col))).alias(out_col))


def second_of_day(ts: Column | str) -> Column:
    """Whole seconds since midnight of a timestamp."""
    t = _col(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock timestamp, without any time zone.

    Built from the date and the time of day of a ``TIMESTAMP_NTZ``, so the
    result never passes through the session time zone (a zone with daylight
    saving would otherwise shift readings near its transitions).
    """
    t = _col(ts)
    return F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400 + second_of_day(t)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """The ``TIMESTAMP_NTZ`` that many whole seconds after 1970-01-01 00:00:00, without any time zone."""
    s = _col(seconds).cast("bigint")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(s / 86400).cast("int"))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(F.pmod(s, 86400) / 3600).cast("int"), F.floor(F.pmod(s, 3600) / 60).cast("int"),
        F.pmod(s, 60).cast("int"))


def clock_seconds(hhmmss: str) -> int:
    """Seconds since midnight of an ``HH:mm:ss`` (or ``HH:mm``) text."""
    parts = [int(p) for p in hhmmss.split(":")]
    while len(parts) < 3:
        parts.append(0)
    hours, minutes, seconds = parts
    if not (0 <= hours <= 24 and 0 <= minutes < 60 and 0 <= seconds < 60):
        raise ValueError(f"not a time of day: {hhmmss!r}")
    return hours * 3600 + minutes * 60 + seconds


def bucket_label(ts: Column | str, minutes: int = 15) -> Column:
    """Time of day floored to ``minutes`` and written ``HH:mm``.

    ``minutes`` must divide an hour (10, 15, 30) or be 60 for whole hours.
    """
    if minutes <= 0 or (60 % minutes != 0 and minutes != 60):
        raise ValueError(f"bucket size must divide an hour, got {minutes}")
    t = _col(ts)
    floored = F.floor(F.minute(t) / F.lit(minutes)).cast("int") * F.lit(minutes)
    return F.format_string("%02d:%02d", F.hour(t), floored)


BUCKET_SIZES = {"10min": 10, "15min": 15, "30min": 30, "hour": 60}


def bucket_minutes(size: str | int) -> int:
    """Minutes of a named bucket size (``10min``, ``15min``, ``30min``, ``hour``) or an integer."""
    if isinstance(size, int):
        return size
    if size not in BUCKET_SIZES:
        raise ValueError(f"unknown bucket size {size!r}; expected one of {sorted(BUCKET_SIZES)}")
    return BUCKET_SIZES[size]
