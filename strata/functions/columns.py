"""Column expressions shared by the trip and racing jobs.

Every function maps ``Column`` to ``Column`` and uses only built-in Spark
expressions, so all of them stay inside whole-stage code generation.
Calendar arithmetic is done on epoch numbers rather than through the
session time zone, so a job gives the same UTC days and hours whatever
``spark.sql.session.timeZone`` the cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# Start time of day as the feeds send it: exactly HH:mm:ss, hours 00-23,
# minutes and seconds 00-59.
HMS_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# Lap and session times: minutes, a colon, two-digit seconds, a point and a
# three-digit fraction, e.g. 1:17.654.
LAP_TIME_PATTERN = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})$"

# Pit stop durations: seconds with three decimals (any number of digits
# before the point), or minutes:seconds as in lap times.
SECONDS_TEXT_PATTERN = r"^([0-9]+)\.([0-9]{3})$"

EARTH_RADIUS_KM = 6371.0088


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_seconds(ts: str | Column) -> Column:
    """Epoch seconds of a timestamp, with the fraction cut off (floor)."""
    return F.unix_seconds(_col(ts))


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, each end cut to whole seconds first."""
    return whole_seconds(end) - whole_seconds(start)


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Minutes between two timestamps as a double.

    Each timestamp is cut to whole seconds before subtracting, so
    10:00:00.9 to 10:01:00.1 is exactly one minute. Negative durations are
    kept and a NULL end gives NULL.
    """
    return (duration_seconds(start, end) / F.lit(60.0)).cast("double")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(whole_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    )


def timestamp_to_date(ts: str | Column) -> Column:
    """Calendar day of a timestamp in the session time zone (``utc_date`` pins UTC)."""
    return F.to_date(_col(ts))


def utc_hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    secs = F.floor(whole_seconds(ts) / F.lit(SECONDS_PER_HOUR)) * F.lit(SECONDS_PER_HOUR)
    return F.timestamp_seconds(secs)


def combine_date_time(date: str | Column, time_text: str | Column) -> Column:
    """Timestamp of a date at an ``HH:mm:ss`` time of day, read as UTC.

    Anything that is not exactly a valid ``HH:mm:ss`` (``\\N``, ``14:00``,
    ``TBC``, ``24:30:00``) gives NULL rather than midnight, and never fails
    the job, whatever the ANSI setting.
    """
    t = _col(time_text)
    valid = t.rlike(HMS_PATTERN)
    secs_of_day = (
        F.substring(t, 1, 2).cast("int") * 3600
        + F.substring(t, 4, 2).cast("int") * 60
        + F.substring(t, 7, 2).cast("int")
    )
    epoch = F.unix_date(_col(date)).cast("bigint") * F.lit(SECONDS_PER_DAY) + secs_of_day
    return F.when(valid, F.timestamp_seconds(epoch))


def is_valid_hms(time_text: str | Column) -> Column:
    """True when the text is exactly ``HH:mm:ss`` with a real time of day.

    NULL input gives NULL, which callers treat as "not valid".
    """
    return _col(time_text).rlike(HMS_PATTERN)


def flatten_name(name: str | Column, first: str = "forename", last: str = "surname") -> Column:
    """``first``, one space, ``last``; NULL when either part is NULL.

    Parts are used exactly as given: no trimming.
    """
    s = _col(name)
    return F.concat(s.getField(first), F.lit(" "), s.getField(last))


def lap_time_ms(text: str | Column) -> Column:
    """Milliseconds of an ``m:ss.SSS`` lap time; NULL for any other text."""
    t = _col(text)
    ok = t.rlike(LAP_TIME_PATTERN)
    ms = (
        F.regexp_extract(t, LAP_TIME_PATTERN, 1).cast("bigint") * 60000
        + F.regexp_extract(t, LAP_TIME_PATTERN, 2).cast("bigint") * 1000
        + F.regexp_extract(t, LAP_TIME_PATTERN, 3).cast("bigint")
    )
    return F.when(ok, ms)


def duration_text_ms(text: str | Column) -> Column:
    """Milliseconds of a pit stop duration: ``ss.SSS`` or ``m:ss.SSS``."""
    t = _col(text)
    secs_ok = t.rlike(SECONDS_TEXT_PATTERN)
    secs_ms = (
        F.regexp_extract(t, SECONDS_TEXT_PATTERN, 1).cast("bigint") * 1000
        + F.regexp_extract(t, SECONDS_TEXT_PATTERN, 2).cast("bigint")
    )
    return F.when(secs_ok, secs_ms).otherwise(lap_time_ms(t))


def rounded_ratio(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero, exactly.

    Works on whole numbers, so a mean that lies on a rounding half is
    rounded the same way on every engine; doubles are never summed.
    NULL when the denominator is 0 or NULL.
    """
    num = _col(numerator).cast("bigint")
    den = _col(denominator).cast("bigint")
    factor = F.lit(10 ** scale).cast("bigint")
    # floor((|num| * factor * 2 + den) / (2 * den)) == round-half-up of |num| * factor / den
    twice = F.abs(num) * factor * 2 + den
    q = (twice - F.pmod(twice, den * 2)) / (den * 2)
    signed = F.signum(num) * q
    return F.when(den > 0, (signed / factor).cast("double"))


def rounded_minutes(seconds: str | Column, count: str | Column | None = None, scale: int = 2) -> Column:
    """Minutes from whole seconds (a sum over ``count`` rows for a mean), rounded."""
    n = F.lit(1) if count is None else _col(count)
    return rounded_ratio(_col(seconds), n.cast("bigint") * 60, scale)


def round_metric(x: str | Column, scale: int = 2) -> Column:
    """Round a double half away from zero."""
    return F.round(_col(x), scale)


def haversine_km(lat1: str | Column, lng1: str | Column, lat2: str | Column, lng2: str | Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
