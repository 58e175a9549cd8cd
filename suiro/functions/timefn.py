"""Time expressions: strict ISO parsing, local calendar days, epoch text.

All functions return Spark Columns built from built-in expressions, so they
stay inside whole-stage code generation.  Instants are ``timestamp`` values
in a UTC session (see :func:`suiro.session.pin_utc`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKYO = "Asia/Tokyo"

# Date-time text with 'T' or a space between date and time, optional seconds
# and fraction, no offset.
_LOCAL_DATETIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?$"
# ISO-8601 date-time with 'T', optional fraction, then Z, +hh:mm/-hh:mm or nothing.
_ISO_OFFSET_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(text: Column | str) -> Column:
    """Date-time text (``T`` or a space between date and time, optional
    seconds and fraction, no offset) to a timestamp; anything else is null.

    One ``rlike`` guards the shape and a ``try_cast`` does the parsing, so an
    impossible date gives null rather than an error under ANSI mode.  The
    text is read in the session time zone, which the jobs pin to UTC.
    Fractions beyond microseconds are truncated.
    """
    t = as_col(text)
    return F.when(t.rlike(_LOCAL_DATETIME), t.try_cast("timestamp"))


def parse_iso_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; other text or impossible dates give null."""
    t = as_col(text)
    return F.when(t.rlike(_ISO_DATE), t.try_cast("date"))


def iso_to_epoch(text: Column | str) -> Column:
    """ISO-8601 date-time text to whole epoch seconds, honouring Z or an offset.

    Text without an offset is read as UTC; the fraction is dropped.
    """
    t = as_col(text)
    with_zone = F.when(t.rlike(r"(Z|[+-]\d{2}:\d{2})$"), t).otherwise(F.concat(t, F.lit("Z")))
    ts = F.when(t.rlike(_ISO_OFFSET_DATETIME), with_zone.try_cast("timestamp"))
    return F.unix_seconds(ts)


def epoch_to_iso(epoch: Column | str) -> Column:
    """Epoch seconds to ``yyyy-MM-ddTHH:mm:ss`` UTC wall time, no fraction or offset."""
    return F.date_format(F.timestamp_seconds(as_col(epoch)), "yyyy-MM-dd'T'HH:mm:ss")


def local_time(ts: Column | str, tz: str = TOKYO) -> Column:
    """UTC instant to wall-clock time in ``tz`` (a ``timestamp_ntz``)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), as_col(ts))


def local_date(ts: Column | str, tz: str = TOKYO) -> Column:
    """Calendar date of a UTC instant as seen in ``tz``."""
    return local_time(ts, tz).cast("date")


def age_band(date_of_birth: Column | str, as_of: dt.datetime) -> Column:
    """Difference of calendar years, floored to a multiple of ten (a ``bigint``).

    Month and day are ignored, so the band is fixed for a whole calendar year.
    """
    years = F.lit(as_of.year) - F.year(as_col(date_of_birth))
    return (F.floor(years / F.lit(10)) * F.lit(10)).cast("bigint")


def report_day(as_of: dt.datetime, day: str = "utc", tz: str = TOKYO) -> dt.date:
    """The report day: the UTC date of ``as_of`` (``day='utc'``) or its ``tz`` date."""
    aware = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    if day == "utc":
        return aware.astimezone(dt.timezone.utc).date()
    if day == "local":
        from zoneinfo import ZoneInfo

        return aware.astimezone(ZoneInfo(tz)).date()
    raise ValueError(f"day must be 'utc' or 'local', not {day!r}")


def local_day_bounds(day: dt.date, tz: str = TOKYO) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants [start, end) of the calendar ``day`` in ``tz``.

    Used to add a range predicate on the raw timestamp next to a filter on the
    derived local date, so the scan can prune row groups.
    """
    from zoneinfo import ZoneInfo

    zone = ZoneInfo(tz)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=zone)
    end = start + dt.timedelta(days=1)
    return (
        start.astimezone(dt.timezone.utc).replace(tzinfo=None),
        end.astimezone(dt.timezone.utc).replace(tzinfo=None),
    )


def utc(ts: str) -> dt.datetime:
    """Parse ``2024-03-31T18:00:00Z``-style text to a naive UTC datetime."""
    value = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if value.tzinfo:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def epoch_seconds(ts: dt.datetime) -> int:
    """Naive UTC datetime to epoch seconds."""
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp())


def ts_lit(ts: dt.datetime) -> Column:
    """A UTC instant literal, independent of the Python process's zone."""
    return F.lit(ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")
