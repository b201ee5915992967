"""Date helpers as column expressions.

Dates inside the engine are ``DateType``; instants are ``TimestampType``.
Converting an instant to a calendar day is done with integer arithmetic on
epoch seconds, so the result does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid stage dates lie in this range; feeds carry garbage years (2231, 1846).
PLAUSIBLE_FROM = dt.date(2000, 1, 1)
PLAUSIBLE_TO = dt.date(2099, 12, 31)

# Business time zone offset (hours from UTC, no daylight saving).
BUSINESS_UTC_OFFSET_HOURS = -4


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plausible_date(c) -> Column:
    """The date when it lies in 2000-01-01..2099-12-31, else null."""
    d = _col(c).cast("date")
    return F.when(d.between(F.lit(PLAUSIBLE_FROM), F.lit(PLAUSIBLE_TO)), d)


def day_of_instant(ts, offset_hours: int = 0) -> Column:
    """Calendar day of an instant in a fixed-offset zone (UTC by default)."""
    secs = F.unix_seconds(_col(ts).cast("timestamp")) + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(secs / 86400).cast("int"))


def business_day_of_instant(ts) -> Column:
    return day_of_instant(ts, BUSINESS_UTC_OFFSET_HOURS)


def parse_instant(c) -> Column:
    """ISO-8601 instant text ('2026-08-10T17:42:13.000Z', '2026-08-10
    17:42:13' read as UTC, with or without fraction or offset) -> timestamp;
    anything else -> null."""
    t = F.trim(_col(c).cast("string"))
    m = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?$"
    day = F.regexp_extract(t, m, 1)
    clock = F.regexp_extract(t, m, 2)
    frac = F.regexp_extract(t, m, 3)
    zone = F.regexp_extract(t, m, 4)
    zone = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(
        F.regexp_replace(zone, r"^([+-]\d{2}):?(\d{2})$", "$1:$2"))
    frac6 = F.rpad(F.when(frac == "", F.lit(".")).otherwise(frac), 7, "0")
    text = F.concat(day, F.lit("T"), clock, frac6, zone)
    return F.when(t.rlike(m), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))


def month_key(c) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def monday_of(c) -> Column:
    """Monday of the ISO week of a date."""
    return F.date_trunc("week", _col(c)).cast("date")


def days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later`` (null when either is null)."""
    return F.datediff(_col(later), _col(earlier))


def nonneg(c) -> Column:
    """The value when it is >= 0, else null (for averages of durations)."""
    c = _col(c)
    return F.when(c >= 0, c)
