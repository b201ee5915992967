"""Parsers for hand-typed spreadsheet cells, as column expressions.

Cells of the collections sheet are text as typed: numbers with a decimal
comma and a currency prefix, dates in several spellings, spreadsheet serial
day numbers, words. Each parser returns null for anything it cannot read, so
no cell can fail a job (Spark's ANSI casts would throw on bad text).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet serial days count from this date; only serials in this range are
# taken as dates (1954..2118), anything else numeric is not a date.
SERIAL_EPOCH = dt.date(1899, 12, 30)
SERIAL_MIN = 20000
SERIAL_MAX = 80000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def parse_text(c) -> Column:
    """Trimmed text; blank -> null; an integral number written 'N.0' -> 'N'."""
    t = F.trim(_col(c).cast("string"))
    t = F.regexp_replace(t, r"^(-?\d+)\.0+$", "$1")
    return blank_to_null(t)


def parse_number(c) -> Column:
    """First signed decimal in the text, comma read as the decimal point.

    'R$ 1.234,50' reads as 1.234 (the thousands dot ends the match) and
    'DIAS DE ATRASO: -2' as -2.0; no number -> null.
    """
    m = F.regexp_extract(_col(c).cast("string"), r"(-?\d+(?:[.,]\d+)?)", 1)
    return F.when(m != "", F.replace(m, F.lit(","), F.lit(".")).try_cast("double"))


def _ymd(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", F.lpad(y, 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_date(c) -> Column:
    """Date from an ISO prefix, a D/M/YYYY prefix or a serial day number.

    Calendar-impossible dates (31/02/2026) and anything else -> null.
    """
    t = F.trim(_col(c).cast("string"))
    iso = r"^(\d{4})-(\d{2})-(\d{2})"
    dmy = r"^(\d{1,2})/(\d{1,2})/(\d{4})"
    serial_text = F.regexp_extract(t, r"^(\d+)(?:\.0+)?$", 1)
    serial = F.when(serial_text != "", serial_text.try_cast("int"))
    from_iso = F.when(t.rlike(iso), _ymd(F.regexp_extract(t, iso, 1), F.regexp_extract(t, iso, 2),
                                         F.regexp_extract(t, iso, 3)))
    from_dmy = F.when(t.rlike(dmy), _ymd(F.regexp_extract(t, dmy, 3), F.regexp_extract(t, dmy, 2),
                                         F.regexp_extract(t, dmy, 1)))
    from_serial = F.when(serial.between(SERIAL_MIN, SERIAL_MAX),
                         F.date_add(F.lit(SERIAL_EPOCH), serial))
    return (F.when(t.rlike(iso), from_iso)
            .when(t.rlike(dmy), from_dmy)
            .otherwise(from_serial))


def int_prefix(c) -> Column:
    """Integer value of the leading integer of a text (spaces and a sign
    allowed before it), 0 when there is none - the way a lenient SQL engine
    casts text to an integer for sorting."""
    m = F.regexp_extract(_col(c).cast("string"), r"^\s*([+-]?\d+)", 1)
    return F.coalesce(F.when(m != "", m.try_cast("bigint")), F.lit(0).cast("bigint"))
