"""Canonical join keys as column expressions.

Invoice numbers arrive padded, unpadded, with prefixes ('NF-000123') or as
numbers. The canonical invoice key is the digits of the value with leading
zeros removed, left-padded with zeros to ten characters; a value with no
significant digit has no key (it must not join every other blank invoice).
Document numbers (CT-e) are compared zero-trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INVOICE_WIDTH = 10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c) -> Column:
    """Keep only the characters 0-9 (null stays null)."""
    return F.regexp_replace(_col(c).cast("string"), r"\D", "")


def strip_zeros(c) -> Column:
    """Remove leading zeros. Written as a regex: ``ltrim`` takes its two
    arguments in different orders across SQL dialects."""
    return F.regexp_replace(_col(c).cast("string"), r"^0+", "")


def pad_invoice(c) -> Column:
    """Left-pad to ten with zeros; longer values are kept whole (``lpad``
    alone would truncate them)."""
    c = _col(c)
    return F.when(F.length(c) >= INVOICE_WIDTH, c).otherwise(F.lpad(c, INVOICE_WIDTH, "0"))


def invoice_key(c) -> Column:
    """Canonical invoice key: digits, zero-trimmed, padded to ten; none -> null."""
    s = strip_zeros(digits_only(c))
    return F.when(s != "", pad_invoice(s))


def doc_key(c) -> Column:
    """Zero-trimmed document number text; null stays null."""
    return strip_zeros(c)


def doc_members(c, sep: str = ", ") -> Column:
    """Array of zero-trimmed members of a delimited document list."""
    return F.transform(F.split(_col(c), sep), lambda m: strip_zeros(F.trim(m)))


def number_list(c, sep: str = "/") -> Column:
    """Normalise a typed list of numbers: split, keep digits, strip zeros,
    drop blanks, distinct in first-seen order, re-joined by ``sep``."""
    parts = F.transform(F.split(_col(c), r"[/,;\s]+"), lambda m: strip_zeros(digits_only(m)))
    kept = F.array_distinct(F.filter(parts, lambda m: m != ""))
    return F.when(F.size(kept) > 0, F.array_join(kept, sep))


def digit_runs(c) -> Column:
    """Array of the digit runs of a text cell, in order (null -> empty)."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(r"(\d+)"), 1), F.array().cast("array<string>"))


def invoice_keys_of_cell(c) -> Column:
    """Canonical invoice keys of every digit run of a free-text invoice cell."""
    trimmed = F.transform(digit_runs(c), lambda m: strip_zeros(m))
    return F.transform(F.filter(trimmed, lambda m: m != ""), lambda m: pad_invoice(m))


def extract_numbers(c, sep: str = " / ") -> Column:
    """All digit runs of a cell re-joined by ``sep``; none -> null."""
    runs = digit_runs(c)
    return F.when(F.size(runs) > 0, F.array_join(runs, sep))
