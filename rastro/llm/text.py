"""Column expressions on whole texts, shared by the operators that stay inside Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5


def words(text: Column) -> Column:
    """Maximal runs of characters other than blanks, in order; null when there is none."""
    return F.split(F.nullif(F.btrim(text, F.lit(BLANKS)), F.lit("")), BLANK_RUN)


def count(items: Column) -> Column:
    """Length of an array, 0 for null."""
    return F.when(items.isNull(), 0).otherwise(F.size(items))


def after(items: Column, skipped: int | Column) -> Column:
    """An array without its first elements."""
    return F.slice(items, skipped + 1, F.greatest(F.size(items), F.lit(1)))


def runs(items: Column, size: int) -> Column:
    """64-bit hashes of each run of ``size`` elements, by position; empty when there are fewer.

    The array is only an argument here, never read inside the lambda: Spark may move the expression that
    makes it into this one, which would then evaluate it for each position.
    """
    side_by_side = F.arrays_zip(*[after(items, k) for k in range(size)])
    return F.transform(F.slice(side_by_side, 1, F.greatest(F.size(items) - size + 1, F.lit(0))), lambda run: F.xxhash64(run))


def shingles(items: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of each run of ``size`` words, by position; the whole sequence as one when it is shorter."""
    return F.when(F.size(items) >= size, runs(items, size)).when(F.size(items) > 0, F.array(F.xxhash64(items)))


def with_shingles(rows: DataFrame, text: str, name: str = "grams") -> DataFrame:
    """Replace a text column by the shingles of its lower-cased words; null when it has no word."""
    others = [c for c in rows.columns if c not in (text, name)]
    return (rows.select(*others, words(F.lower(text)).alias("__words"))
            .select(*others, shingles(F.col("__words")).alias(name)))
