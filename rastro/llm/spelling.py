"""Group spelling variants: words of a corpus that differ by one letter.

One edit leaves one of a word's two halves whole, and one half of the other half. The shorter word of a pair (either, when
they are equally long) gives these chunks with their places. The other gives its grams at the same places, and
at one place further where a letter more shifts them. Words that meet in chunks and places are compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rastro.llm.tables import stored

MIN_LETTERS = 6
MIN_COUNT = 5
#: A word is another's form when it occurs so many times as often.
FORM_RATIO = 5
#: Letters A-Z, a-z and U+00C0 to U+00FF, as UTF-8 after lower-casing A-Z.
LONG_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % MIN_LETTERS)
HELD_WORDS = 500_000


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a partition that are long enough, with their occurrences; a word may come several times."""
    held: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()).cast(pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column("text").to_pylist():
            held.update(LONG_RUN.findall((text or "").encode().lower()))
            if len(held) > HELD_WORDS:
                yield rows()
                held.clear()
    yield rows()


def vocabulary(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least ``MIN_LETTERS`` letters that occur often enough: word, n. Only A-Z are lower-cased."""
    return (documents.select("text").mapInArrow(counted, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def without_quarters(length: Column, letters_more: int) -> Column:
    """Hashes of a word without each of its quarters, cut as in a word of the given length.

    With a letter more than that length, the part that is left out is a letter longer and the rest shifted.
    """
    cuts = [F.floor(length * k / 4).cast("int") for k in range(5)]
    return F.array(*[
        F.xxhash64(length, F.lit(k), F.substring("word", F.lit(1), a), F.substring("word", b + letters_more + 1, F.length("word")))
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))])


def near_pairs(words: DataFrame) -> DataFrame:
    """Each pair of words (word, n) that differ by one inserted, deleted or replaced letter, once: a, n_a, b, n_b."""
    length = F.length("word")
    chunks = words.select(F.explode(without_quarters(length, 0)).alias("key"), F.col("word").alias("a"), F.col("n").alias("n_a"))
    grams = words.select(F.explode(F.concat(without_quarters(length, 0), without_quarters(length - 1, 1))).alias("key"),
                         F.col("word").alias("b"), F.col("n").alias("n_b"))
    longer = F.length("b") > F.length("a")
    return (chunks.join(grams, "key").filter(longer | (F.col("a") < F.col("b")))
            .filter(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b").distinct())


def last_forms(forms: DataFrame) -> DataFrame:
    """Where the forms (word, form) lead in the end: word, root. Counts grow with each step, so there is an end."""
    paths = forms.select("word", F.col("form").alias("root"))
    while True:
        paths = stored(paths)
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = paths.join(further, "root", "left")
        if steps.filter("next is not null").isEmpty():
            return paths
        paths = steps.select("word", F.coalesce("next", "root").alias("root"))


def variants(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """One row per word of the corpus: word, n, n_near, form, form_n, root.

    n_near counts the words one letter away. form is the most frequent of them (of equals the first in code-point order), if it
    occurs at least ``FORM_RATIO`` times as often as the word, and null otherwise; root is where following the forms
    ends, or the word itself. Null and empty texts have no words.
    """
    words = stored(vocabulary(documents, min_count))
    both = near_pairs(words).select(F.inline(F.array(*[
        F.struct(F.col(own).alias("word"), F.col(other).alias("form"), F.col(f"n_{other}").alias("form_n"))
        for own, other in ("ab", "ba")])))
    best = both.groupBy("word").agg(F.count("form").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    best = best.select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))
    found = stored(words.join(best, "word", "left"))
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    named = found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                         *[F.when(is_form, F.col(c)).alias(c) for c in ("form", "form_n")])
    roots = last_forms(named.filter("form is not null"))
    return named.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
