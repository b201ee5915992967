"""Mix sources to target weights by exact word budgets.

Every document gets a random key from its id. Within a source the documents are taken in the order
of their keys, whole epochs first, and the last epoch is cut at the exact budget. The order is
never made by one task for a source: the keys are uniform, so equal key ranges hold about
equally many documents, and the words before each range come from prefix sums over the ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rastro.llm.tables import site_of, stored
from rastro.llm.text import count, words

WEIGHTS = (3, 1, 2)
SHARE_OF_ALL = 1.5
MAX_EPOCHS = 2
RANGE_ROWS = 20_000


def budgets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share_of_all: float = SHARE_OF_ALL,
            max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add target to sources (source, source_size): their part of ``share_of_all`` of all words by weight.

    The weights repeat over the sources in code point order, null last. No target exceeds ``max_epochs``
    times its source's size; what lies above is shared among the others by weight. So a target is the
    smaller of that limit and weight times one common level, which a pass over the sources in the order of
    the levels at which they fill up finds. The table has one row per source.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights)) + 1)
    full = (sources.withColumn("__weight", weight.cast("double"))
            .withColumn("__limit", (F.col("source_size") * max_epochs).cast("double")))
    every = Window.partitionBy(F.lit(0))
    by_level = every.orderBy(F.col("__limit") / F.col("__weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(every) * share_of_all - F.coalesce(F.sum("__limit").over(before), F.lit(0.0)))
             / (F.sum("__weight").over(every) - F.coalesce(F.sum("__weight").over(before), F.lit(0.0))))
    return (full.withColumn("__level", level)
            .withColumn("__level", F.max(F.when(F.col("__level") * F.col("__weight") <= F.col("__limit"),
                                                F.col("__level"))).over(every))
            .withColumn("target", F.least("__limit", F.coalesce(F.col("__weight") * F.col("__level"), F.col("__limit"))))
            .drop("__weight", "__limit", "__level"))


def prefix(size: Column, order: Window) -> Column:
    return F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share_of_all: float = SHARE_OF_ALL,
        max_epochs: int = MAX_EPOCHS, seed: int = 1) -> DataFrame:
    """How many words of each document the mix takes: doc_id, size, source_size, target, taken.

    size counts the words of the text, 0 for null. taken is a whole number of epochs of the document, but for
    the one at the source's budget, which is taken up to the budget. Ties of the random keys go by doc_id, and
    the result is the same on each run. doc_id must be unique. A source without words has the target 0.
    """
    sized = stored(documents.select("doc_id", "source", count(words(F.col("text"))).cast("long").alias("size"))
                   .withColumn("key", F.xxhash64("doc_id", F.lit(seed))))
    ranges = max(1, sized.count() // RANGE_ROWS)
    rows = (sized.withColumn("site", site_of(F.col("source")))
            .withColumn("range", F.floor((F.col("key") / F.lit(2.0**64) + 0.5) * ranges)))
    by_range = rows.groupBy("site", "source", "range").agg(F.sum("size").alias("range_size"))
    sources = budgets(by_range.groupBy("site", "source").agg(F.sum("range_size").alias("source_size")),
                      weights, share_of_all, max_epochs).drop("source")
    starts = stored(by_range.withColumn("before_range", prefix(F.col("range_size"),
                                                               Window.partitionBy("site").orderBy("range")))
                    .join(sources, "site").select("site", "range", "before_range", "source_size", "target"))
    before = F.col("before_range") + prefix(F.col("size"), Window.partitionBy("site", "range").orderBy("key", "doc_id"))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = budget - epochs * F.col("source_size") - before
    return rows.join(starts, ["site", "range"]).select(
        "doc_id", "size", "source_size", "target",
        (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", last))).cast("long").alias("taken"))


def mixed_rows(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document once for every epoch that takes words of it, with epoch (from 1) and taken.

    taken is the number of the text's leading words that belong to the mix: all of them, but for the documents
    at the sources' budgets. Documents that the mix does not reach have no row.
    """
    rows = documents.drop("epoch", "taken")
    parts = stored(mix(rows, **options).filter("taken > 0").select(
        "doc_id", "size", F.col("taken").alias("__taken")))
    return (rows.join(parts.withColumnRenamed("size", "__size"), "doc_id", "inner")
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("__taken") / F.col("__size")).cast("int"))))
            .withColumn("taken", F.least("__size", F.col("__taken") - (F.col("epoch") - 1) * F.col("__size")))
            .drop("__taken", "__size"))
