"""Find passages of benchmark items in documents.

Documents are compared with an item in windows of the item's own length. A similar window shares so much of the item's
weight that it must hold one of the item's telling shingles: those rarest in the documents, as many as are needed for that.
Documents with such a shingle are candidates for the item, and its other shingles place the windows there. So a
phrase that all documents share with an item leads nowhere by itself. Each window and item then has a 64-bit SimHash of its
weighted shingles; windows within ``RADIUS`` bits are verified by the exact weighted similarity of the shingles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rastro.llm.tables import join_counted, stored
from rastro.llm.text import with_shingles

#: Pairs with a similarity of 0.75 differ in 11 of 64 bits on average, with a standard deviation of 3.
RADIUS = 24
MIN_SIMILARITY = 0.75
WINDOW = ["doc_id", "item_id", "start"]


def simhash(rows: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Fingerprint of each group of (gram, n, weight): bit b is set if the grams with that bit weigh more than the others."""
    weight = F.col("n") * F.col("weight")
    sums = rows.groupBy(*keys).agg(*more, *[
        F.sum(F.when(F.col("gram").bitwiseAND(F.shiftleft(F.lit(1).cast("long"), b)) != 0, weight).otherwise(-weight))
        .alias(f"__{b}") for b in range(64)])
    bits = [F.when(F.col(f"__{b}") > 0, F.shiftleft(F.lit(1).cast("long"), b)).otherwise(0) for b in range(64)]
    return sums.withColumn("print", reduce(Column.bitwiseOR, bits)).drop(*[f"__{b}" for b in range(64)])


def item_shingles(items: DataFrame) -> DataFrame:
    """Shingles of each item: item_id, length (in shingles), gram, offsets, n, and weight, less for those of many items."""
    rows = with_shingles(items.select("item_id", "text"), "text").filter("grams is not null").dropDuplicates(["item_id"])
    grams = (rows.select("item_id", F.size("grams").alias("length"), F.posexplode_outer("grams").alias("at", "gram"))
             .groupBy("item_id", "length", "gram").agg(F.collect_list("at").alias("offsets"), F.count("at").alias("n")))
    return grams.join(grams.groupBy("gram").agg(F.log1p(rows.count() / F.count("item_id")).alias("weight")), "gram")


def telling_shingles(known: DataFrame, found: DataFrame, min_similarity: float) -> DataFrame:
    """Shingles (item_id, gram) of which every similar window holds one: without them, less than ``min_similarity`` of the
    item's weight is left to share. The rarest in ``found``, the item shingles in the documents, are taken first."""
    item = Window.partitionBy("item_id")
    mass = F.col("n") * F.col("weight")
    rare_last = item.orderBy(F.col("frequency").desc_nulls_last(), "gram")
    return (known.join(found.groupBy("gram").agg(F.count("at").alias("frequency")), "gram", "left")
            .withColumn("left", F.sum(mass).over(rare_last) / F.sum(mass).over(item))
            .filter(F.col("left") >= min_similarity - 1e-9).select("item_id", "gram"))


def leaks(documents: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, similarity, start (the word where it begins).

    similarity is the weighted Jaccard similarity of the five-word shingles of the item and of the best window
    of its length, of those in which a shared shingle stands at its place in the item; letter case is ignored. Items or documents with a null or blank text match nothing; an item
    with fewer than five words matches only documents of these words alone. Of items with a repeated id one counts.
    A document whose row is repeated counts once.
    """
    known = stored(item_shingles(items))
    found = stored(join_counted(with_shingles(documents.select("doc_id", "text"), "text")
                                .select("doc_id", F.posexplode_outer("grams").alias("at", "gram")),
                                known.select("gram").distinct(), "gram", "left_semi"))
    candidates = (join_counted(found, telling_shingles(known, found, min_similarity), "gram", "inner")
                  .groupBy("doc_id").agg(F.collect_set("item_id").alias("items")))
    placed = join_counted(found.join(candidates, "doc_id"), known.select("gram", "item_id", "length", "offsets"), "gram", "inner"
                          ).filter(F.array_contains("items", F.col("item_id")))
    windows = (placed.select("doc_id", "item_id", "length", "at", F.explode("offsets").alias("offset"))
               .select("doc_id", F.struct("item_id", "length", (F.col("at") - F.col("offset")).alias("start")).alias("window"))
               .groupBy("doc_id").agg(F.collect_set("window").alias("windows")))
    begin = F.greatest("start", F.lit(0))
    content = (with_shingles(documents.select("doc_id", "text").join(windows, "doc_id").dropDuplicates(["doc_id"]), "text")
               .select("doc_id", "grams", F.inline("windows"))
               .select(*WINDOW, F.explode_outer(F.slice("grams", begin + 1, F.col("length") + F.col("start") - begin)).alias("gram"))
               .groupBy(*WINDOW, "gram").agg(F.count("start").alias("n")))
    rarest = F.lit(known.select("item_id").distinct().count()).cast("double")
    weighed = (content.join(known.select("item_id", "gram", F.col("n").alias("n_item"), "weight"), ["item_id", "gram"], "left")
               .withColumn("weight", F.coalesce("weight", F.log1p(rarest))))
    windows = simhash(weighed, WINDOW, F.sum(F.col("n") * F.col("weight")).alias("window_weight"),
                      F.sum(F.least("n", F.coalesce("n_item", F.lit(0))) * F.col("weight")).alias("common"))
    prints = simhash(known, ["item_id"], F.sum(F.col("n") * F.col("weight")).alias("item_weight"))
    near = (windows.join(prints.withColumnRenamed("print", "item_print"), "item_id")
            .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS))
    similarity = F.col("common") / (F.col("window_weight") + F.col("item_weight") - F.col("common"))
    return (near.withColumn("similarity", similarity).filter(F.col("similarity") >= min_similarity)
            .groupBy("doc_id", "item_id")
            .agg(F.max("similarity").alias("similarity"), F.max_by(begin, F.struct("similarity", -F.col("start"))).alias("start")))


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Documents in which no benchmark item is found."""
    found = stored(leaks(documents, items).select("doc_id").distinct())
    return documents.join(found, "doc_id", "left_anti")
