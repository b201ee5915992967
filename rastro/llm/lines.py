"""Remove boilerplate lines that spread over many sites.

A short line may recur by chance and must be on many sites; a long one hardly does, so few sites are enough.
Each line's distinct sites are estimated with a HyperLogLog sketch, which merges by plain
aggregation whatever the number of copies. Lines whose estimate lies near the threshold get
an exact distinct count, so the result does not depend on the sketch's error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rastro.llm.tables import join_counted, site_of, stored

MIN_SITES = 10
#: Sites that are enough for a line of LONG_CHARS or more, about twenty words.
MIN_SITES_LONG = 3
LONG_CHARS = 100
SKETCH_BITS = 11
#: Estimates within this share of the threshold are counted exactly; the sketch's standard error is 2.3%.
NEAR = 0.2


def text_lines(documents: DataFrame) -> DataFrame:
    """Each line with a word: doc_id, site, at (its index), line (64-bit hash without outer blanks), long."""
    return (documents.select("doc_id", site_of(F.col("source")).alias("site"),
                             F.posexplode_outer(F.split("text", "\n")).alias("at", "line"))
            .withColumn("line", F.btrim("line", F.lit(" \t\x0b\x0c\r"))).filter("line != ''")
            .select("doc_id", "site", "at", F.xxhash64("line").alias("line"), (F.length("line") >= LONG_CHARS).alias("long")))


def boilerplate(lines: DataFrame, min_sites: int = MIN_SITES, min_sites_long: int = MIN_SITES_LONG) -> DataFrame:
    """Lines found on ``min_sites`` sites or more (long ones: ``min_sites_long``), with their first occurrence by doc_id and index."""
    needed = F.when(F.col("long"), min_sites_long).otherwise(min_sites)
    low, high = needed * (1 - NEAR), needed * (1 + NEAR)
    spread = stored(
        lines.groupBy("line", "long")
        .agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"), F.min(F.struct("doc_id", "at")).alias("first"))
        .select("line", "long", "first", F.hll_sketch_estimate("sites").alias("sites")).filter(F.col("sites") >= low))
    near = spread.filter(F.col("sites") <= high)
    exact = (join_counted(lines, near.select("line"), "line", "left_semi").select("line", "long", "site").distinct()
             .groupBy("line", "long").count().filter(F.col("count") >= needed))
    return stored(spread.filter(F.col("sites") > high).select("line", "first")
                  .unionByName(near.join(exact, "line", "left_semi").select("line", "first")))


def remove_boilerplate(documents: DataFrame, min_sites: int = MIN_SITES, min_sites_long: int = MIN_SITES_LONG) -> DataFrame:
    """Documents without the repeats of lines that occur on ``min_sites`` distinct sources or more.

    For lines of LONG_CHARS or more, ``min_sites_long`` sources are enough.

    The first occurrence of such a line, by doc_id and then by place, stays, so that no content is
    lost altogether. Lines are compared without outer blanks; lines without a word stay. Every document
    stays, with its columns, an emptied one with an empty text; n_removed_lines is added. A null
    source counts as one site, a null text stays null.
    """
    rows = documents.drop("n_removed_lines")
    lines = text_lines(rows)
    repeats = (join_counted(lines, boilerplate(lines, min_sites, min_sites_long), "line", "inner")
               .filter(F.struct("doc_id", "at") != F.col("first"))
               .groupBy("doc_id").agg(F.collect_set("at").alias("__drop")))
    kept = F.transform(F.array(F.split("text", "\n")), lambda every: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("__drop")), lambda i: F.get(every, i)), "\n"))[0]
    return (rows.join(repeats, "doc_id", "left")
            .withColumn("text", F.when(F.col("__drop").isNull(), F.col("text")).otherwise(kept))
            .withColumn("n_removed_lines", F.coalesce(F.size("__drop"), F.lit(0)))
            .select(*rows.columns, "n_removed_lines"))
