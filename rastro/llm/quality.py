"""Quality rules over whole documents, applied as a short-circuit cascade.

Every rule's cost and share of rejections are measured on a sample; the rules then
run in the order of rejections per second, and a document that one rule rejects is
not looked at by the later ones. The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rastro.llm.text import after, count, runs, words

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SAMPLE_ROWS = 2_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Name of each rule and the condition under which it rejects. The conditions use the
#: measured columns and the text itself.
RULES = {
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "10 * n_dup_lines > 3 * size(split(text, '\\n'))",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "shouting": "2 * length(regexp_replace(text, '[^\\\\p{Lu}]+', '')) > length(regexp_replace(text, '[^\\\\p{L}]+', ''))",
    "exclamations": "5 * regexp_count(text, '[!?]{2,}') > n_words",
    "few_letters": "2 * length(regexp_replace(text, '[^\\\\p{L}]+', '')) < word_chars",
}


def measured(documents: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to each document.

    n_repeat_words counts the words inside three-word windows that occur more than once
    in the text. Windows are compared by 64-bit hashes within one document. A null or
    blank text has zeros everywhere.
    """
    names = [c for c in documents.columns if c not in MEASURES]
    split = documents.select(*names, words(F.col("text")).alias("__w"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        *names, count(F.col("__w")).cast("long").alias("n_words"),
        F.coalesce(F.length(F.array_join("__w", "")), F.lit(0)).cast("long").alias("word_chars"),
        F.coalesce(F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")), F.lit(0)).cast("long").alias("n_symbols"),
        lines.alias("__lines"),
        F.sort_array(F.transform(runs(F.col("__w"), 3), lambda h, i: F.struct(h.alias("h"), i.alias("i")))).alias("__runs"))
    repeated = F.filter(F.zip_with("__runs", after(F.col("__runs"), 1), lambda a, b: F.when(
        a["h"] == b["h"], F.array(a["i"], b["i"]))), lambda pair: pair.isNotNull())
    placed = counted.select(
        *names, "n_words", "word_chars", "n_symbols",
        F.coalesce(F.size("__lines") - F.size(F.array_distinct("__lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
        F.sort_array(F.array_distinct(F.flatten(repeated))).alias("__at"))
    covered = F.aggregate(F.zip_with("__at", after(F.col("__at"), 1), lambda a, b: F.least(F.lit(3), b - a)),
                          F.lit(0), lambda total, n: total + n)
    return placed.select(*names, *MEASURES[:-1], F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def rejects(rule: str) -> Column:
    return F.coalesce(F.expr(rule), F.lit(False))


def rule_order(sample: DataFrame, rules: Mapping[str, str]) -> list[str]:
    """Rule names by rejections per second on a measured sample, best first."""
    sample = sample.persist()
    try:
        def timed(*columns: Column) -> tuple[float, int]:
            began = time.perf_counter()
            got = sample.agg(F.count(F.lit(1)), *columns).first()
            return time.perf_counter() - began, got[-1] or 0

        timed()
        base = timed()[0]
        gain = {}
        for name, rule in rules.items():
            seconds, rejected = timed(F.sum(rejects(rule).cast("long")))
            gain[name] = rejected / max(seconds - base, 1e-3)
        return sorted(rules, key=lambda name: (-gain[name], name))
    finally:
        sample.unpersist()


def judge(documents: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add the measures, base_failed and kept to each document.

    base_failed: fewer than 50 words, or over half of them inside repeated three-word
    windows. kept: neither base_failed nor rejected by any rule. Null and blank texts
    fail the base; an empty table gives an empty result; existing columns with the
    names of the results are replaced.
    """
    rows = documents.drop("base_failed", "kept")
    share = min(1.0, sample_rows / max(rows.count(), 1))
    order = rule_order(measured(rows.sample(fraction=share, seed=7)), rules)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    verdict = F.when(F.col("base_failed"), False)
    for name in order:
        verdict = verdict.when(rejects(rules[name]), False)
    return measured(rows).withColumn("base_failed", failed).withColumn("kept", verdict.otherwise(True))
