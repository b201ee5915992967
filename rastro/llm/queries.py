"""The corpus operators over a folder of tables: documents, benchmark and labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rastro.llm import (decontamination, language, licenses, lines, mixing, ngram_join, quality, ranked_search, repeats,
                        simhash_trees, tokens, toxicity)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.scan(table(spark, tables_dir, "documents"))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; held_out marks the others."""
    documents = table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    model = language.fit(documents.filter(~F.col("held_out")))
    return language.predict(documents.select("doc_id", "held_out", "text"), model)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge(table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *quality.MEASURES, "base_failed", "kept")


def token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document under the pieces of a sentencepiece file (by default the one in TOKENIZER_DIR)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.count_tokens(table(spark, tables_dir, "documents"), tokens.read_vocabulary(path))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixing.mix(table(spark, tables_dir, "documents"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without repeated lines that many sites share."""
    return lines.remove_boilerplate(table(spark, tables_dir, "documents").select("doc_id", "source", "text"))


def severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxicity of every document."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.rate(documents, toxicity.fit(documents, table(spark, tables_dir, "labels"))).drop("text")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return decontamination.leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def ngram_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near duplicates of every document."""
    return ngram_join.near_duplicates(table(spark, tables_dir, "documents"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the byte strings of earlier documents."""
    return repeats.without_repeats(table(spark, tables_dir, "documents")).drop("kept")


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    index = ranked_search.build_index(table(spark, tables_dir, "documents"))
    return ranked_search.search(index, table(spark, tables_dir, "benchmark"))


def fingerprint_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and component of near duplicates of every document."""
    return simhash_trees.near_duplicates(table(spark, tables_dir, "documents"))
