"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rastro.llm.arrays import chunks
from rastro.llm.tables import with_fields

SIZES = (1, 2, 3)
BUCKETS = 1 << 16
SMOOTHING = 0.5
NO_LANGUAGE = "und"


def grams(texts: list[str], sizes: tuple[int, ...] = SIZES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the buckets of all n-grams inside the lower-cased texts, and the text of each."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in lowered])
    for size in sizes:
        n = max(0, len(codes) - size + 1)
        mixed = np.full(n, size, np.uint32)
        for k in range(size):
            mixed = (mixed ^ codes[k : k + n]) * np.uint32(0x85EBCA6B)
            mixed ^= mixed >> np.uint32(15)
        inside = owner[:n] == owner[size - 1 : size - 1 + n]
        yield (mixed % np.uint32(BUCKETS))[inside], owner[:n][inside]


@dataclass
class LanguageModel:
    """Languages in order, the log prior of each, and log-probabilities by (bucket, language)."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Log joint probability of each text and language."""
        out = np.tile(self.prior, (len(texts), 1))
        for buckets, owner in grams(texts):
            for k in range(len(self.languages)):
                out[:, k] += np.bincount(owner, self.weights[k][buckets], len(texts))
        return out


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of (text, lang); rows with a null in either are left out.

    Tasks count n-grams by language and bucket, and Spark adds the counts up, so the driver receives
    at most one number per language and bucket, whatever the number of texts.
    """
    rows = labelled.select("text", "lang").filter(F.col("text").isNotNull() & F.col("lang").isNotNull())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = batch.column("text").to_pylist()
            for lang in sorted(set(langs)):
                total = totals.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                own = [texts[i] for i in np.flatnonzero(langs == lang)]
                total[BUCKETS] += len(own)
                for part in chunks(own):
                    for buckets, _ in grams(part):
                        total[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()),
                                              "bucket": pa.array(used, pa.int32()), "n": pa.array(total[used], pa.int64())})

    counts = (rows.mapInArrow(counted, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS + 1))
    table[counts["lang"].map({lang: k for k, lang in enumerate(languages)}).astype(int), counts["bucket"]] = counts["n"]
    rows_of, seen = table[:, BUCKETS], table[:, :BUCKETS] + SMOOTHING
    return LanguageModel(languages, np.log(rows_of / max(rows_of.sum(), 1)), np.log(seen / seen.sum(axis=1, keepdims=True)))


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace the text by lang_pred and score (the posterior probability, 0 to 1), from the text alone.

    A null text, one without a letter, or a model without languages gives ``und`` with score 0. Ties go to the
    first language in code point order. Existing columns with these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.drop("lang_pred", "score").withColumn(
        "__letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    schema = with_fields(documents.drop("lang_pred", "score", "text"), lang_pred=T.StringType(), score=T.DoubleType())

    def classified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            langs, scores = [], []
            texts = batch.column("text").to_pylist()
            for part in chunks(texts) if known.languages else ():
                joint = known.scores(part)
                odds = np.exp(joint - joint.max(axis=1, keepdims=True))
                langs += [known.languages[k] for k in odds.argmax(axis=1)]
                scores += list(1 / odds.sum(axis=1))
            has = [x and bool(known.languages) for x in batch.column("__letters").to_pylist()]
            columns = {f.name: batch.column(f.name) for f in batch.schema if f.name not in ("text", "__letters")}
            columns["lang_pred"] = pa.array([langs[i] if x else NO_LANGUAGE for i, x in enumerate(has)], pa.string())
            columns["score"] = pa.array([float(scores[i]) if x else 0.0 for i, x in enumerate(has)], pa.float64())
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(classified, schema)
