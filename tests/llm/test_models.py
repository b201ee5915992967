"""Learned corpus operators: held-out accuracy on the test tables, and odd rows."""

from pyspark.sql import functions as F

from rastro.llm import language, queries, toxicity


def test_language_of_held_out_texts(spark, data_root):
    tables = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    got = queries.language_id(spark, tables).join(truth, "doc_id").filter("held_out and lang is not null")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_texts_without_a_language(spark):
    # made-up texts
    known = spark.createDataFrame([("le chat noir", "fr"), ("the black cat", "en"), (None, "en"), ("x", None)], "text string, lang string")
    rows = spark.createDataFrame([(1, None), (2, "12 + 3"), (3, ""), (4, "the cat")], "doc_id bigint, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict(rows, language.fit(known)).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en"}
    nothing = language.predict(rows, language.fit(known.limit(0))).collect()
    assert {(r["lang_pred"], r["score"]) for r in nothing} == {("und", 0.0)}


def test_severity_of_made_up_insults(spark):
    plain = [f"the report number {k} on river levels and farm yields" for k in range(200)]
    rows = [(k, text + (" you blorp" if k % 4 == 0 else "") + (" vile blorp gronk fleeb" * 3 if k % 8 == 0 else ""))
            for k, text in enumerate(plain)] + [(900, None), (901, "")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("severity", F.lit("x"))
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(150)] + [(900, 0), (3, None)], "doc_id bigint, toxic int")
    model = toxicity.fit(documents, labels)
    got = {r["doc_id"]: r for r in toxicity.rate(documents, model).collect()}
    assert {k for k, r in got.items() if r["toxic"]} == {k for k in range(200) if k % 4 == 0}
    assert got[160]["severity"] > got[164]["severity"] > got[161]["severity"]
    assert toxicity.without_toxic(documents, model).count() == 152
    unlabelled = toxicity.fit(documents, labels.limit(0))
    assert toxicity.rate(documents, unlabelled).filter("toxic").count() == 0
