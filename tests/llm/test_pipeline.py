"""The corpus pipeline over a small folder of invented documents, odd rows and more columns included."""

import random
import tempfile

import corpus_pipeline


def prose(rng, n):
    return " ".join(rng.choice("bcdfghklmn") + rng.choice("aeiou") + rng.choice("lnrst") + rng.choice("aeiou") for _ in range(n))


def test_each_stage_does_its_part(spark):
    """Made-up toxic, copied, leaked and boilerplate texts among clean ones."""
    rng = random.Random(12)
    clean = [prose(rng, 60) for _ in range(60)]
    item, passage = prose(rng, 40), prose(rng, 30)
    rows = [(k, text, f"s{k % 4}") for k, text in enumerate(clean)]
    rows += [(100 + k, f"{prose(rng, 25)} vile{k % 3} scum {prose(rng, 25)} scum vile{k % 3}", f"s{k % 4}") for k in range(40)]
    rows += [(200 + k, clean[3], "s1") for k in range(5)]
    rows += [(300, f"{prose(rng, 20)} {item} {prose(rng, 20)}", "s2")]
    rows += [(400 + k, f"{prose(rng, 50)}\n{passage}", f"s{k}") for k in range(4)]
    rows += [(500, None, None), (501, "", "s0")]
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, source string, taken_from string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k >= 100)) for k in [*range(40), *range(100, 130)]], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
        assert docs.columns == before.columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    every = {k for k, *_ in rows}
    toxic = set(range(100, 140))
    assert set(kept["toxicity"]) == every - toxic
    assert set(kept["line dedup"]) == every - toxic
    assert [k for k in range(400, 404) if passage in kept["line dedup"][k]] == [400]
    assert every - toxic - set(kept["n-gram join"]) == set(range(200, 205))
    assert set(kept["n-gram join"]) - set(kept["decontamination"]) == {300}
    mixed = corpus_pipeline.mix_sources(spark, docs, folder).collect()
    assert {r["doc_id"] for r in mixed} <= set(kept["decontamination"]) and all(0 < r["taken"] for r in mixed)
