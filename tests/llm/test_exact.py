"""Corpus operators against brute force on small made-up texts, odd rows included."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rastro.llm import decontamination, licenses, lines, mixing, ngram_join, quality, repeats, tokens
from rastro.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "épsilon", "zeta", "eta", "theta"])
                    + rng.choice("abcdef") for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, edited copies, repeats inside a text, a long one, a blank, an empty and a null one."""
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (3, 4, 5, 40, 60, 200, 2000)]
    edited = base[4].replace(" ", "  ", 3).upper().replace("É", "é"), base[5].rsplit(" ", 8)[0], base[5] + " more words"
    repeated = "\n".join([base[3], "", base[3], base[3][:20]]), " ".join(["a b c"] * 40), "!!! *** " * 30, "x" * 400
    texts = [*base, base[5], base[4], *edited, *repeated, base[6][700:3000], "", " \n\t ", None, None]
    return [(k * 7 + 3, text, None if k % 6 == 5 else f"s{k % 5}") for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_quality_measures(documents, rows):
    got = {r["doc_id"]: r for r in quality.judge(documents.withColumn("kept", F.lit("x"))).collect()}
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        seen, repeated = {}, set()
        for i in range(len(words) - 2):
            first = seen.setdefault(tuple(words[i : i + 3]), i)
            if first != i:
                repeated |= {*range(first, first + 3), *range(i, i + 3)}
        full = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)),
                len(repeated))
        row = got[doc_id]
        assert tuple(row[c] for c in quality.MEASURES) == want
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert row["kept"] in (False, not row["base_failed"])
    assert got[rows[5][0]]["kept"]


def test_near_duplicates(documents, rows):
    sets = {}
    for doc_id, text, _ in rows:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(documents).collect()}
    assert got == {k: (len(v), group[k]) for k, v in sets.items()}
    assert ngram_join.without_near_duplicates(documents).count() == len(set(group.values()))


def test_signature_tree_finds_all_pairs():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[: 300 - cut], rng.integers(0, 1 << 63, cut + more, dtype=np.uint64)]))
            for cut, more in rng.integers(0, 60, (90, 2))]
    sets.sort(key=len)
    maps = np.stack([ngram_join.bitmap(s).view(np.uint64) for s in sets])
    tree = ngram_join.SignatureTree(np.array([len(s) for s in sets]), np.arange(len(sets)), maps)
    found = {(int(min(x, y)), int(max(x, y))) for a, b in tree.pairs() for x, y in zip(a, b)}
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(np.intersect1d(a, sets[j]))
            assert 100 * shared < 75 * (len(a) + len(sets[j]) - shared) or (j, i) in found


def test_components(spark):
    links = [(5, 4), (4, 3), (3, 9), (9, 1), (20, 21), (21, 20), (30, 30)]
    got = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {(r["id"], r["component"]) for r in got} == {(k, 1) for k in (1, 3, 4, 5, 9)} | {(20, 20), (21, 20)}


def test_repeated_strings(documents, rows):
    seen, want = set(), {}
    for doc_id, text, _ in sorted(rows):
        data = (text or "").encode()
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {k for i, part in enumerate(own) if part in seen for k in range(i, i + 50)}
        seen |= set(own)
        rest = bytes(x for k, x in enumerate(data) if k not in gone)
        want[doc_id] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(rest).hexdigest(), rest)
    for size in (repeats.INDEX_BYTES, 300, 0):
        got = {r["doc_id"]: (*r[1:5], bytes(r["kept"])) for r in repeats.without_repeats(documents, size).collect()}
        assert got == want


def test_phrase_with_more_surroundings_than_an_index_holds(spark, monkeypatch):
    """Invented texts: one phrase of 30 bytes between letters that differ, and some that recur."""
    rng, phrase = np.random.default_rng(4), b"this phrase stands everywhere."
    letters = rng.integers(97, 123, (60_000, 50), dtype=np.uint8)
    letters[50_000:] = letters[:10_000]
    letters[50_000:, 0] = letters[50_000:, -1] = 65
    texts = [x[:25].tobytes() + phrase + x[25:].tobytes() for x in letters]
    rows = pa.RecordBatch.from_pydict({
        "key": np.zeros(len(texts), np.int64), "doc_id": np.arange(len(texts)), "start": np.full(len(texts), 7), "bytes": texts,
        "large": np.full(len(texts), True)})
    indexed, order = [], repeats.suffix_order
    monkeypatch.setattr(repeats, "suffix_order", lambda data: indexed.append(len(data)) or order(data))
    passed = pa.Table.from_batches(repeats.compared(iter([rows.slice(k, 10_000) for k in range(0, len(rows), 10_000)])))
    assert not indexed and len(passed) == len(texts)

    some = passed.slice(49_900, 200).to_pylist() + passed.slice(0, 100).to_pylist()
    got = repeats.repeated_strings(spark.createDataFrame(some, "doc_id bigint, start bigint, stop bigint, key bigint, bytes binary"))
    assert sorted(map(tuple, got.collect())) == [(50_000 + k, 7 + at, 57 + at) for k in range(100) for at in range(1, 30)]


def test_index_of_many_keys_stays_small(monkeypatch):
    """Invented stretches: 10,000 keys with two each, which share 60 bytes."""
    letters = np.random.default_rng(6).integers(97, 123, (10_000, 70), dtype=np.uint8)
    texts = [x[a : a + 65].tobytes() for x in letters for a in (0, 5)]
    rows = pa.RecordBatch.from_pydict({
        "key": np.arange(len(texts)) // 2, "doc_id": np.arange(len(texts)), "start": np.zeros(len(texts), np.int64), "bytes": texts,
        "large": np.full(len(texts), False)})
    indexed, order = [], repeats.suffix_order
    monkeypatch.setattr(repeats, "suffix_order", lambda data: indexed.append(len(data)) or order(data))
    spans = pa.Table.from_batches(repeats.compared(iter([rows.slice(k, 3_001) for k in range(0, len(rows), 3_001)])))
    assert sum(indexed) > len(texts) * 65 and max(indexed) < 1 << 18
    assert sorted(tuple(r.values())[:3] for r in spans.to_pylist()) == [(k, 0, 60) for k in range(1, len(texts), 2)]


def test_stretches_are_settled_alike_in_batches_of_any_size():
    """Invented stretches: few keys, contents and documents, so that each of them runs over several batches."""
    rng = np.random.default_rng(7)
    found = sorted((int(k), int(k * 10 + c), int(d), place) for place, (k, c, d) in enumerate(
        zip(rng.integers(0, 40, 300), rng.integers(0, 3, 300) * rng.integers(0, 2, 300), rng.integers(0, 9, 300))))
    first, contents = {}, {}
    for key, content, doc_id, _ in found:
        first.setdefault((key, content), doc_id)
        contents.setdefault(key, set()).add(content)
    want = sorted((d, k, place, d > first[k, c]) for k, c, d, place in found if d > first[k, c] or len(contents[k]) > 1)
    rows = pa.RecordBatch.from_pydict(dict(zip(("key", "content", "doc_id", "place"), map(list, zip(*found)))))
    for size in (1, 2, 7, 300):
        got = pa.Table.from_batches(repeats.repeated(iter([rows.slice(k, size) for k in range(0, len(rows), size)])))
        assert sorted(tuple(r.values()) for r in got.to_pylist()) == want


def test_token_counts_agree_with_the_tokenizer(documents, rows):
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = sorted(set("".join(t for _, t, _ in rows if t)) - set("é ") | {"▁"})
    vocabulary = [(x, -8.0) for x in letters] + [(x, -9.0) for x in ("▁alpha", "al", "pha", "ta", "eta", "▁b", "et", "ama", "aa")]
    pieces = [("<unk>", 0.0), *vocabulary, *((f"<0x{k:02X}>", -100.0) for k in range(256))]
    reference = Tokenizer(models.Unigram(pieces, 0, True))
    reference.pre_tokenizer = pre_tokenizers.Metaspace()
    got = {r["doc_id"]: r["n_tokens"] for r in tokens.count_tokens(documents, vocabulary).collect()}
    assert got == {doc_id: len(reference.encode(text or "").ids) for doc_id, text, _ in rows}


@pytest.mark.parametrize("more", [[], ["a▁b", "b▁▁"]])
def test_pieces_of_several_spaces(more):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = [(x, -8.0) for x in "▁ab\n"] + [(x, -9.5) for x in ("▁▁", "▁▁▁▁", "▁▁a", "▁b", "ab", *more)]
    reference = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(split=False)
    counter = tokens.UnigramCounter(vocabulary)
    for text in ("a    b", "    ab\n        a  b", "a   ", "  ", "a b  a", " a", "b       ab     "):
        assert counter.text(text) == len(reference.encode(text).ids), text


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(k, " ".join(["w"] * rng.randint(0, 30)), (None, "a", "b", "é", "z")[k % 5 if k % 3 else 1]) for k in range(900)]
    documents = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix(documents).collect()
    total, sources, left = sum(r["size"] for r in got), {}, 0.0
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        name = rows[r["doc_id"]][2]
        taken = sources.get(name, (0, 0, 0))[2] + r["taken"]
        sources[name] = (r["source_size"], r["target"], taken)
    weights = dict(zip(["a", "b", "z", "é", None], (3, 1, 2, 3, 1)))
    below = {s: t / weights[s] for s, (size, t, _) in sources.items() if t < 2 * size - 1e-6}
    assert max(below.values()) - min(below.values()) < 1e-6
    assert abs(sum(t for _, t, _ in sources.values()) - 1.5 * total) < 1e-6
    assert all(abs(t - taken) <= 1 for _, t, taken in sources.values())
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix(documents.repartition(5)).collect()))
    assert mixing.mixed_rows(documents).agg(F.sum("taken")).first()[0] == sum(r["taken"] for r in got)


def test_boilerplate_lines(spark):
    rows = [(k, f"own line {k}\n  Read more here \n\nends {k}", f"site{k % 12}") for k in range(30)]
    rows += [(100 + k, f"shared by few\n{k}", f"site{k % 9}") for k in range(40)] + [(200, None, None), (201, "", None)]
    got = {r["doc_id"]: (r["text"], r["n_removed_lines"])
           for r in lines.remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, text, _ in rows:
        if 0 < doc_id < 30:
            assert got[doc_id] == (f"own line {doc_id}\n\nends {doc_id}", 1)
        else:
            assert got[doc_id] == (text, 0)


def test_long_boilerplate_needs_few_sites(spark):
    passage = sentence(random.Random(8), 60)
    rows = [(k, f"{passage}\nown {k}", f"site{k % 3}") for k in range(6)]
    rows += [(10 + k, f"{passage} on two\nown {k}", f"site{k % 2}") for k in range(6)]
    got = {r["doc_id"]: r["text"] for r in lines.remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {k: f"own {k}" if 0 < k < 10 else text for k, text, _ in rows}


def test_long_text_of_dropped_lines(spark):
    """An invented text of 200,000 lines, every other one found on three sites; its time grows with its lines alone."""
    shared = [(k, f"shared {n}") for k in range(3) for n in range(40)]
    text = "\n".join(f"shared {n % 40}" if n % 2 else f"own {n}" for n in range(200_000))
    rows = [(k, line, f"s{k}") for k, line in shared] + [(9, text, "s9")]
    documents = spark.createDataFrame([(i, *row[1:]) for i, row in enumerate(rows)], SCHEMA)
    got = lines.remove_boilerplate(documents, 3).filter("doc_id = 120").first()
    assert got["text"] == "\n".join(f"own {n}" for n in range(0, 200_000, 2)) and got["n_removed_lines"] == 100_000


def test_license_notices(spark, documents):
    filler = sentence(random.Random(3), 70)
    rows = [(1, f"{filler}\nReleased under the MIT License.", "a"),
            (2, f"LICENSED UNDER THE  APACHE License, version 2.0.\n{filler}", "a"), (3, filler + " the MIT License", "b"), (4, None, None)]
    got = licenses.scan(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["doc_id"], r["license"], r["share"], r["first_word"]) for r in got} == {(1, "MIT", 1.0, 70), (2, "Apache-2.0", 1.0, 0)}
    assert licenses.scan(documents).count() == 0


def test_other_wordings_of_licenses(spark):
    """Made-up notices in usual wordings, each with the licenses that it names."""
    cases = [
        ("This tool is released under the MIT License, see below", {"MIT"}), ("Licensed under the MIT license", {"MIT"}),
        ("you may use it under the terms of the (MIT) licence!", {"MIT"}), ("The text is available under CC BY-SA 4.0;", {"CC-BY-SA-4.0"}),
        ("licensed under a Creative Commons Attribution 4.0 International License", {"CC-BY-4.0"}),
        ("It is licensed under the GNU General Public License, version 2", {"GPL-2.0"}),
        ("# under the terms of the GNU Lesser General Public License as published\n# by the Free Software Foundation; either\n"
         "# version 3 of the License, or later", {"LGPL-3.0"}),
        ("GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007", {"AGPL-3.0"}),
        (" * Permission to use, copy, modify, and distribute this software for any\n * purpose with or without fee is hereby granted, "
         "provided that the above\n * copyright notice and this permission notice appear in all copies.", {"ISC"}),
        ("other materials provided with the distribution.\n\nTHIS SOFTWARE IS PROVIDED BY THE AUTHOR", {"BSD-2-Clause"}),
        ("Published under the CC0 1.0 dedication", {"CC0-1.0"}), ("she was released under the MIT bridge", set())]
    found = licenses.scan(spark.createDataFrame([(k, text, None) for k, (text, _) in enumerate(cases)], SCHEMA)).collect()
    assert {k: {r["license"] for r in found if r["doc_id"] == k} for k in range(len(cases))} == {k: x for k, (_, x) in enumerate(cases)}


def test_benchmark_items_in_documents(spark):
    rng = random.Random(11)
    items = [(k, sentence(rng, 40)) for k in range(4)] + [(8, "just three words"), (9, None)]
    edited = items[2][1].split(" ")
    edited[39] = "changed"
    fillers = [sentence(rng, 50) for _ in range(5)]
    rows = [(1, f"{fillers[0]} {items[0][1].upper()} {fillers[1]}", "a"), (2, f"{' '.join(edited)} {fillers[2]}", "a"),
            (3, f"{fillers[3]} {items[1][1][:120]} {fillers[4]}", "b"), (4, "Just  three words", None), (5, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): (round(r["similarity"], 2), r["start"]) for r in decontamination.leaks(documents, benchmark).collect()}
    assert set(got) == {(1, 0), (2, 2), (4, 8)} and got[1, 0] == (1.0, 50)
    assert {r["doc_id"] for r in decontamination.without_leaks(documents, benchmark).collect()} == {3, 5}


def test_leak_in_a_document_whose_row_is_repeated(spark):
    """An invented item in a document that stands in the table twice."""
    item = sentence(random.Random(9), 40)
    rows = [(1, f"{sentence(random.Random(1), 30)} {item} {sentence(random.Random(2), 30)}", None)] * 2
    items = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    found = decontamination.leaks(spark.createDataFrame(rows, SCHEMA), items).collect()
    assert [(r["doc_id"], r["item_id"], r["start"]) for r in found] == [(1, 7, 30)]


def test_tables_with_a_row_per_document_are_not_forced_to_the_driver(spark, documents, rows):
    items = spark.createDataFrame([(1, rows[4][1])], "item_id bigint, text string")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for result in (decontamination.leaks(documents, items), decontamination.without_leaks(documents, items),
                       lines.remove_boilerplate(documents, 2)):
            assert "BroadcastHashJoin [doc_id" not in result._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id bigint, text string")
    for result in (quality.judge(empty), ngram_join.near_duplicates(empty), repeats.without_repeats(empty), mixing.mix(empty),
                   lines.remove_boilerplate(empty), licenses.scan(empty), decontamination.leaks(empty, items),
                   tokens.count_tokens(empty, [("a", -1.0)])):
        assert result.count() == 0
