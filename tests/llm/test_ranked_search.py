"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

from rastro.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(documents, queries, best):
    own = {k: Counter(terms(text)) for k, text in documents}
    own = {k: c for k, c in own.items() if c}
    n, total = len(own), sum(sum(c.values()) for c in own.values())
    holding = Counter(t for c in own.values() for t in c)
    out = set()
    for item, text in queries:
        scored = []
        for k, c in own.items():
            damping = 25 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * damping)) for t in terms(text))
            if score > 0:
                scored.append((-score, k))
        out |= {(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scored)[:best], 1)}
    return out


def test_ranks_and_scores(spark):
    """Invented texts: copies (ties), one term thousands of times, a long one, marks only, null and empty ones."""
    rng = random.Random(3)
    vocabulary = [a + b for a in ["so", "Ta", "né", "Éd", "x1", "vo"] for b in ["ra", "li", "mö", "", "7"]]
    texts = [" ".join(rng.choices(vocabulary, range(1, 31), k=rng.choice([1, 5, 40, 300]))) for _ in range(300)]
    texts += texts[:15] + ["sora " * 5000, " ".join(f"w{k}" for k in range(30_000)) + " ednov", None, "", "!? --", "SORA,sora;Sora"]
    documents = [(k * 3, text) for k, text in enumerate(texts)]
    queries = [(k, " ".join(rng.choices(vocabulary, k=6))) for k in range(20)] + [
        (50, "sora sora w17"), (51, None), (52, "..."), (53, "unheard"), (54, "ednov Éd")]
    index = ranked_search.build_index(spark.createDataFrame(documents, "doc_id bigint, text string").repartition(5))
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    want = by_hand(documents, queries, 10)
    for at_once in (1000, 7):
        got = ranked_search.search(index, asked, queries_at_once=at_once).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_bounds_are_never_below_the_scores():
    import numpy as np
    import pyarrow as pa

    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=rng.choice([3, 30, 900]))) for _ in range(100)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(100)), "text": texts})
    queries = ranked_search.Queries(["a b c c", "p q", ""])
    queries.weigh(np.arange(len(queries.terms)), 100, sum(map(len, map(str.split, texts))))
    for row in ranked_search.indexed(iter([batch])):
        block = ranked_search.Block({c: row.column(c)[0] for c in row.schema.names})
        bounds = block.bounds(queries)
        asked, documents = np.nonzero(np.ones(bounds.shape, bool))
        assert (bounds[asked, documents] >= block.scores(queries, asked, documents)).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    asked = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert ranked_search.search(ranked_search.build_index(none), asked).count() == 0
    one = ranked_search.build_index(spark.createDataFrame([(1, "a")], none.schema))
    assert ranked_search.search(one, asked.limit(0)).count() == 0
