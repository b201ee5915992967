"""Benchmark passages against a comparison of every item with all windows that have one of its shingles at its place."""

import math
import random
from collections import Counter

from rastro.llm import decontamination


def grams(text):
    words = (text or "").lower().split()
    return [tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))] if words else []


def by_hand(documents, items):
    """Greatest similarity of each document and item, where it is 0.75 or more."""
    items = {k: grams(text) for k, text in items if grams(text)}
    of_items = Counter(gram for own in items.values() for gram in set(own))
    best = {}
    for doc_id, text in documents:
        own = grams(text)
        for item_id, wanted in items.items():
            n = Counter(wanted)
            weight = Counter({gram: math.log1p(len(items) / of_items[gram]) for gram in n})
            for start in {i - j for i, gram in enumerate(own) for j, other in enumerate(wanted) if gram == other}:
                window = Counter(own[max(0, start) : start + len(wanted)])
                common, every = (sum(k * (weight[gram] or math.log1p(len(items))) for gram, k in counts.items())
                                 for counts in (window & n, window | n))
                if common >= 0.75 * every:
                    best[doc_id, item_id] = max(best.get((doc_id, item_id), 0), common / every)
    return {key: round(value, 6) for key, value in best.items()}


def test_all_windows(spark):
    """Invented items with a common opening, in invented texts: whole, cut, with changed words, several in one text."""
    rng = random.Random(6)
    words = [a + b for a in "bcdfghklm" for b in "aeiou"]

    def some(n):
        return " ".join(rng.choices(words, k=n))

    opening = some(9)
    items = [(k, f"{opening} {some(rng.choice([12, 30, 60]))}") for k in range(12)] + [(20, opening), (21, "three short words"), (22, None), (23, " ")]
    documents = []
    for k in range(80):
        parts = [opening]
        for _ in range(rng.choice([0, 1, 3])):
            passage = items[rng.randrange(12)][1].split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                passage[rng.randrange(len(passage))] = rng.choice(words)
            parts += [some(rng.choice([0, 3, 40])), " ".join(passage[rng.choice([0, 0, 4]):])]
        documents.append((k, "\n".join([*parts, some(5)])))
    documents += [(900, None), (901, ""), (902, "Three  SHORT words"), (903, items[3][1])]
    want = by_hand(documents, items)
    assert len(want) > 120 and len({doc for doc, item in want if item != 20}) > 30
    got = decontamination.leaks(spark.createDataFrame(documents, "doc_id bigint, text string"),
                                spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"]): round(r["similarity"], 6) for r in got} == want and len(got) == len(want)


def test_common_phrase_is_no_telling_shingle(spark):
    """An item shingle of every document places no window, as rarer ones decide."""
    known = spark.createDataFrame([(1, gram, 1, 1.0) for gram in range(10)], "item_id bigint, gram bigint, n bigint, weight double")
    found = spark.createDataFrame([(doc, 0, gram) for gram in range(10) for doc in range(gram)], "doc_id bigint, at int, gram bigint")
    got = decontamination.telling_shingles(known, found, 0.75).collect()
    assert {r["gram"] for r in got} == {0, 1, 2}
