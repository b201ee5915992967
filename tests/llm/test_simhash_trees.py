"""Fingerprints and their links against brute force."""

import random

import xxhash
from pyspark.sql import functions as F

from rastro.llm import simhash_trees


def by_hand(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints):
    """Smallest id of each component of fingerprints that differ in two bits at most."""
    group = {k: k for k in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return group


def test_fingerprints_and_components(spark):
    """Invented texts: copies, copies with a word more, short ones, null, blank and empty ones, a long one."""
    rng = random.Random(11)
    base = [" ".join(rng.choices(["Ana", "bé", "co", "du", "É", "fi", "gu"], k=n)) for n in (1, 2, 3, 4, 90, 400, 2000, 20_000)]
    texts = base + [t + " more" for t in base] + [t.replace(" ", "\n\t", 9) for t in base] + [None, "", "  \n ", " "]
    rows = [(k * 5 + 2, text) for k, text in enumerate(texts)]
    rng.shuffle(rows)
    prints = {k: by_hand(text) for k, text in rows}
    want = {(k, f"{prints[k]:016x}", first) for k, first in grouped(prints).items()}
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("print", F.lit("x"))
    got = simhash_trees.near_duplicates(documents).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert simhash_trees.without_near_duplicates(documents).count() == len({first for _, _, first in want})
    assert simhash_trees.near_duplicates(documents.limit(0)).count() == 0


def test_every_link_is_found_in_a_shard():
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(150):
        values.add(rng.choice(sorted(values)) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    prints = dict(enumerate(sorted(values)))
    links = []
    for mask in simhash_trees.shard_keys():
        shards = {}
        for k, value in prints.items():
            shards.setdefault(value & mask, []).append(k)
        for members in shards.values():
            found = list(simhash_trees.links_within([prints[k] for k in members], members))
            assert len(found) < len(members)
            assert all((prints[a] ^ prints[b]).bit_count() <= 2 for a, b in found)
            links += found
    group = {k: k for k in prints}
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {k: new if v == old else v for k, v in group.items()}
    assert group == grouped(prints)
