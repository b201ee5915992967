"""License notices against a search of every window for every notice."""

import random
import re

from rastro.llm import licenses


def grams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))] if words else []


def by_hand(documents, notices):
    out = {}
    for doc_id, text in documents:
        own = grams(text or "")
        for license, notice in notices:
            wanted = set(grams(notice))
            n = len(wanted)
            for start in range(-n, len(own), n):
                window = {k: own[k] for k in range(max(0, start), min(len(own), start + 2 * n)) if own[k] in wanted}
                shared = len(set(window.values()))
                if shared >= (1 if n <= 16 else 0.75) * n:
                    share, at = out.get((doc_id, license), (0, 1 << 40))
                    out[doc_id, license] = max(share, shared / n), min(at, min(window))
    return {(*key, *value) for key, value in out.items()}


def test_all_windows(spark):
    """Invented notices, some alike, in invented texts: whole, with words left out or changed, several times, at the edges."""
    rng = random.Random(4)
    words = [a + b for a in "bcdfgh" for b in "aeiou"]
    notices = [(f"L{k % 7}", " ".join(rng.choices(words, k=rng.choice([5, 8, 21, 40, 70])))) for k in range(25)]
    notices += [("L9", notices[3][1] + " " + notices[4][1]), notices[0]]
    documents = []
    for k in range(120):
        parts = []
        for _ in range(rng.choice([1, 2, 6])):
            notice = rng.choice(notices)[1].split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                notice[rng.randrange(len(notice))] = rng.choice(words)
            parts += [" ".join(rng.choices(words, k=rng.choice([0, 3, 50]))), "; ".join([" ".join(notice)] * rng.choice([1, 1, 3]))]
        documents.append((k, "\n".join(parts)))
    documents += [(900, None), (901, ""), (902, notices[1][1].upper()), (903, (notices[2][1] + ". ") * 400)]
    want = by_hand(documents, notices)
    assert len(want) > 100
    got = licenses.scan(spark.createDataFrame(documents, "doc_id bigint, text string"),
                        spark.createDataFrame(notices, "license string, notice string")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
