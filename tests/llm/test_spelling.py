"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

from rastro.llm import spelling

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def by_hand(texts):
    runs = (run for text in texts for run in RUN.findall(text or ""))
    counts = Counter("".join(c.lower() if c.isascii() else c for c in run) for run in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 5 * counts[w]:
            forms[w] = best
    out = set()
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, n, len(near[w]), forms.get(w), counts.get(forms.get(w)), root))
    return out


def test_variants(spark):
    """Invented words, each with misspellings of it and of these; repeated letters, accents, ties and chains of forms."""
    rng = random.Random(21)
    words = ["aaaaaa", "aaaaaaa", "aaaaaaaa", "çãoéêî", "straße÷", "Éducation", "letters", "abcdefghijklmnopqrst"]
    words += ["".join(rng.choices("abé", k=rng.choice([5, 6, 7, 9, 12]))) for _ in range(60)]
    counts = Counter()
    for word in words:
        for n in (700, 120, 20, 5, 4):
            counts[word] += n
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "e", word[at] * 2]) + word[at + 1 :]
    runs = [w.upper() if k % 7 == 0 and w.isascii() else w for w, n in counts.items() for k in range(n)]
    rng.shuffle(runs)
    texts = [rng.choice([" ", ", ", "1", "_"]).join(runs[k : k + 500]) for k in range(0, len(runs), 500)] + [None, "", "ab 12 ō"]
    want = by_hand(texts)
    assert any(form and root != form for *_, form, _, root in want)
    documents = spark.createDataFrame([(t,) for t in texts], "text string")
    got = spelling.variants(documents).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert spelling.variants(documents.limit(0)).count() == 0
