"""Texts as numpy arrays: batches of bounded size, word hashes and shingle hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_CHARS = 1 << 20
SHINGLE_WORDS = 5

_SEED = np.random.default_rng(20240229)
BYTE_VALUES = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64)
RADIX = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Everything in ASCII but letters and digits.
MARKS = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])
PLACES = _SEED.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def chunks(texts: Iterable[str | None], size: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Lists of texts, null as empty, of about ``size`` characters together; a longer text is a list of its own."""
    held, total = [], 0
    for text in texts:
        text = text or ""
        if held and total + len(text) > size:
            yield held
            held, total = [], 0
        held.append(text)
        total += len(text)
    if held:
        yield held


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[str], between: np.ndarray = BLANKS,
                most_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts with A-Z lower-cased, and where each text's words begin (one more than texts).

    Words are runs of bytes other than those marked in ``between``, cut after ``most_bytes`` if given. A word's hash is its polynomial in ``RADIX``, taken from prefix sums.
    """
    coded = [t.encode().lower() for t in texts]
    data = np.frombuffer(b" ".join([b"", *coded, b""]), np.uint8)
    blank = between[data]
    edges = np.diff(blank.view(np.int8))
    begins, ends = np.flatnonzero(edges == -1) + 1, np.flatnonzero(edges == 1) + 1
    if most_bytes:
        ends = np.minimum(ends, begins + most_bytes)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(RADIX, len(data)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[begins]) * powers(INVERSE, len(data))[begins] + (ends - begins).astype(np.uint64))
    at = np.cumsum([0, *(len(c) + 1 for c in coded)])
    return hashes, np.searchsorted(begins, at)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Each text's distinct five-word shingles as sorted hashes; all words as one shingle when they are fewer."""
    words, at = word_hashes(texts)
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    runs = mixed(sum((words[k : k + n] * PLACES[k] for k in range(SHINGLE_WORDS)), np.zeros(n, np.uint64)))
    out = []
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(runs[a : b - SHINGLE_WORDS + 1]))
        else:
            out.append(mixed(np.sum(words[a:b] * PLACES[: b - a], keepdims=True) + np.uint64(b - a))[: b - a])
    return out
