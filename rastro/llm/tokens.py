"""Token counts of a unigram tokenizer without building the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rastro.llm.tables import with_fields

SPACE = "▁"
#: Each run of spaces with the word after it; everything; and a space after something else.
PARTS, WHOLE, ACROSS = re.compile(f"{SPACE}+[^{SPACE}]*"), re.compile("(?s:.+)"), re.compile(f"[^{SPACE}]{SPACE}")
UNKNOWN_PENALTY = 10.0
CACHE_WORDS = 400_000


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a sentencepiece model file with their scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class UnigramCounter:
    """Number of tokens on the best path through the pieces of a text.

    The path maximises the sum of the piece scores. An Aho-Corasick automaton lists the vocabulary matches by
    their end, longest first, and each position keeps its best score and number of pieces. Ties follow the
    tokenizer's rule: a later candidate must be strictly better, so the longest piece stays. A character that is no
    piece may be unknown, at the lowest score less a penalty, and counts as its UTF-8 bytes. Spaces are
    written as U+2581. A text is cut before each run of them, so a piece may hold several spaces, and its count is
    the sum over the parts. With a vocabulary that has a piece across such a cut, texts are counted whole.
    """

    def __init__(self, vocabulary: list[tuple[str, float]], cache_words: int = CACHE_WORDS):
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}
        self.parts = WHOLE if any(ACROSS.search(piece) for piece, _ in vocabulary) else PARTS
        self.cache_words = cache_words

    def word(self, word: str) -> int:
        best, pieces = [0.0] + [None] * len(word), [0] * (len(word) + 1)
        done, single = 0, -1

        def close(at: int) -> None:
            if single != at:
                score = best[at - 1] + self.unknown
                if best[at] is None or score > best[at]:
                    best[at], pieces[at] = score, pieces[at - 1] + len(word[at - 1].encode("utf-8", "surrogatepass"))

        for end, (length, score) in self.matches.iter(word) if len(self.matches) else ():
            end += 1
            while done < end - 1:
                done += 1
                close(done)
            score += best[end - length]
            if best[end] is None or score > best[end]:
                best[end], pieces[end] = score, pieces[end - length] + 1
            if length == 1:
                single = end
        while done < len(word):
            done += 1
            close(done)
        return pieces[-1]

    def text(self, text: str | None) -> int:
        if not text:
            return 0
        total, known = 0, self.known
        text = text.replace(" ", SPACE)
        for word in self.parts.findall(text if text.startswith(SPACE) else SPACE + text):
            n = known.get(word)
            if n is None:
                n = self.word(word)
                if len(word) <= 64:
                    if len(known) >= self.cache_words:
                        known.clear()
                    known[word] = n
            total += n
        return total


def count_tokens(documents: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """One row per document: doc_id and n_tokens, the tokens of its whole text; 0 for a null or empty text.

    ``vocabulary`` is a tokenizer's list of pieces and scores, of a fixed size, and is sent to all executors.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([counter.text(x.as_py()) for x in batch.column("text")], pa.int64())})

    return documents.select("doc_id", "text").mapInArrow(
        counted, with_fields(documents.select("doc_id"), n_tokens=T.LongType()))
