"""Token counts of texts under greedy longest-match word-piece tokenisation.

A word's tokens are found by always taking the longest piece that the rest of
the word starts with. Here a trie of all pieces gets a failure link on every
node: where to go on when the next character has no edge, together with the
number of tokens that are complete by then. Reading a word then takes one
pass over its characters, and the counts come out without building pieces.

A word is one token of its own kind when its pieces cannot spell it. Words are
separated by ASCII white space; each starts with ``mark``, which the pieces
that may begin a word carry too.

Input with odd rows: null and empty texts have no words and no tokens. Rows that
repeat an id are separate documents; other columns are ignored.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
#: Words that a task remembers, and the bytes from which a word is not remembered.
_KNOWN_WORDS = 300_000
_LONG = 64


class PieceCounter:
    """The trie as lists by node: edges, failure node (-1: none) and tokens completed on the way there."""

    def __init__(self, pieces: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}]
        ends = set()
        for piece in pieces:
            node = 0
            for char in piece:
                node = self.edges[node].setdefault(char, len(self.edges))
                if node == len(self.edges):
                    self.edges.append({})
            if node:
                ends.add(node)
        self.fail, self.done = [-1] * len(self.edges), [0] * len(self.edges)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for char, node in self.edges[parent].items():
                queue.append(node)
                if node in ends:
                    self.fail[node], self.done[node] = 0, 1
                    continue
                back, done = self.fail[parent], self.done[parent]
                while back >= 0 and char not in self.edges[back]:
                    back, done = self.fail[back], done + self.done[back]
                if back >= 0:
                    self.fail[node], self.done[node] = self.edges[back][char], done

    def count(self, word: str) -> int:
        """Tokens of one word; 1 if the pieces cannot spell it, 0 if it is empty."""
        node, tokens = 0, 0
        for char in word:
            while char not in self.edges[node]:
                tokens += self.done[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = self.edges[node][char]
        while node:
            tokens += self.done[node]
            node = self.fail[node]
            if node < 0:
                return 1
        return tokens


class _WordCounts(dict):
    """Counts of the words seen so far, as UTF-8."""

    def __init__(self, counter: PieceCounter, mark: str):
        super().__init__()
        self.counter, self.mark = counter, mark

    def __missing__(self, word: bytes) -> int:
        n = self.counter.count(self.mark + word.decode())
        if len(word) < _LONG:
            if len(self) >= _KNOWN_WORDS:
                self.clear()
            self[word] = n
        return n


def _count(counter, mark: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordCounts(counter.value, mark)
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column("text").cast(pa.binary()):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                n_words.append(len(words))
                n_tokens.append(sum(map(known.__getitem__, words)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                "n_tokens": pa.array(n_tokens, pa.int64())})
    return run


def count_tokens(docs: DataFrame, pieces: Iterable[str], *, mark: str = MARK, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words and n_tokens of its whole text."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))
    return texts.mapInArrow(_count(counter, mark), "doc_id long, n_words long, n_tokens long")
