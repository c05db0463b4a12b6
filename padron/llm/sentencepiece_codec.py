"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The model file is compiled into one transducer that reads characters and writes
ids. Its arcs come from three parts, composed when the model is loaded:

* normaliser: a blank reads as the mark U+2581, so every arc that reads the
  mark reads a blank too; a text that is not empty starts with one mark;
* pieces: a tree of arcs that read the characters of the pieces; its final
  nodes write a piece's id. A piece weighs nothing after one that byte-pair merging
  leaves beside it, and infinitely much after one that merging would join it with;
* byte fallback: a character that no piece starts with is read as it is and
  written as the ids of its UTF-8 bytes, at no weight.

An input is composed with the transducer from left to right, and the path of
least weight (in the tropical semiring: weights add up along a path, the least
wins) is the encoding. A prefix of the input has a single path that byte-pair merging
allows, so a search that follows finite weights leaves each position once. Paths of
space-separated words do not interact, as no piece has a mark after another
character, so a worker keeps the ids of words it has met, within a bound of bytes.

Input with odd rows: a null text has null ids; an empty one has none. Decoding
gives back every text but those that hold U+2581 itself, which reads as a blank.
Rows that repeat an id are separate documents; other columns are ignored.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
_WORD = re.compile(r"\n| *[^ \n]+| +")
#: Bytes of words and ids that a worker keeps (twice: words met lately, and those before them),
#: and the length from which a word is not kept.
_KEPT_BYTES = 40 << 20
_LONG = 64
_KEPT_PAIRS = 300_000
_INFINITE = float("inf")


class PieceTransducer:
    """The compiled model. ``ranks``: merge order of each piece, lower first.

    Node 0 starts every piece. ``arcs[node]`` maps the next character to a
    node, ``writes[node]`` is the piece that ends there, if one does.
    """

    def __init__(self, ranks: dict[str, float], ids: dict[str, int], byte_ids: list[int], prefix: bool = True):
        self.ranks, self.ids, self.byte_ids, self.prefix = ranks, ids, byte_ids, prefix
        self.arcs: list[dict[str, int]] = [{}]
        self.writes: list[str | None] = [None]
        # How each piece's outer characters grow while it is merged: (rank of a merge, outer symbol before it).
        self.right_edge: dict[str, list] = {}
        self.left_edge: dict[str, list] = {}
        for piece in ids:
            steps = self._merges(piece)
            if steps is not None:
                self.right_edge[piece] = [(rank, symbols[-1]) for rank, symbols in steps]
                self.left_edge[piece] = [(rank, symbols[0]) for rank, symbols in steps]
                self._add_arcs(piece)
        self.weights: dict[tuple[str, str], float] = {}

    def _add_arcs(self, piece: str) -> None:
        node = 0
        for char in piece:
            if char not in self.arcs[node]:
                self.arcs.append({})
                self.writes.append(None)
                for read in (MARK, " ") if char == MARK else (char,):
                    self.arcs[node][read] = len(self.arcs) - 1
            node = self.arcs[node][char]
        self.writes[node] = piece

    def _merges(self, piece: str) -> list[tuple[float, list[str]]] | None:
        """The merges that build a piece, or None if merging ends elsewhere."""
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            rank, k = min((self.ranks.get(a + b, _INFINITE), k) for k, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if rank == _INFINITE:
                return None
            steps.append((rank, symbols))
            symbols = [*symbols[:k], symbols[k] + symbols[k + 1], *symbols[k + 2:]]
        return [*steps, (_INFINITE, symbols)]

    def _side_by_side(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` never merges across their border."""
        ours, theirs, i, j = self.right_edge[left], self.left_edge[right], 0, 0
        while True:
            across = self.ranks.get(ours[i][1] + theirs[j][1], _INFINITE)
            # Equal ranks merge from the left.
            if across < ours[i][0] and across <= theirs[j][0] and across != _INFINITE:
                return False
            if ours[i][0] == theirs[j][0] == _INFINITE:
                return True
            if ours[i][0] <= theirs[j][0]:
                i += 1
            else:
                j += 1

    def _weight(self, left: str, right: str) -> float:
        """Weight of the arcs of ``right`` after ``left``; what is not a piece never merges."""
        if len(self.weights) >= _KEPT_PAIRS:
            self.weights.clear()
        pieces = left in self.right_edge and right in self.left_edge
        free = not pieces or self._side_by_side(left, right)
        weight = self.weights[left, right] = 0.0 if free else _INFINITE
        return weight

    def _read(self, word: str, at: int) -> list[str]:
        """What the arcs from the start node can read of a word from a position on, shortest first."""
        arcs, writes, found = self.arcs, self.writes, []
        node, n = 0, len(word)
        while at < n:
            node = arcs[node].get(word[at])
            if node is None:
                break
            at += 1
            if writes[node] is not None:
                found.append(writes[node])
            elif not found:
                break
        return found

    def path(self, word: str) -> list[int]:
        """Ids written along the path of least weight that reads a word.

        As each prefix has one path of finite weight, the first complete one is
        the least. Long pieces are tried first; no position is left twice.
        """
        n, at, left, taken, weights = len(word), 0, "", [], self.weights
        while at < n:
            open_arcs = self._read(word, at) or [word[at]]
            while True:
                if not open_arcs:
                    left, open_arcs, at = taken.pop()
                    continue
                piece = open_arcs.pop()
                weight = weights.get((left, piece))
                if (self._weight(left, piece) if weight is None else weight) != _INFINITE:
                    break
            taken.append((left, open_arcs, at))
            left, at = piece, at + len(piece)
        out: list[int] = []
        for piece in [left for left, _, _ in taken[1:]] + [left] * bool(taken):
            out += (self.ids[piece],) if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
        return out


def load_model(path: str) -> PieceTransducer:
    """Compile a SentencePiece model file: byte-pair pieces, byte fallback, no character rewriting."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if (model.trainer_spec.model_type != model.trainer_spec.BPE or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces or not rules.escape_whitespaces or not model.trainer_spec.byte_fallback):
        raise ValueError(f"{path} is not a byte-pair model with byte fallback that keeps texts as they are")
    kinds = proto.ModelProto.SentencePiece
    normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
    if any(MARK in piece.lstrip(MARK) for piece in normal):
        raise ValueError(f"{path} has pieces that reach over a space")
    ranks = {piece: -model.pieces[i].score for piece, i in normal.items()}
    return PieceTransducer(ranks, normal, [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE],
                           rules.add_dummy_prefix)


class Codec:
    """Encodes and decodes texts, keeping the ids of words met before.

    A worker process keeps its codec from task to task.
    """

    def __init__(self, model: PieceTransducer):
        self.model, self.known, self.earlier, self.room = model, {}, {}, _KEPT_BYTES
        self.bytes = {i: piece.replace(MARK, " ").encode() for piece, i in model.ids.items()}
        self.bytes |= {i: bytes([b]) for b, i in enumerate(model.byte_ids)}

    def _more_ids(self, word: str) -> bytes:
        """Ids of a word not met lately."""
        ids = self.earlier.get(word)
        if ids is None:
            ids = array("i", self.model.path(word)).tobytes()
        if len(word) < _LONG:
            # The entry itself, the headers of both values and their content.
            self.room -= 180 + len(word) + len(ids)
            if self.room < 0:
                self.earlier, self.known, self.room = self.known, {}, _KEPT_BYTES
            self.known[word] = ids
        return ids

    def _ids(self, words: list[str]) -> Iterator[bytes]:
        for word in words:
            ids = self.known.get(word)
            yield self._more_ids(word) if ids is None else ids

    def encode(self, text: str) -> np.ndarray:
        text = text.replace(MARK, " ")
        if self.model.prefix and text:
            text = " " + text
        return np.frombuffer(b"".join(self._ids(_WORD.findall(text))), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.model.prefix else text


def _run(codec, decode: bool):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [None if t is None else known.encode(t) for t in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32()))})

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = [known.decode(i.values.to_numpy()) if i.is_valid else None for i in rows.column("ids")]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "ids": rows.column("ids"), "text": pa.array(texts, pa.string())})

    return decoded if decode else encoded


def encode_texts(docs: DataFrame, model: PieceTransducer, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and the ids of its whole text."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_run(docs.sparkSession.sparkContext.broadcast(Codec(model)), False), "doc_id long, ids array<int>")


def decode_ids(rows: DataFrame, model: PieceTransducer, *, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per document: doc_id, ids and the text that they spell."""
    ids = rows.select(F.col(id_col).cast("long").alias("doc_id"), F.col(ids_col).alias("ids"))
    return ids.mapInArrow(_run(rows.sparkSession.sparkContext.broadcast(Codec(model)), True), "doc_id long, ids array<int>, text string")
