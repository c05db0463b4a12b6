"""Toxicity scores of whole texts, by the most toxic of all overlapping windows.

The network (``toxicity_net``) is fitted on a bounded sample: at most
``SAMPLE_TEXTS`` labelled texts of each class. A label belongs to a text, not
to a place in it, so training alternates: each toxic text is represented by
the window that scores highest so far, clean texts by windows that score high
and by random ones. Scoring reads every word of every text.

Input with odd rows: texts without words, null ones included, score 0; rows
with a null label teach nothing; texts that repeat in the sample count once.
Without texts of both labels there is nothing to learn, and every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.sampling import smallest_hashes
from padron.llm.toxicity_net import WINDOW, ToxicityNet, window_index, windows
from padron.llm.words import LOWER_ALNUM, Words, split_words, text_chunks

SAMPLE_TEXTS = 1000
SAMPLE_TEXT_BYTES = 1 << 18
THRESHOLD = 0.7
ROUNDS = 4
_SMOOTHING = 2.0
_BATCH, _STEPS = 256, 25
_REPEATED = 0.1
_CHUNK = 1 << 20
#: Embeddings learn slowly, or they would learn the few toxic texts by heart.
_RATE, _EMBEDDING_RATE = 0.01, 0.0005


def toxicity_sample(docs: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS, *, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "toxic",
                    text_bytes: int = SAMPLE_TEXT_BYTES) -> tuple[list[bytes], np.ndarray]:
    """Different texts with their labels, of at most ``texts`` labelled documents of each class, chosen by hash.

    Texts of more than ``text_bytes`` are not learned from, so the sample has a bounded size.
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    chosen = smallest_hashes(rows, "label", "id", texts)
    # At most 2 * texts rows of two numbers are broadcast.
    found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.octet_length("text") <= text_bytes)
             .join(F.broadcast(chosen), "id").select("text", "label").toArrow())
    unique = dict(zip(found["text"].cast(pa.binary()).to_pylist(), found["label"].to_pylist()))
    ordered = sorted(unique)
    return ordered, np.array([unique[t] for t in ordered], dtype=np.int64)


def _log_odds(words: Words, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with the log-odds of standing in a toxic rather than a clean text."""
    row = np.repeat(np.arange(len(label)), np.diff(words.offsets))
    known, code = np.unique(words.ids, return_inverse=True)
    pairs = np.unique(code.astype(np.int64) * len(label) + row)
    code, toxic = pairs // len(label), label[pairs % len(label)]
    in_toxic = np.bincount(code, toxic, len(known))
    in_clean = np.bincount(code, 1 - toxic, len(known))
    share = [(n + _SMOOTHING) / (total + _SMOOTHING)
             for n, total in ((in_toxic, label.sum()), (in_clean, (1 - label).sum()))]
    often = in_toxic + in_clean >= 3
    return known[often], np.log(share[0] / share[1])[often]


def fit_toxicity(texts: list[bytes], label: np.ndarray, rounds: int = ROUNDS, seed: int = 0) -> ToxicityNet | None:
    """Fit the network; None without texts of both labels."""
    words = split_words(texts, LOWER_ALNUM)
    row, first, lengths = windows(words.offsets)
    if len({*label[row].tolist()}) < 2:
        return None
    known, odds = _log_odds(words, label)
    # Common words say nothing; their chance differences would only add noise.
    odds = np.sign(odds) * np.maximum(np.abs(odds) - 0.5, 0)
    net, rng = ToxicityNet(known, odds, seed), np.random.default_rng(seed)
    _, where, which = np.unique(words.ids, return_index=True, return_inverse=True)
    by_word = net.features(words, where)["odds"]
    total = np.r_[0, np.cumsum(np.maximum(by_word, 0)[which])]
    score = total[first + lengths] - total[first]
    toxic, clean = label[row] == 1, np.flatnonzero(label[row] == 0)
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.p.items()}
    step = 0
    for _ in range(rounds):
        order = np.lexsort((score, row))
        best = order[np.r_[row[order][1:] != row[order][:-1], True]]
        positive = best[toxic[best]]
        hard = clean[np.argsort(-score[clean], kind="stable")[:len(positive)]]
        chosen = np.r_[positive, hard, rng.choice(clean, 3 * len(positive))]
        for _ in range(-(-_STEPS * _BATCH // len(chosen))):
            rng.shuffle(chosen)
            for i in range(0, len(chosen), _BATCH):
                own = chosen[i:i + _BATCH]
                index = window_index(np.r_[which, np.zeros(WINDOW, dtype=which.dtype)], first[own], lengths[own], -1)
                # A word of a clean text is clean when repeated, too.
                repeated = ~toxic[own] & (rng.random(len(own)) < _REPEATED)
                index[repeated] = np.where(index[repeated] >= 0, index[repeated, :1], -1)
                used, index = np.unique(index, return_inverse=True)
                index = index.reshape(len(own), WINDOW)
                if used[0] == -1:
                    used, index = used[1:], np.where(index == 0, len(used) - 1, index - 1)
                _, gradient = net.gradients(net.features(words, where[used]), index, lengths[own], toxic[own].astype(np.float32))
                step += 1
                for k, g in gradient.items():
                    m, v = moment[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    rate = _EMBEDDING_RATE if k in ("word", "char") else _RATE
                    net.p[k] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
        score = net.window_logits(words, first, lengths)
    return net


def _scores(net: ToxicityNet | None, texts: list[bytes | None]) -> np.ndarray:
    return np.zeros(len(texts)) if net is None else net.score(split_words(texts, LOWER_ALNUM))


def _score(net):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_chunks(batch, limit=_CHUNK):
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": rows.column("doc_id"), "score": pa.array(_scores(net.value, texts))})
    return run


def _clean(net, column: str, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_chunks(batch, column, _CHUNK):
                yield rows.filter(pa.array(_scores(net.value, texts) < threshold))
    return run


def score_toxicity(docs: DataFrame, net: ToxicityNet | None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and score from 0 to 1."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(net)), "doc_id long, score double")


def drop_toxic(docs: DataFrame, net: ToxicityNet | None, threshold: float = THRESHOLD, *, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, as they are, that score below ``threshold``."""
    return docs.mapInArrow(_clean(docs.sparkSession.sparkContext.broadcast(net), text_col, threshold), docs.schema)
