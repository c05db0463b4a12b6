"""A small bidirectional gated recurrent network with attention, in numpy.

A word enters as its log-odds between toxic and clean training texts, an
embedding of the word if training has met it often enough, and the mean of the
embeddings of its character trigrams. One recurrent layer reads a window forwards, another backwards;
attention weights pool their states into one logit.
"""

from __future__ import annotations

import numpy as np

from padron.llm.words import Words, mix

HIDDEN = 8
WORD_DIM, CHAR_DIM = 4, 8
BUCKETS = 4096
WINDOW, STRIDE = 32, 16
_CLOSED = 30.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _scatter(values: np.ndarray, index: np.ndarray, rows: int) -> np.ndarray:
    """Sums of the rows of ``values`` by ``index``."""
    return np.stack([np.bincount(index, v, rows) for v in values.T], axis=1).astype(values.dtype)


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word, length) of the overlapping windows that cover every word of every row."""
    n = np.diff(offsets)
    many = np.where(n == 0, 0, 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE)))
    row = np.repeat(np.arange(len(n)), many)
    nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    # The last window ends with the text.
    first = np.minimum(nth * STRIDE, np.maximum(n[row] - WINDOW, 0))
    return row, offsets[:-1][row] + first, np.minimum(n[row], WINDOW)


class ToxicityNet:
    """Parameters in ``p``; ``known`` and ``odds``: sorted word ids with their log-odds."""

    def __init__(self, known: np.ndarray, odds: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.known, self.odds = known, odds.astype(np.float32)
        size, h = 1 + WORD_DIM + CHAR_DIM, HIDDEN
        shapes = {"word": (BUCKETS, WORD_DIM), "char": (BUCKETS, CHAR_DIM), "w": (size, 6 * h), "b": (6 * h,),
                  "u0": (h, 3 * h), "u1": (h, 3 * h), "att": (2 * h,), "out": (2 * h,), "bias": (1,)}
        scale = {"word": 0, "char": 0.01, "b": 0, "bias": 0}
        self.p = {k: (rng.standard_normal(s) * scale.get(k, 0.3)).astype(np.float32) for k, s in shapes.items()}

    def features(self, words: Words, which: np.ndarray) -> dict[str, np.ndarray]:
        """What the network reads of the words ``which``: log-odds and hash buckets."""
        ids = words.ids[which]
        place = np.minimum(np.searchsorted(self.known, ids), len(self.known) - 1) if len(self.known) else None
        met = np.zeros(len(ids), dtype=bool) if place is None else self.known[place] == ids
        odds = np.where(met, self.odds[place], 0).astype(np.float32) if len(self.known) else np.zeros(len(ids), np.float32)
        # Trigrams of the word between two blanks: as many as it has bytes.
        length = words.length[which]
        cut = np.cumsum(length) - length
        at = np.arange(length.sum()) - np.repeat(cut - words.begin[which], length)
        d = words.data
        tri = d[at - 1].astype(np.uint64) << np.uint64(16) | d[at].astype(np.uint64) << np.uint64(8) | d[at + 1]
        return {"odds": odds, "word": np.where(met, 1 + (mix(ids + np.uint64(1)) % np.uint64(BUCKETS - 1)).astype(np.int64), 0),
                "tri": (mix(tri) % np.uint64(BUCKETS)).astype(np.int64), "cut": cut, "length": length}

    def inputs(self, f: dict[str, np.ndarray]) -> np.ndarray:
        chars = np.add.reduceat(self.p["char"][f["tri"]], f["cut"]) / f["length"][:, None]
        return np.concatenate([f["odds"][:, None], self.p["word"][f["word"]], chars], axis=1).astype(np.float32)

    def project(self, x: np.ndarray) -> np.ndarray:
        """Gate inputs by word; a last row that leaves the state as it is stands for "no word"."""
        closed = np.zeros(6 * HIDDEN, np.float32)
        closed[:HIDDEN] = closed[3 * HIDDEN:4 * HIDDEN] = _CLOSED
        return np.vstack([x @ self.p["w"] + self.p["b"], closed])

    def _states(self, gates: np.ndarray, u: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, window, unit) from gate inputs (time, window, 3 units)."""
        k, h = HIDDEN, np.zeros((gates.shape[1], HIDDEN), np.float32)
        out = np.empty((*gates.shape[:2], k), np.float32)
        for t, a in enumerate(gates):
            zr = _sigmoid(a[:, :2 * k] + h @ u[:, :2 * k])
            z, r = zr[:, :k], zr[:, k:]
            c = np.tanh(a[:, 2 * k:] + (r * h) @ u[:, 2 * k:])
            if keep is not None:
                keep.append((h, z, r, c))
            h = c + z * (h - c)
            out[t] = h
        return out

    def logits(self, table: np.ndarray, index: np.ndarray, lengths: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logit of each window; ``index`` (window, time) names rows of ``table``."""
        k, steps = 3 * HIDDEN, index.T
        tapes = ([], []) if keep is not None else (None, None)
        ahead = self._states(table[:, :k][steps], self.p["u0"], tapes[0])
        back = self._states(table[:, k:][steps[::-1]], self.p["u1"], tapes[1])[::-1]
        h = np.concatenate([ahead, back], axis=2)
        a = h @ self.p["att"] - _CLOSED * (np.arange(len(steps))[:, None] >= lengths)
        a = np.exp(a - a.max(axis=0))
        a /= a.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", a, h)
        if keep is not None:
            keep.update(h=h, a=a, pooled=pooled, tapes=tapes)
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, f: dict, index: np.ndarray, lengths: np.ndarray, label: np.ndarray) -> tuple[float, dict]:
        """Mean cross-entropy of the windows and its gradient for every parameter."""
        keep: dict = {}
        x = self.inputs(f)
        table = self.project(x)
        y = _sigmoid(self.logits(table, index, lengths, keep))
        loss = -np.mean(np.log(np.where(label > 0, y, 1 - y) + 1e-7))
        d = ((y - label) / len(label)).astype(np.float32)
        h, a, pooled = keep["h"], keep["a"], keep["pooled"]
        g = {"out": pooled.T @ d, "bias": d.sum(keepdims=True)}
        d_pool = d[:, None] * self.p["out"]
        d_att = a * (np.einsum("tbh,bh->tb", h, d_pool) - np.sum(d_pool * pooled, axis=1))
        g["att"] = np.einsum("tb,tbh->h", d_att, h)
        d_h = a[:, :, None] * d_pool + d_att[:, :, None] * self.p["att"]
        k, d_gates = HIDDEN, []
        for way, name in enumerate(("u0", "u1")):
            u, own = self.p[name], d_h[:, :, way * k:(way + 1) * k]
            own = own if way == 0 else own[::-1]
            g[name], carry = np.zeros_like(u), np.zeros((len(index), k), np.float32)
            d_gate = np.empty((len(own), len(index), 3 * k), table.dtype)
            for t in range(len(own) - 1, -1, -1):
                before, z, r, c = keep["tapes"][way][t]
                dh = own[t] + carry
                dc = dh * (1 - z) * (1 - c * c)
                dz = dh * (before - c) * z * (1 - z)
                d_rh = dc @ u[:, 2 * k:].T
                dr = d_rh * before * r * (1 - r)
                gate = np.concatenate([dz, dr], axis=1)
                g[name][:, :2 * k] += before.T @ gate
                g[name][:, 2 * k:] += (r * before).T @ dc
                carry = dh * z + d_rh * r + gate @ u[:, :2 * k].T
                d_gate[t, :, :2 * k], d_gate[t, :, 2 * k:] = gate, dc
            d_gates.append(d_gate if way == 0 else d_gate[::-1])
        d_table = _scatter(np.concatenate(d_gates, axis=2).reshape(-1, 6 * k), index.T.ravel(), len(table))[:-1]
        g["w"], g["b"] = x.T @ d_table, d_table.sum(axis=0)
        d_x = d_table @ self.p["w"].T
        g["word"] = _scatter(d_x[:, 1:1 + WORD_DIM], f["word"], BUCKETS)
        g["word"][0] = 0  # unknown words
        g["char"] = _scatter(np.repeat(d_x[:, 1 + WORD_DIM:] / f["length"][:, None], f["length"], axis=0), f["tri"], BUCKETS)
        return float(loss), g

    def window_logits(self, words: Words, first: np.ndarray, lengths: np.ndarray, batch: int = 4096) -> np.ndarray:
        """Logits of windows, given by first word and length."""
        _, where, which = np.unique(words.ids, return_index=True, return_inverse=True)
        table = self.project(self.inputs(self.features(words, where)))
        which = np.r_[which, np.full(WINDOW, len(where))]
        out = np.empty(len(first), np.float32)
        for i in range(0, len(first), batch):
            out[i:i + batch] = self.logits(table, window_index(which, first[i:i + batch], lengths[i:i + batch], len(where)),
                                           lengths[i:i + batch])
        return out

    def score(self, words: Words) -> np.ndarray:
        """Each row's score: that of its most toxic window; 0 without words."""
        scores = np.zeros(len(words.offsets) - 1)
        if len(words.ids):
            row, first, lengths = windows(words.offsets)
            np.maximum.at(scores, row, _sigmoid(self.window_logits(words, first, lengths).astype(np.float64)))
        return scores


def window_index(which: np.ndarray, first: np.ndarray, lengths: np.ndarray, none: int) -> np.ndarray:
    """(window, time) entries of ``which``, with ``none`` after a window's end."""
    time = np.arange(WINDOW)
    return np.where(time < lengths[:, None], which[first[:, None] + time], none)
