"""Similarity links inside one block of sets, found with a signature tree.

Every set gets a bitmap of its tokens; each inner node of a binary tree over
the sets holds the OR of its children's bitmaps and the range of their sizes.
Two nodes are compared by the largest overlap that any of their sets could
have; pairs that cannot reach the threshold, or whose sets are all connected
already, are left with everything below them.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 1 << 15
_LEAF = 4


class SignatureTree:
    """Sets of one block: arrays of distinct integers."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets], dtype=np.int64)
        row = np.repeat(np.arange(len(sets)), self.size)
        tokens, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Tokens of one set alone are in no overlap; the rarest others get bits.
        order = np.argsort(np.where(count > 1, count, len(sets) + 1), kind="stable")
        place = np.empty(len(tokens), dtype=np.int64)
        place[order] = np.arange(len(tokens))
        shared, place = count[code] > 1, place[code]
        width = min(MAX_BITS, -(-int((count > 1).sum()) // 64) * 64) or 64
        flags = np.zeros((len(sets), width), dtype=bool)
        inside = shared & (place < width)
        flags[row[inside], place[inside]] = True
        self.bits = np.packbits(flags, axis=1).view(np.uint64)
        outside = shared & ~inside
        cut = np.searchsorted(row[outside], np.arange(len(sets) + 1))
        self.rest = [np.sort(place[outside][a:b]) for a, b in zip(cut, cut[1:])]
        self.n_rest = np.diff(cut)
        # Neighbours in the tree share their smallest token where they can.
        least = np.array([s.min() if len(s) else 0 for s in sets])
        self.order = np.lexsort((self.size, least))

    def _levels(self, left: np.ndarray):
        """From the leaves up: bitmaps, smallest and largest size, most tokens without a bit, any left set."""
        o = self.order
        cut = np.arange(0, len(o), _LEAF)
        level = [np.bitwise_or.reduceat(self.bits[o], cut), np.minimum.reduceat(self.size[o], cut),
                 np.maximum.reduceat(self.size[o], cut), np.maximum.reduceat(self.n_rest[o], cut),
                 np.logical_or.reduceat(left[o], cut)]
        joins = [np.bitwise_or, np.minimum, np.maximum, np.maximum, np.logical_or]
        levels = [level]
        while len(level[1]) > 1:
            pairs = np.arange(0, len(level[1]), 2)
            level = [f.reduceat(x, pairs) for f, x in zip(joins, level)]
            levels.append(level)
        return levels

    def overlap(self, a: int, b: int) -> int:
        common = int(np.bitwise_count(self.bits[a] & self.bits[b]).sum())
        if self.n_rest[a] and self.n_rest[b]:
            common += len(np.intersect1d(self.rest[a], self.rest[b], assume_unique=True))
        return common

    def links(self, percent: int, left: np.ndarray, label: np.ndarray) -> list[tuple[int, int]]:
        """Pairs with 100 * |a & b| >= percent * |a | b| that connect sets not connected before.

        At least one set of a pair is in ``left``. ``label`` holds equal values
        for sets known to be connected. The links found join the same sets as
        all links would; those inside a connected group are left out.
        """
        label, levels, out = label.copy(), self._levels(left), []
        top = len(levels) - 1
        stack = [(top, 0, 0)]
        while stack:
            k, a, b = stack.pop()
            bits, low, high, rest, some = levels[k]
            if not (some[a] or some[b]) or 100 * min(high[a], high[b]) < percent * max(low[a], low[b]):
                continue
            most = int(np.bitwise_count(bits[a] & bits[b]).sum()) + min(rest[a], rest[b])
            if (100 + percent) * most < percent * (low[a] + low[b]):
                continue
            span = _LEAF << k
            ours, theirs = self.order[a * span:(a + 1) * span], self.order[b * span:(b + 1) * span]
            if (label[ours] == label[ours[0]]).all() and (label[theirs] == label[ours[0]]).all():
                continue
            if k:
                n = len(levels[k - 1][1])
                stack += [(k - 1, x, y) for x in (2 * a, 2 * a + 1) for y in (2 * b, 2 * b + 1)
                          if x < n and y < n and (a != b or x <= y)]
                continue
            for x in ours:
                for y in theirs:
                    if label[x] != label[y] and (left[x] or left[y]):
                        common = self.overlap(x, y)
                        if 100 * common >= percent * (self.size[x] + self.size[y] - common):
                            out.append((int(x), int(y)))
                            label[label == label[y]] = label[x]
        return out
