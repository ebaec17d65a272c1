"""Trees of token bitmaps that find pairs of sets with enough possible overlap."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITMAP_WORDS = 16
FANOUT = 8
CHUNK = 1 << 14


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """The 1024-bit bitmap of a set of 64-bit tokens."""
    bits = np.zeros(64 * BITMAP_WORDS, np.uint8)
    bits[(tokens >> np.uint64(54)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.uint64)


class SignatureTree:
    """Leaves are sets, inner nodes combine up to FANOUT children.

    A node has the OR of its bitmaps, its range of set sizes, the most tokens that one of its
    sets loses to shared bits, and its range of groups. Two sets x and y share at most
    |bits(x) & bits(y)| tokens plus what the smaller loser loses, and the OR bounds this for
    all sets below a node.
    """

    def __init__(self, maps: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> None:
        self.order = np.lexsort((sizes, groups))
        maps, sizes, groups = maps[self.order], sizes[self.order], groups[self.order]
        lost = sizes - np.bitwise_count(maps).sum(1, dtype=np.int64)
        self.levels = [(maps, sizes, sizes, lost, groups, groups)]
        while len(maps) > FANOUT:
            at = np.arange(0, len(maps), FANOUT)
            maps, low, high, lost, first, last = self.levels[-1]
            maps = np.bitwise_or.reduceat(maps, at, axis=0)
            self.levels.append(
                (
                    maps,
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.maximum.reduceat(lost, at),
                    np.minimum.reduceat(first, at),
                    np.maximum.reduceat(last, at),
                )
            )

    def pairs(self, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs of sets of different groups whose Jaccard similarity can reach
        `similarity`, walking the tree against itself from the top."""
        top = len(self.levels) - 1
        n = len(self.levels[top][1])
        stack = [(top, *np.triu_indices(n))]
        while stack:
            level, i, j = stack.pop()
            if len(i) > CHUNK:
                stack += [(level, i[CHUNK:], j[CHUNK:])]
                i, j = i[:CHUNK], j[:CHUNK]
            maps, low, high, lost, first, last = self.levels[level]
            one_group = (first[i] == last[i]) & (first[j] == last[j]) & (first[i] == first[j])
            shared = np.bitwise_count(maps[i] & maps[j]).sum(1, dtype=np.int64) + np.minimum(lost[i], lost[j])
            needed = similarity / (1 + similarity) * (low[i] + low[j])
            keep = ~one_group & (shared >= needed - 1e-6)
            keep &= (high[i] >= similarity * low[j] - 1e-6) & (high[j] >= similarity * low[i] - 1e-6)
            i, j = i[keep], j[keep]
            if not len(i):
                continue
            if level == 0:
                yield self.order[i], self.order[j]
                continue
            below = len(self.levels[level - 1][1])
            left = (i[:, None] * FANOUT + np.repeat(np.arange(FANOUT), FANOUT)).ravel()
            right = (j[:, None] * FANOUT + np.tile(np.arange(FANOUT), FANOUT)).ravel()
            inside = (left < below) & (right < below) & (left <= right)
            stack.append((level - 1, left[inside], right[inside]))
