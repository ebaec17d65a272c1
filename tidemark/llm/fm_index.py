"""A compressed full-text index over sequences of phrases, searched many patterns at a time.

A text is read as phrases of a few words at every position, linked to the phrase that starts
where they end. Long patterns then take few backward steps: with phrases of ten words a
passage of fifty words is five symbols.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.words import windows


def _ranks(values: np.ndarray) -> np.ndarray:
    """Dense ranks from 1, equal for equal values."""
    order = np.argsort(values)
    ordered = values[order]
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1])) if len(values) else order
    return ranks


class WaveletMatrix:
    """Bit-packed symbols that answer how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, highest: int) -> None:
        self.levels = []
        for shift in range(max(1, highest.bit_length()) - 1, -1, -1):
            bits = (symbols >> shift) & 1 == 1
            padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
            padded[: len(bits)] = bits
            packed = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((shift, packed, before, int(len(bits) - bits.sum())))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each position."""
        start, end = np.zeros_like(position), position
        for shift, packed, before, zeros in self.levels:
            ones = []
            for at in (start, end):
                mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                ones.append(before[at >> 6] + np.bitwise_count(packed[at >> 6] & mask))
            is_one = (symbol >> shift) & 1 == 1
            start = np.where(is_one, zeros + ones[0], start - ones[0])
            end = np.where(is_one, zeros + ones[1], end - ones[1])
        return end - start


class PhraseIndex:
    """FM-index of texts given as word hashes, each with the number of its first owner."""

    def __init__(self, texts: list[np.ndarray], owners: np.ndarray, phrase: int, depth: int) -> None:
        """Indexes patterns of phrase * depth words."""
        self.phrase, self.depth = phrase, depth
        counts = np.array([max(0, len(words) - phrase + 1) for words in texts], np.int64)
        self.counts = counts
        phrases = np.concatenate([windows(words, phrase) for words in texts])
        n = len(phrases)
        end = np.repeat(np.cumsum(counts), counts)
        place = np.arange(n)
        self.first = _ranks(phrases)

        def after(ranks: np.ndarray, steps: int) -> np.ndarray:
            following = place + steps * phrase
            return np.where(following < end, ranks[np.minimum(following, n - 1)], 0)

        # Suffixes need their order only as deep as the patterns that are searched.
        order = self.first
        for step in range(1, depth):
            order = _ranks(order * (n + 1) + after(self.first, step))
        suffixes = np.argsort(order, kind="stable")
        # Empty suffixes come first, one for each phrase that nothing follows.
        last = np.flatnonzero(place + phrase >= end)
        begin = end - np.repeat(counts, counts)
        previous = np.where(suffixes - phrase >= begin[suffixes], self.first[suffixes - phrase], 0)
        highest = int(self.first.max(initial=0))
        self.transform = WaveletMatrix(np.concatenate((self.first[last], previous)), highest)
        self.before = len(last) + np.concatenate(([0, 0], np.cumsum(np.bincount(self.first, minlength=highest + 1)[1:])))
        self.owner = np.concatenate((np.full(len(last), np.iinfo(np.int64).max), np.repeat(owners, counts)[suffixes]))

    def earliest_owners(self) -> list[np.ndarray]:
        """For each text, the smallest owner of every passage of phrase * depth words in it.

        Streams all texts through the index by backward search, phrase by phrase from the
        end of each passage.
        """
        reach = (self.depth - 1) * self.phrase
        counts = np.maximum(self.counts - reach, 0)
        begin = np.cumsum(self.counts) - self.counts
        starts = np.repeat(begin - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        symbol = self.first[starts + reach]
        low, high = self.before[symbol], self.before[symbol + 1]
        for step in range(self.depth - 2, -1, -1):
            symbol = self.first[starts + step * self.phrase]
            low = self.before[symbol] + self.transform.rank(symbol, low)
            high = self.before[symbol] + self.transform.rank(symbol, high)
        order = np.argsort(low)
        new = np.append(True, low[order][1:] != low[order][:-1]) if len(order) else np.empty(0, bool)
        chosen = order[new]
        edges = np.stack((low[chosen], high[chosen]), 1).ravel()
        least = np.minimum.reduceat(np.append(self.owner, np.iinfo(np.int64).max), edges)[::2] if len(edges) else edges
        result = np.empty(len(starts), np.int64)
        result[order] = least[np.cumsum(new) - 1] if len(order) else order
        return np.split(result, np.cumsum(counts)[:-1])
